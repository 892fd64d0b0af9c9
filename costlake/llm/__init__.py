"""Operators that turn raw web text into training data for language models.

Every operator takes DataFrames with named columns and returns DataFrames. Python code runs
only inside Spark tasks, over Arrow batches cut to a bounded size.
"""
