"""Prepare a training corpus: from raw documents to piece ids.

Each stage gets the documents that the stage before it kept. Its result is written as Parquet
in the shared work folder and read again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from costlake.llm.decontamination import drop_contaminated
from costlake.llm.language import keep_identified
from costlake.llm.near_duplicates import keep_one_of_each
from costlake.llm.pieces import encode_documents
from costlake.llm.secrets import mask_secrets
from costlake.session import snapshot_path, write_snapshot
from costlake.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set each document's language; drop those without text in any language."""
    return keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold too much of the benchmark's texts."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts; all documents stay."""
    return mask_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn each text into piece ids."""
    return encode_documents(docs)


STAGES = [
    ("language ID", identify_language),
    ("MinHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", mask_credentials),
    ("SentencePiece encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_snapshot(stage(spark, docs, sf_dir), snapshot_path(spark, name.replace(" ", "_")))
    return docs
