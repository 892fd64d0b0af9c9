"""Run a numpy or Arrow function over text batches of bounded size inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from costlake.session import ship_package

SLICE_BYTES = 4 << 20


def slices(sizes: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges whose sizes add up to at most ``limit``; a larger row stands alone."""
    total, start = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), 0
    while start < len(sizes):
        stop = max(start + 1, int(np.searchsorted(total, total[start] + limit, "right")) - 1)
        yield start, stop
        start = stop


def byte_sizes(column: pa.Array) -> np.ndarray:
    """Bytes of each value of a string, binary or number list column; null counts as 0."""
    if pa.types.is_list(column.type):
        return pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False) * 8
    return pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False)


def annotate(df: DataFrame, inputs: list[Column], result: StructType,
             prepare: Callable[[], Callable[..., list[pa.Array]]], keep: list[str] | None = None,
             limit: int = SLICE_BYTES) -> DataFrame:
    """Add what a function finds in each row.

    ``prepare`` is called once per task and returns the function. That function gets one Arrow
    array per input (the first holds the texts, whose bytes ``limit`` bounds) and returns one
    array per field of ``result``. The returned frame has two struct columns: ``kept``, the
    columns named by ``keep`` (default: all), and ``found``, the result. Structs keep the
    names of extra input columns apart from those of the results.
    """
    ship_package(df.sparkSession)
    given = df.select(F.struct(*[df[f"`{c}`"] for c in keep or df.columns]).alias("kept"),
                      *[x.alias(f"in{i}") for i, x in enumerate(inputs)])
    schema = StructType([given.schema["kept"], StructField("found", result)])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = prepare()
        for batch in batches:
            for start, stop in slices(byte_sizes(batch.column(1)), limit):
                part = batch.slice(start, stop - start)
                fields = find(*part.columns[1:])
                found = pa.StructArray.from_arrays(fields, names=result.fieldNames())
                yield pa.RecordBatch.from_arrays([part.column(0), found], names=["kept", "found"])

    return given.mapInArrow(work, schema)


def lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """A list column from flat values and the length of each list."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), values)


#: Rows of a few numbers each that may be sent to every executor.
BROADCAST_ROWS = 1_000_000


def if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``rows`` rows, else as it is, for a shuffled join.
    Pass a table that is cheap to count, such as a checkpoint."""
    return F.broadcast(df) if df.count() <= rows else df
