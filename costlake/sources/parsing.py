"""Run a Python parser on each row of a table of files or pages, a few of them at a time.

A few kilobytes of a page or a packed workbook become many rows of text cells. A task that parsed a whole
Arrow batch before handing anything on would hold the cells of thousands of pages at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from costlake.session import ship_package

#: Bytes of files or pages that are parsed before their rows are handed on. A larger one stands alone.
PARSED_BYTES = 1 << 20


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The batch in parts of at most ``PARSED_BYTES`` in its last column."""
    start = held = 0
    for row, size in enumerate(pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_pylist()):
        if held and held + size > PARSED_BYTES:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def parse_rows(df: DataFrame, parse: Callable[[Iterable[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """All rows that ``parse`` gives for some rows of ``df`` at a time. Their last column is the text or bytes."""
    ship_package(df.sparkSession)
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _parts(batch):
                rows = list(parse(zip(*(column.to_pylist() for column in part.columns))))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), arrow)], schema=arrow)

    return df.mapInArrow(work, schema)
