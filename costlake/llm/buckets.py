"""Compare the members of hash buckets with each other, without writing a row for each pair.

Rows are sorted by bucket and streamed through numpy. A bucket larger than a block is cut into
blocks, and each pair of blocks is a task's work of its own, so a hot bucket is never gathered
in one place and no pair is left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from costlake.llm.batches import if_small
from costlake.session import ship_package

BLOCK = 1000
#: What tells the groups of rows apart that are compared: a bucket and the two blocks of it.
PLACE = ("bucket", "low", "high")


def neighbours(group: np.ndarray, skip: np.ndarray | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of rows in one group, as arrays of first and second row. ``group`` is sorted. Pairs
    with equal ``skip`` are left out, where that is not negative."""
    step, first = 1, np.arange(len(group) - 1)
    while len(first):
        first = first[first + step < len(group)]
        first = first[group[first] == group[first + step]]
        second = first + step
        wanted = slice(None) if skip is None else (skip[first] < 0) | (skip[first] != skip[second])
        yield first[wanted], second[wanted]
        step += 1


def spanning_pairs(count: int, first: np.ndarray, second: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """The numbers of the pairs that connect whatever all pairs connect, heaviest pairs first."""
    label, chosen = np.arange(count), []
    order = np.argsort(-weight, kind="stable")
    first, second, number = first[order], second[order], order
    while len(first):
        # Each component takes its heaviest pair that leads out of it.
        ends = np.concatenate([label[first], label[second]])
        pick = np.full(count, len(first))
        np.minimum.at(pick, ends, np.tile(np.arange(len(first)), 2))
        picked = np.unique(pick[pick < len(first)])
        chosen.append(number[picked])
        a, b = label[first[picked]], label[second[picked]]
        while True:
            low = np.minimum(label[a], label[b])
            old = label.copy()
            np.minimum.at(label, a, low)
            np.minimum.at(label, b, low)
            label = label[label]
            if (label == old).all():
                break
        apart = label[first] != label[second]
        first, second, number = first[apart], second[apart], number[apart]
    return np.concatenate(chosen) if chosen else np.zeros(0, np.int64)


def place_members(members: DataFrame, differ: str = "id", block: int = BLOCK) -> DataFrame:
    """Deal the members of each bucket into blocks, and repeat each for every block that its own meets.

    Buckets whose members agree in ``differ`` have nothing to compare and are left out, before any row moves.
    """
    sizes = members.groupBy("bucket").agg(F.count(differ).alias("count"), F.min(differ).alias("least"), F.max(differ).alias("most"))
    sizes = sizes.where("least < most").select("bucket", F.ceil(F.col("count") / block).cast("int").alias("blocks")).checkpoint()
    placed = members.join(if_small(sizes), "bucket").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return placed.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("blocks", "other")


def compare_buckets(placed: DataFrame, result: StructType, compare: Callable[[pa.Table, Iterator], pa.RecordBatch]) -> DataFrame:
    """``placed``: the result of ``place_members``, with ``bucket`` (long), ``id`` (long) and whatever ``compare`` needs.

    ``compare`` gets a table with whole buckets and an iterator over all pairs of its rows to
    compare, and returns a batch of ``result``. Each pair of members of a bucket is offered once.
    """
    ship_package(placed.sparkSession)
    placed = placed.repartition(*PLACE).sortWithinPartitions(*PLACE, "id")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_compared(rows, compare) for rows in whole_groups(batches, PLACE))
    return placed.mapInArrow(work, result)


def whole_groups(batches: Iterator[pa.RecordBatch], columns: tuple[str, ...]) -> Iterator[pa.Table]:
    """Cut a stream that is sorted by ``columns`` into tables that hold whole groups."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = [batch.slice(0, 1)] if not waiting else [waiting[-1].slice(waiting[-1].num_rows - 1), batch.slice(0, 1)]
        if len(changes(pa.Table.from_batches(ends), columns)):
            yield pa.Table.from_batches(waiting)
            waiting = []
        last = changes(batch, columns)[-1:]
        if len(last):
            yield pa.Table.from_batches([*waiting, batch.slice(0, last[0])])
            waiting = []
        waiting.append(batch.slice(last[0]) if len(last) else batch)
    if waiting:
        yield pa.Table.from_batches(waiting)


def changes(rows: pa.RecordBatch | pa.Table, columns: tuple[str, ...]) -> np.ndarray:
    """The rows that start another group than the row before."""
    values = [rows.column(rows.schema.get_field_index(c)).to_numpy() for c in columns]
    return np.flatnonzero(np.any([v[1:] != v[:-1] for v in values], axis=0)) + 1


def _compared(rows: pa.Table, compare: Callable) -> pa.RecordBatch:
    group = np.zeros(rows.num_rows, np.int64)
    group[changes(rows, PLACE)] = 1
    low, high, own = (rows.column(c).to_numpy() for c in ("low", "high", "own"))
    # In a tile of two blocks only pairs across the blocks count; each block has a tile of its own.
    skip = None if (low == high).all() else np.where(low == high, -1, own)
    return compare(rows, neighbours(np.cumsum(group), skip))
