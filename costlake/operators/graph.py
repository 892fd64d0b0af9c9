"""Connected components over an edge table, by contracting the graph.

First, each task replaces its edges, some at a time, by one from each node to the smallest node that they connect
it to. This settles a small graph and takes most edges out of a large one.

Then, each round, every node with edges points at the smallest of itself and its neighbours.
Pointers are followed, twice as far each time, until all end at nodes that point at
themselves. Nodes with one end become one, and only edges between different nodes remain. At least
half of the nodes with edges go in a round, so the rounds are few and each reads less than the one before. What a round leaves is
checkpointed to the session's checkpoint folder, so lineage stays short and a lost
executor recomputes at most one round.

Labels are the smallest node (by the node type's order) of each component, so the
result does not depend on input order or partitioning.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costlake.session import ship_package, work_dir

#: Edges that a task replaces at a time.
EDGES = 1 << 20


def _stars(edges: pa.Table) -> pa.RecordBatch:
    """An edge from each node to the smallest node that ``edges`` connect it to."""
    ends = [column.combine_chunks() for column in edges.columns]
    nodes = pc.unique(pa.chunked_array(ends))
    nodes = nodes.take(pc.sort_indices(nodes))
    a, b = (pc.index_in(column, nodes).to_numpy() for column in ends)
    label = np.arange(len(nodes))
    while len(a):
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]
        a, b = label[a], label[b]
        a, b = a[a != b], b[a != b]
    moved = np.flatnonzero(label != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([nodes.take(pa.array(moved)), nodes.take(pa.array(label[moved]))], names=["src", "dst"])


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += batch.num_rows
        if rows >= EDGES:
            yield _stars(pa.Table.from_batches(waiting))
            waiting, rows = [], 0
    if rows:
        yield _stars(pa.Table.from_batches(waiting))


def _followed(moves: DataFrame) -> DataFrame:
    """``moves(src, to)`` with every pointer at the end of its chain."""
    while True:
        ahead = moves.select(F.col("src").alias("to"), F.col("to").alias("next"))
        moves = moves.join(ahead, "to").select("src", F.col("next").alias("to"), (F.col("next") != F.col("to")).alias("moved"))
        moves = moves.checkpoint(eager=True)
        if moves.where("moved").isEmpty():
            return moves.select("src", "to")


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)``, ``edges(src, dst)`` -> ``(node, component)``; isolated nodes
    are their own component. Edges are taken as undirected."""
    work_dir(nodes.sparkSession)
    ship_package(nodes.sparkSession)
    edges = edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    edges = edges.mapInArrow(_contracted, edges.schema).select(
        F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))).alias("e"))
    edges = edges.select("e.src", "e.dst").distinct().checkpoint(eager=True)
    labels = nodes.select("node").distinct().withColumn("component", F.col("node"))
    while not edges.isEmpty():
        moves = edges.groupBy("src").agg(F.min("dst").alias("to")).select("src", F.least("src", "to").alias("to"))
        moves = _followed(moves.checkpoint(eager=True))
        labels = labels.join(moves.select(F.col("src").alias("component"), "to"), "component", "left").select(
            "node", F.coalesce("to", "component").alias("component"))
        edges = (edges.join(moves, "src").select(F.col("to").alias("from"), F.col("dst").alias("src"))
                 .join(moves, "src").select(F.col("from").alias("src"), F.col("to").alias("dst"))
                 .where(F.col("src") != F.col("dst")).distinct().checkpoint(eager=True))
    return labels.checkpoint(eager=True)
