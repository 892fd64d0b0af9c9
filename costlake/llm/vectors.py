"""Link near-duplicate embeddings with binary codes of randomly rotated vectors.

A rotated vector is kept as the signs of its coordinates and a correction factor: how well the
signs stand for the vector. Signs and factor estimate the inner product with any other vector
without bias and with a known error, so only pairs that may reach the threshold are computed
exactly. Groups of sign bits name the buckets in which vectors meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlake.llm.batches import annotate, lists
from costlake.llm.buckets import compare_buckets, place_members, spanning_pairs
from costlake.llm.words import mix
from costlake.operators.graph import connected_components
from costlake.session import work_dir
from costlake.sources.tables import read_table

COSINE = 0.95
#: A pair at the threshold meets in no bucket with at most this probability.
MISSED = 1e-4
#: Vectors that a bucket holds on average if they are spread evenly.
BUCKET_VECTORS = 32
#: Standard errors allowed to an estimate before a pair is ruled out.
ERRORS = 6.0

CODES = T.StructType([T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("factor", T.FloatType())])
LINKS = T.StructType([T.StructField("id", T.LongType()), T.StructField("other", T.LongType()), T.StructField("links", T.LongType())])


def plan_bands(vectors: int, cosine: float = COSINE, missed: float = MISSED) -> tuple[int, int]:
    """Sign bits of a band and number of bands for so many vectors. Two vectors at an angle a differ in a
    bit with probability a / pi, which gives the chance to share a band."""
    bits = int(np.clip(round(np.log2(max(vectors, 1) / BUCKET_VECTORS)), 4, 48))
    shared = (1 - np.arccos(cosine) / np.pi) ** bits
    return bits, int(np.ceil(np.log(missed) / np.log1p(-shared)))


@lru_cache(maxsize=8)
def rotations(dimension: int, count: int) -> np.ndarray:
    """``count`` random rotations side by side, the same on every machine."""
    draw = np.random.default_rng(dimension)
    return np.concatenate([np.linalg.qr(draw.normal(size=(dimension, dimension)))[0] for _ in range(count)], axis=1)


def unit_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and unit vectors of the rows that have a direction; all must have the length of the first."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    size = np.linalg.norm(flat, axis=1, keepdims=True)
    return flat / size, size


def encode(unit: np.ndarray, bits: int, bands: int) -> tuple[np.ndarray, np.ndarray]:
    """The band keys of unit vectors and the correction factor of their first rotation."""
    dimension = unit.shape[1]
    rotated = unit @ rotations(dimension, -(-bits * bands // dimension))
    factor = np.abs(rotated[:, :dimension]).sum(axis=1) / np.sqrt(dimension)
    signs = (rotated[:, :bits * bands] > 0).reshape(len(unit), bands, bits)
    key = signs @ (np.int64(1) << np.arange(bits, dtype=np.int64))
    return key, factor


def sign_vectors(vectors: DataFrame, bits: int, bands: int) -> DataFrame:
    """``vectors`` (``id``, ``vector``) with a direction, with ``bands`` and ``factor``."""
    def prepare():
        def find(column: pa.Array) -> list[pa.Array]:
            keys, factors = np.zeros((len(column), bands), np.int64), np.zeros(len(column), np.float32)
            dimensions = np.diff(column.offsets.to_numpy())
            for dimension in np.unique(dimensions):
                rows = np.flatnonzero(dimensions == dimension)
                unit, _ = unit_vectors(column.take(pa.array(rows)))
                key, factors[rows] = encode(unit, bits, bands)
                # Neither different bands nor vectors of other lengths meet.
                apart = mix(np.arange(bands).astype(np.uint64) + np.uint64(int(dimension) << 32))
                keys[rows] = mix(key.astype(np.uint64) ^ apart).view(np.int64)
            return [lists(pa.array(keys.reshape(-1)), np.full(len(column), bands)), pa.array(factors)]
        return find

    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = vectors.where(F.coalesce(F.forall("vector", number) & F.exists("vector", lambda x: x != 0), F.lit(False)))
    found = annotate(usable, [usable["vector"]], CODES, prepare)
    return found.select("kept.*", "found.*")


def link_vectors(signed: DataFrame, cosine: float = COSINE) -> DataFrame:
    """All pairs at or above ``cosine`` that share a band, as counts and connections. ``signed`` holds distinct
    vectors, each with the number of its ``copies``.

    Returns rows of two kinds: ``id`` and ``links``, vectors linked to it in some bucket, copies included, and ``id`` and
    ``other``, links enough to connect what the bucket connects. A pair counts in its first band only.
    """
    def compare(rows: pa.Table, pairs: Iterator) -> pa.RecordBatch:
        identifier, factor, copies = (rows.column(c).to_numpy() for c in ("id", "factor", "copies"))
        vectors = rows.column("vector").combine_chunks()
        bands = rows.column("bands").combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
        band = rows.column("band").to_numpy()
        dimensions = np.diff(vectors.offsets.to_numpy())
        first_of, second_of = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        unit = np.zeros((rows.num_rows, int(dimensions.max())))
        rotated = np.zeros(unit.shape, np.float32)
        for dimension in np.unique(dimensions):
            some = np.flatnonzero(dimensions == dimension)
            unit[some, :dimension] = unit_vectors(vectors.take(pa.array(some)))[0]
            rotated[some, :dimension] = unit[some, :dimension] @ rotations(int(dimension), 1)
        signs = np.sign(rotated) / np.sqrt(dimensions)[:, None].astype(np.float32)
        error = ERRORS * np.sqrt((1 - cosine ** 2) * np.maximum(1 / factor ** 2 - 1, 0) / np.maximum(dimensions - 1, 1))
        for first, second in pairs:
            for i in range(0, len(first), 50_000):
                a, b = first[i:i + 50_000], second[i:i + 50_000]
                estimate = np.einsum("ij,ij->i", signs[a], rotated[b]) / factor[a]
                maybe = (estimate >= cosine - error[a] - 1e-4) & (identifier[a] != identifier[b])
                a, b = a[maybe], b[maybe]
                linked = np.einsum("ij,ij->i", unit[a], unit[b]) >= cosine
                a, b = a[linked], b[linked]
                new = (bands[a] == bands[b]).argmax(axis=1) == band[a]
                first_of.append(a[new])
                second_of.append(b[new])
        first, second = np.concatenate(first_of), np.concatenate(second_of)
        links = np.bincount(np.concatenate([first, second]), np.concatenate([copies[second], copies[first]]), rows.num_rows).astype(np.int64)
        tree = spanning_pairs(rows.num_rows, first, second, np.zeros(len(first)))
        counted = np.flatnonzero(links)
        other = pa.array(np.concatenate([np.zeros(len(counted), np.int64), identifier[second[tree]]]),
                         mask=np.arange(len(counted) + len(tree)) < len(counted))
        return pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([identifier[counted], identifier[first[tree]]])), other,
            pa.array(np.concatenate([links[counted], np.zeros(len(tree), np.int64)]))], names=LINKS.fieldNames())

    members = signed.select("id", "vector", "copies", "factor", "bands", F.posexplode("bands").alias("band", "bucket"))
    return compare_buckets(place_members(members), LINKS, compare)


def near_duplicate_vectors(vectors: DataFrame, identifier: str = "vec_id", vector: str = "embedding", cosine: float = COSINE) -> DataFrame:
    """``id``, ``n_links``, ``component_id`` and ``kept`` of every vector.

    ``n_links`` counts the other vectors at or above ``cosine``, ``component_id`` is the smallest id that
    links reach, and that vector is the one to keep. Vectors that are null, empty or zero or hold
    null or non-finite numbers are linked to nothing, as are vectors of different lengths. Ids are
    whole numbers and should be unique; rows without one are left out. Equal vectors are compared once.
    """
    work_dir(vectors.sparkSession)  # checkpoints below
    given = vectors.select(F.col(identifier).alias("id"), F.col(vector).alias("vector")).where("id is not null")
    distinct = given.where("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count("id").alias("copies"))
    signed = sign_vectors(distinct, *plan_bands(given.count(), cosine)).checkpoint()
    links = link_vectors(signed, cosine).checkpoint()
    counts = links.where("links > 0").groupBy("id").agg(F.sum("links").alias("n_links"))
    edges = links.where("other is not null").select(F.col("id").alias("src"), F.col("other").alias("dst"))
    components = connected_components(signed.select(F.col("id").alias("node")), edges)
    found = (signed.where("copies > 1").select("vector", F.col("id").alias("first"), "copies"))
    named = given.join(found, "vector", "left").select("id", F.coalesce("first", "id").alias("node"), F.coalesce("copies", F.lit(1)).alias("copies"))
    component = F.coalesce("component", "id")  # vectors without a direction have none
    return (named.join(components, "node", "left").join(counts.withColumnRenamed("id", "node"), "node", "left")
            .select("id", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), component.alias("component_id"),
                    (F.col("id") == component).alias("kept")))


def vector_report(spark: SparkSession, root: str) -> DataFrame:
    """Links and components of all embeddings."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings")).withColumnRenamed("id", "vec_id")
