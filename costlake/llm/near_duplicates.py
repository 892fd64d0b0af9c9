"""Near-duplicate documents by weighted MinHash over TF-IDF weighted shingles.

Each text becomes a set of five-word shingles with a weight each. Improved consistent weighted
sampling draws shingles so that two texts agree in a draw with the probability of their weighted
Jaccard similarity. Bands of draws propose pairs, and the exact weighted similarity decides.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlake.llm.batches import annotate, byte_sizes, if_small, lists, slices
from costlake.llm.buckets import PLACE, changes, compare_buckets, place_members, spanning_pairs
from costlake.llm.words import ALPHANUMERIC, LOWER, Words, mix, phrase_keys, split_words
from costlake.operators.graph import connected_components
from costlake.session import ship_package, work_dir
from costlake.sources.tables import read_table

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 3
#: Of all draws, two texts must share this part to be compared exactly. At the similarity above,
#: fewer are shared once in about 50,000 pairs.
SHARED = 0.5
#: Counters for shingle frequencies. Their number is fixed: what other shingles add to a counter
#: is a share of the documents that does not grow with the corpus.
COUNTERS = 1 << 20
#: Shingles in fewer than this share of the documents all count as equally rare.
RARE = 0.1

#: Texts of a hot bucket that are compared exactly at a time, and the columns of their matrix.
TEXT_BLOCK, COLUMNS = 500, 2048

LINK = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.LongType())])

_SAMPLES = 1 << 16
_uniform = (np.arange(_SAMPLES) + 0.5) / _SAMPLES


def _gamma_quantiles(uniform: np.ndarray) -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution, by bisection of its distribution function."""
    low, high = np.zeros(len(uniform)), np.full(len(uniform), 50.0)
    for _ in range(60):
        middle = (low + high) / 2
        below = 1 - (1 + middle) * np.exp(-middle) < uniform
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return low


_GAMMA = _gamma_quantiles(_uniform).astype(np.float32)
_EXPONENTIAL = -np.log(_uniform).astype(np.float32)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, key and number of repeats of each distinct shingle of each row. A row with fewer words than
    a shingle has one shingle of all its words; a row without words has none."""
    count = np.diff(words.first)
    key = phrase_keys(words.key, SHINGLE)
    whole = np.flatnonzero(words.row[:len(key)] == words.row[SHINGLE - 1:]) if len(key) else np.zeros(0, np.int64)
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    whole_text = [mix(np.array([sum(int(k) * 31 ** i for i, k in enumerate(words.key[a:b])) % (1 << 64)], np.uint64))[0]
                  for a, b in zip(words.first[short], words.first[short + 1])]
    row = np.concatenate([words.row[whole], short]).astype(np.uint64)
    key = np.concatenate([key[whole], np.array(whole_text, np.uint64)])
    # Sorting one number per shingle is fastest: the row in the upper 20 bits, the key below.
    both, repeats = np.unique(row << np.uint64(44) | key >> np.uint64(20), return_counts=True)
    return (both >> np.uint64(44)).astype(np.int64), both & np.uint64((1 << 44) - 1), repeats


def counter_of(key: np.ndarray) -> np.ndarray:
    return (mix(key) % np.uint64(COUNTERS)).astype(np.int64)


def rarity(documents: DataFrame, text: str = "text") -> np.ndarray:
    """A weight from 1 (in every document) to 2 (in less than ``RARE`` of them) for each counter.

    All documents are counted, into a table of fixed size for each task; the tables are added up.
    """
    ship_package(documents.sparkSession)
    part = 1 << 12

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, rows = np.zeros(COUNTERS, np.int64), 0
        for batch in batches:
            for piece in _pieces(batch.column(0)):
                table += np.bincount(counter_of(shingles(split_words(piece, ALPHANUMERIC, LOWER))[1]), minlength=COUNTERS)
                rows += len(piece)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, COUNTERS // part, dtype=np.int32)), pa.array(
                [np.array([rows], np.int32), *table.astype(np.int32).reshape(-1, part)], pa.list_(pa.int32()))], names=["part", "counts"])

    def add(key: tuple, tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(x.values.to_numpy().astype(np.int64) for batch in tables for x in batch.column(1))
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([total], pa.list_(pa.int64()))], names=["part", "counts"])

    counted = documents.select(text).mapInArrow(count, "part int, counts array<int>")
    rows = counted.groupBy("part").applyInArrow(add, "part int, counts array<bigint>").toArrow().sort_by("part")
    if not rows.num_rows:
        return np.ones(COUNTERS, np.float32)
    counts = rows.column("counts").combine_chunks().flatten().to_numpy()
    share = np.clip(counts[1:] / counts[0], RARE, 1)
    return (1 + np.log(share) / np.log(RARE)).astype(np.float32)


def _pieces(texts: pa.Array) -> Iterator[pa.Array]:
    for start, stop in slices(byte_sizes(texts)):
        yield texts.slice(start, stop - start)


def weighted_shingles(texts: pa.Array, rare: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, key and TF-IDF weight of each distinct shingle; repeats count by their logarithm."""
    row, key, repeats = shingles(split_words(texts, ALPHANUMERIC, LOWER))
    return row, key, (1 + np.log(repeats)).astype(np.float32) * rare[counter_of(key)]


def draw(row: np.ndarray, key: np.ndarray, weight: np.ndarray, number: int) -> np.ndarray:
    """One consistent weighted sample from each row that has shingles, as a 64-bit value.

    With r and c from Gamma(2, 1) and b uniform, all fixed by shingle and draw, the sample is the
    shingle with the smallest ln c - r (t - b + 1), where t = floor(ln weight / r + b).
    """
    start = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]])) if len(row) else row
    if not len(start):
        return np.zeros(0, np.uint64)
    bits = mix(key + np.uint64((number + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
    part = [(bits >> np.uint64(s) & np.uint64(0xFFFF)).astype(np.int32) for s in (0, 16, 32, 48)]
    r, b = _GAMMA[part[0]], part[1] * np.float32(1 / _SAMPLES)
    t = np.floor(np.log(weight) / r + b)
    value = np.log(_EXPONENTIAL[part[2]] + _EXPONENTIAL[part[3]]) - r * (t - b + 1)
    # Floats as integers of the same order, with the shingle and t below, so one minimum finds both.
    order = value.astype(np.float32).view(np.int32).astype(np.int64)
    order = np.where(order < 0, ~order & 0xFFFFFFFF, order | 0x80000000).astype(np.uint64)
    name = mix(key ^ (t.astype(np.int64).astype(np.uint64) << np.uint64(44))) & np.uint64(0xFFFFFFFF)
    return np.minimum.reduceat(order << np.uint64(32) | name, start)


def sign_texts(documents: DataFrame, rare: np.ndarray, identifier: str = "doc_id", text: str = "text") -> DataFrame:
    """``id``, ``bands`` (a key for each band) and ``draws`` (one byte per draw) of every text with words."""
    signature = T.StructType([T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("draws", T.BinaryType())])
    table = documents.sparkSession.sparkContext.broadcast(rare)  # COUNTERS floats, whatever the corpus

    def prepare():
        def find(texts: pa.Array) -> list[pa.Array]:
            row, key, weight = weighted_shingles(texts, table.value)
            draws = np.stack([draw(row, key, weight, i) for i in range(BANDS * ROWS)], axis=1)
            bands = np.stack([phrase_keys(draws[:, i * ROWS:(i + 1) * ROWS].reshape(-1), ROWS)[::ROWS] + np.uint64(i)
                              if len(draws) else draws[:, 0] for i in range(BANDS)], axis=1)
            filled = np.zeros(len(texts), bool)
            filled[row] = True
            number = np.where(filled, np.cumsum(filled) - 1, -1)
            sketch = [draws[n].astype(np.uint8).tobytes() if n >= 0 else None for n in number.tolist()]
            return [lists(pa.array(bands.reshape(-1).view(np.int64)), filled * BANDS), pa.array(sketch, pa.binary())]
        return find

    found = annotate(documents, [documents[text]], signature, prepare, [identifier])
    return found.where("found.draws is not null").select(F.col(f"kept.`{identifier}`").alias("id"), "found.*")


def likely_partners(rows: pa.Table, pairs: Iterator) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Of pairs of rows, those with different ``label`` that share ``SHARED`` of their draws, and how many."""
    draws = np.frombuffer(b"".join(rows.column("draws").to_pylist()), np.uint8).reshape(rows.num_rows, -1)
    label = rows.column("label").to_numpy()
    for first, second in pairs:
        apart = label[first] != label[second]
        first, second = first[apart], second[apart]
        shared = (draws[first] == draws[second]).sum(axis=1)
        near = shared >= SHARED * BANDS * ROWS
        yield first[near], second[near], shared[near]


def bucket_members(signed: DataFrame) -> DataFrame:
    return place_members(signed.select("id", "label", "draws", F.explode("bands").alias("bucket")), "label")


def spanning_candidates(signed: DataFrame) -> DataFrame:
    """Pairs ``a < b`` of likely partners: in each bucket the likeliest ones that connect all of them."""
    def compare(rows: pa.Table, pairs: Iterator) -> pa.RecordBatch:
        found = [(np.zeros(0, np.int64),) * 3, *likely_partners(rows, pairs)]
        first, second, shared = (np.concatenate(x) for x in zip(*found))
        return _links(rows, first, second, shared)

    return compare_buckets(bucket_members(signed), LINK, compare).distinct()


def _links(rows: pa.Table, first: np.ndarray, second: np.ndarray, weight: np.ndarray) -> pa.RecordBatch:
    """The ids of the heaviest pairs that connect what all the pairs connect."""
    tree = spanning_pairs(rows.num_rows, first, second, weight)
    identifier = rows.column("id").to_numpy()
    a, b = identifier[first[tree]], identifier[second[tree]]
    return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])


def unsettled_members(signed: DataFrame) -> DataFrame:
    """``bucket``, ``id`` and ``label`` of members that have a likely partner with another label there."""
    def compare(rows: pa.Table, pairs: Iterator) -> pa.RecordBatch:
        has_partner = np.zeros(rows.num_rows, bool)
        for first, second, _ in likely_partners(rows, pairs):
            has_partner[first] = has_partner[second] = True
        kept = rows.select(["bucket", "id", "label"]).filter(pa.array(has_partner)).combine_chunks()
        return pa.RecordBatch.from_arrays([pa.array(c.to_numpy()) for c in kept.columns], names=kept.column_names)

    member = T.StructType([T.StructField(c, T.LongType()) for c in ("bucket", "id", "label")])
    return compare_buckets(bucket_members(signed), member, compare).distinct()


def common_weight(texts: pa.Array, rare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The weight that each two different texts have in common, as a matrix, and the weight of each text.

    A shingle's n-th repeat is a feature of its own with the weight that it adds. Then what two texts
    have in common, the sum of the smaller weights, is a product of matrices. It is added up over
    some columns at a time, and features of only one text are left out.
    """
    row, key, repeats = shingles(split_words(texts, ALPHANUMERIC, LOWER))
    repeat = np.arange(repeats.sum()) - np.repeat(np.cumsum(repeats) - repeats, repeats) + 1
    row, key = np.repeat(row, repeats), np.repeat(key, repeats)
    added = rare[counter_of(key)] * np.where(repeat == 1, 1, np.log(repeat / np.maximum(repeat - 1, 1)))
    total = np.bincount(row, added, len(texts))
    _, column, uses = np.unique(mix(key) + repeat.astype(np.uint64), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    row, column, added = row[shared], (np.cumsum(uses > 1) - 1)[column[shared]], added[shared]
    order = np.argsort(column, kind="stable")
    row, column, added = row[order], column[order], np.sqrt(added[order]).astype(np.float32)
    common = np.zeros((len(texts), len(texts)))
    for low in range(0, column[-1] + 1 if len(column) else 0, COLUMNS):
        start, stop = np.searchsorted(column, [low, low + COLUMNS])
        part = np.zeros((len(texts), min(COLUMNS, column[-1] + 1 - low)), np.float32)
        part[row[start:stop], column[start:stop] - low] = added[start:stop]
        common += part @ part.T
    return common, total


def links_in_buckets(members: DataFrame, texts: DataFrame, rare: np.ndarray, similarity: float) -> DataFrame:
    """Links between members of a bucket with different labels, by the exact similarity of all of them.

    Each text is sent once to each bucket (or pair of blocks of a hot one), not once for each pair.
    """
    table = texts.sparkSession.sparkContext.broadcast(rare)
    known = texts.join(if_small(members.select("id").distinct()), "id", "left_semi").dropDuplicates(["id"])

    def compare(rows: pa.Table, pairs: Iterator) -> pa.RecordBatch:
        label, found = rows.column("label").to_numpy(), [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        edges = [0, *changes(rows, PLACE), rows.num_rows]
        for start, stop in zip(edges, edges[1:]):
            common, total = common_weight(rows.column("text").slice(start, stop - start).combine_chunks(), table.value)
            share = common / np.maximum(total[:, None] + total - common, 1e-9)
            first, second = np.nonzero(np.triu(share >= similarity, 1) & (label[start:stop, None] != label[start:stop]))
            found.append((first + start, second + start, share[first, second]))
        return _links(rows, *(np.concatenate(x) for x in zip(*found)))

    return compare_buckets(place_members(members, "label", TEXT_BLOCK).join(known, "id"), LINK, compare).distinct()


def linked_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` of what ``links`` (``src``, ``dst``) connect; nodes without a link take no part."""
    return connected_components(links.select(F.explode(F.array("src", "dst")).alias("node")).distinct(), links)


def weighted_jaccard(pairs: DataFrame, texts: DataFrame, rare: np.ndarray, identifier: str, text: str) -> DataFrame:
    """The exact ``similarity`` of the texts of each pair of ids."""
    table = texts.sparkSession.sparkContext.broadcast(rare)
    known = texts.select(F.col(identifier).alias("id"), F.col(text).alias("text"))
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    known = known.join(if_small(wanted), "id", "left_semi")  # before the texts are shuffled
    both = pairs.join(known.toDF("a", "left"), "a").join(known.toDF("b", "right"), "b")

    def prepare():
        def find(left: pa.Array, right: pa.Array) -> list[pa.Array]:
            sides = [weighted_shingles(x, table.value) for x in (left, right)]
            place = np.concatenate([row.astype(np.uint64) << np.uint64(44) | key for row, key, _ in sides])
            weight = np.concatenate([w for _, _, w in sides]).astype(np.float64)
            row = np.concatenate([r for r, _, _ in sides])
            order = np.argsort(place, kind="stable")
            place, sorted_weight = place[order], weight[order]
            twice = np.flatnonzero(place[1:] == place[:-1])
            common = np.bincount((place[twice] >> np.uint64(44)).astype(np.int64),
                                 np.minimum(sorted_weight[twice], sorted_weight[twice + 1]), len(left))
            total = np.bincount(row, weight, len(left)) - common
            return [pa.array(common / np.maximum(total, 1e-9))]
        return find

    result = T.StructType([T.StructField("similarity", T.DoubleType())])
    return annotate(both, [both["left"], both["right"]], result, prepare, ["a", "b"]).select("kept.*", "found.similarity")


def near_duplicate_classes(documents: DataFrame, identifier: str = "doc_id", text: str = "text",
                           similarity: float = SIMILARITY) -> DataFrame:
    """``id``, ``class_id`` and ``kept`` of every document.

    Two documents are linked if their texts are equal or their shingles have a weighted Jaccard
    similarity of at least ``similarity``; a class is whatever links connect, named by its smallest
    id, and that document is the one to keep. Texts without words are linked to equal texts only.
    A null text is linked to nothing. Ids are whole numbers and should be unique; rows that repeat
    an id share its class, and rows without an id are left out.
    """
    work_dir(documents.sparkSession)  # checkpoints below
    documents = documents.where(F.col(identifier).isNotNull())
    content = F.coalesce(F.md5(text), F.concat(F.lit("no text "), F.col(identifier)))
    copies = documents.select(F.col(identifier).alias("id"), content.alias("content")).checkpoint()
    first = copies.groupBy("content").agg(F.min("id").alias("first"))
    owner = copies.join(first, "content").select("id", "first").checkpoint()
    firsts = owner.where("id = first").select("id").distinct()
    rare = rarity(documents, text)
    signed = sign_texts(documents, rare, identifier, text).join(firsts, "id", "left_semi").dropDuplicates(["id"]).checkpoint()

    nodes = owner.select(F.col("first").alias("node")).distinct()
    pairs = spanning_candidates(signed.withColumn("label", F.col("id"))).checkpoint()
    judged = weighted_jaccard(pairs, documents, rare, identifier, text)
    links = judged.where(F.col("similarity") >= similarity).select(F.col("a").alias("src"), F.col("b").alias("dst")).checkpoint()
    classes = nodes.join(if_small(linked_components(links)), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")).checkpoint()
    # Likely partners that are still apart, because the spanning pairs skipped them or were not similar enough.
    labelled = signed.join(classes.select(F.col("node").alias("id"), F.col("component").alias("label")), "id")
    unsettled = unsettled_members(labelled).checkpoint()
    texts = documents.select(F.col(identifier).alias("id"), F.col(text).alias("text"))
    more = links_in_buckets(unsettled, texts, rare, similarity).checkpoint()
    if more.take(1):
        # Whole classes merge, so only their names are connected.
        for end in ("a", "b"):
            named = classes.select(F.col("node").alias(end), F.col("component").alias(f"class_{end}"))
            more = more.join(named, end)
        merged = linked_components(more.select(F.col("class_a").alias("src"), F.col("class_b").alias("dst")))
        classes = classes.join(if_small(merged.toDF("component", "merged")), "component", "left").select(
            "node", F.coalesce("merged", "component").alias("component"))
    return owner.distinct().join(classes, owner["first"] == classes["node"]).select(
        "id", F.col("component").alias("class_id"), (F.col("id") == F.col("component")).alias("kept"))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate class of every document and whether it is the one to keep."""
    return near_duplicate_classes(read_table(spark, root, "documents").select("doc_id", "text")).withColumnRenamed("id", "doc_id")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without all but one of each near-duplicate class.

    Of rows that repeat both id and text, one stays. Documents without an id cannot be told apart, so
    all of them stay.
    """
    kept = near_duplicate_classes(documents).where("kept").select(F.col("id").alias("doc_id")).distinct().checkpoint()
    rows = documents.join(if_small(kept), "doc_id", "left_semi").select(*documents.columns)
    repeated = documents.groupBy("doc_id").count().where("doc_id is not null and count > 1").select("doc_id").checkpoint()
    if repeated.take(1):  # so that texts are shuffled only where ids repeat
        repeated = if_small(repeated)
        rows = rows.join(repeated, "doc_id", "left_anti").unionByName(
            rows.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(*documents.columns)
    return rows.unionByName(documents.where("doc_id is null"))
