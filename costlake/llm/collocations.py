"""Find phrases of two or three words that keep together, for each language.

Only the longest windows are counted: each word with the next two words of its piece, padded where the
piece ends. ``ROLLUP`` then sums windows into the counts of all shorter phrases.

Most windows hold a pair of words that is too rare to matter. So windows first meet by their pair, and what
follows the last frequent part of a window is padded too; its shorter parts keep their exact counts. A pair
that is common within one batch is known to be frequent: its windows spread over all tasks instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from costlake.llm.batches import byte_sizes, lists, slices
from costlake.llm.pieces import spread
from costlake.llm.words import LOWER, mix, span_keys, split_words
from costlake.session import ship_package, work_dir
from costlake.sources.tables import read_table

#: Occurrences that make a phrase a candidate, the part of them inside a longer phrase that drops it, in
#: percent, and the phrases that each language reports.
FREQUENT, INSIDE, REPORTED = 10, 50, 2000
#: Windows of one pair in a batch from which on they need not meet.
COMMON = 100
#: Text that one batch, and one group of windows, holds.
BATCH_BYTES = 8 << 20

#: Bytes that end a piece, and those that belong to words.
BREAKS = np.array([b in b".,;:!?\n\v\f\r" for b in range(256)])
WORD = np.array([b not in b" \t.,;:!?\n\v\f\r" for b in range(256)])

_PACKED = "lang string, part long, words binary, sizes array<int>, counts array<int>, common array<boolean>"
_WINDOWS = "lang string, first string, second string, third string, n long"


def lead_columns(texts: pa.Array):
    """The words of a column, and for each word how many of the next two lie in its piece."""
    words = split_words(texts, WORD, LOWER)
    piece = np.cumsum(BREAKS[words.data])[words.start]
    joined = (piece[1:] == piece[:-1]) & (words.row[1:] == words.row[:-1])
    lead = np.append(joined, False)[:len(words.start)]
    return words, lead.astype(np.int64) + (lead & np.append(lead[1:], False)[:len(lead)])


def window_keys(keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A key for the first two words of each window, and one for all three. Padding has the key 0."""
    pair = mix(mix(keys[0]) + keys[1])
    return pair, mix(pair + keys[2])


def packed_windows(documents: DataFrame, parts: int) -> DataFrame:
    """The distinct windows of each batch, packed by language and the part in which equal pairs meet."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, stop in slices(byte_sizes(batch.column(1)), BATCH_BYTES):
                some = batch.slice(begin, stop - begin)
                for lang in some.column(0).unique().to_pylist():
                    packed = pack_texts(some.column(1).filter(pa.compute.equal(some.column(0), lang)), parts)
                    if packed:
                        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(packed[0])), *packed], names=["lang", "part", "words", "sizes", "counts", "common"])
    return documents.select("lang", "text").mapInArrow(pack, _PACKED)


def pack_texts(texts: pa.Array, parts: int) -> list[pa.Array]:
    words, lead = lead_columns(texts)
    if not len(lead):
        return []
    place = np.arange(len(lead))
    follow = [np.minimum(place + i, len(lead) - 1) for i in range(3)]
    pair, whole = window_keys([np.where(lead >= i, words.key[follow[i]], 0) for i in range(3)])
    which, keys = pd.factorize(whole)
    count, one = np.bincount(which), np.zeros(len(keys), np.int64)
    one[which] = place
    pair, lead = pair[one], lead[one]
    which, keys_of_pairs = pd.factorize(pair)
    common = (np.bincount(which, weights=count)[which] >= COMMON) & (lead > 0)
    # A common pair leaves a mark where its other windows meet: a window without a third word that counts 0.
    marks = np.unique(np.where(common, which, -1), return_index=True)[1]
    marks = marks[common[marks]]
    home = np.concatenate([np.where(common, keys, pair), pair[marks]]) % np.uint64(parts)
    one, lead = np.concatenate([one, one[marks]]), np.concatenate([lead, np.ones(len(marks), np.int64)])
    count = np.concatenate([count, np.zeros(len(marks), np.int64)])
    common = np.concatenate([common, np.ones(len(marks), bool)])
    order = np.argsort(home, kind="stable")
    home, one, lead, count, common = home[order], one[order], lead[order], count[order], common[order]
    at = np.stack([np.minimum(one + i, len(words.start) - 1) for i in range(3)], axis=1)
    size = np.where(lead[:, None] >= np.arange(3), (words.end - words.start)[at], 0)
    text = words.data[spread(words.start[at].reshape(-1), size.reshape(-1))]
    edges = np.flatnonzero(np.diff(home.astype(np.int64), prepend=-1))
    rows = np.diff(np.append(edges, len(home)))
    ends = np.concatenate([[0], np.cumsum(size.sum(axis=1))])[np.append(edges, len(home))]
    return [pa.array(home[edges].astype(np.int64)), pa.array([text[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
            lists(pa.array(size.reshape(-1).astype(np.int32)), 3 * rows), lists(pa.array(count.astype(np.int32)), rows), lists(pa.array(common), rows)]


def padded_windows(table: pa.Table) -> pa.Table:
    """Add up the windows that met, and pad what cannot belong to a frequent phrase."""
    data = np.frombuffer(b"".join(table.column("words").to_pylist()) + bytes(8), np.uint8)
    size, count, common = (table.column(c).combine_chunks().flatten().to_numpy(zero_copy_only=False) for c in ("sizes", "counts", "common"))
    size = size.astype(np.int64)
    start = np.cumsum(size) - size
    keys = np.where(size > 0, span_keys(data, start, start + size), np.uint64(0)).reshape(-1, 3)
    pair, whole = window_keys(list(keys.T))

    def total(key: np.ndarray, values: np.ndarray) -> np.ndarray:
        which = pd.factorize(key)[0]
        return np.bincount(which, weights=values)[which]
    known = total(pair, common) > 0
    length = np.where(known | (total(whole, count) >= FREQUENT), 3, np.where(total(pair, count) >= FREQUENT, 2, 1))
    size = np.where(length[:, None] > np.arange(3), size.reshape(-1, 3), 0)
    which, keys = pd.factorize(np.where(length == 3, whole, np.where(length == 2, pair, mix(keys[:, 0]))))
    n, one = np.bincount(which, weights=count).astype(np.int64), np.zeros(len(keys), np.int64)
    one[which] = np.arange(len(which))
    one, n = one[n > 0], n[n > 0]
    words = [strings(data, start.reshape(-1, 3)[one, i], size[one, i]) for i in range(3)]
    return pa.table([pa.array([table.column("lang")[0].as_py()] * len(n), pa.string()), *words, pa.array(n)], names=["lang", "first", "second", "third", "n"])


def strings(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(data[spread(start, size)]))


def phrase_counts(documents: DataFrame) -> DataFrame:
    """``lang``, ``first``, ``second``, ``third``, ``n``: all phrases of up to three words that occur ``FREQUENT`` times, the
    words they lack being null, and for each language a row without words that counts all of its words."""
    ship_package(documents.sparkSession)
    work_dir(documents.sparkSession)
    parts = 1 + (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BATCH_BYTES
    windows = packed_windows(documents, parts).groupBy("lang", "part").applyInArrow(padded_windows, _WINDOWS)
    sums = windows.rollup("lang", "first", "second", "third").agg(F.sum("n").alias("n"))
    padding = (F.col("second") == "") | (F.col("third") == "")
    wanted = F.col("lang").isNotNull() & ~F.coalesce(padding, F.lit(False)) & (F.col("first").isNull() | (F.col("n") >= FREQUENT))
    return sums.where(wanted).checkpoint()


def mine_collocations(documents: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Each language's phrases of two or three words that occur together most, given how often their parts do.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of the two parts at its weakest cut,
    ``n``, the words of the language, and ``score``, a million times a * a / (l * r), rounded down. Phrases that mostly
    occur inside a longer one are left out. A null language counts as ``und`` and a null text as empty. Repeated rows count
    as often as they occur; ids do not matter.
    """
    counts = phrase_counts(documents.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")))
    words = counts.where("first is not null and second is null").select("lang", F.col("first").alias("word"), "n")
    pairs = counts.where("second is not null and third is null").select("lang", "first", "second", "n")
    triples = counts.where("third is not null").select("lang", "first", "second", "third", F.col("n").alias("a"))

    def count_of(table: DataFrame, name: str, **columns: str) -> DataFrame:
        return table.select("lang", *[F.col(c).alias(new) for c, new in columns.items()], F.col("n").alias(name))

    def score(left: str, right: str):
        product = F.col("a").cast("decimal(38,0)") * F.col("a").cast("decimal(38,0)") * F.lit(1_000_000).cast("decimal(38,0)")
        return F.call_function("div", product, F.col(left).cast("decimal(38,0)") * F.col(right).cast("decimal(38,0)"))

    two = (pairs.withColumnRenamed("n", "a").join(count_of(words, "l", word="first"), ["lang", "first"]).join(count_of(words, "r", word="second"), ["lang", "second"]))
    longer = triples.select("lang", "first", "second", "a").unionByName(triples.select("lang", F.col("second").alias("first"), F.col("third").alias("second"), "a"))
    longer = longer.groupBy("lang", "first", "second").agg(F.max("a").alias("inside"))
    two = two.join(longer, ["lang", "first", "second"], "left").where(f"inside is null or 100 * inside < {INSIDE} * a")
    two = two.select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", "l", "r", score("l", "r").alias("score"))

    three = (triples.join(count_of(words, "l1", word="first"), ["lang", "first"]).join(count_of(pairs, "r1", first="second", second="third"), ["lang", "second", "third"])
             .join(count_of(pairs, "l2", first="first", second="second"), ["lang", "first", "second"]).join(count_of(words, "r2", word="third"), ["lang", "third"]))
    cuts = F.least(*[F.struct(score(f"l{k}", f"r{k}").alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")) for k in (1, 2)])
    three = three.select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a", cuts.alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = two.unionByName(three)
    for groups in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):  # first within parts of a language
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order)).cast("long")).where(F.col("rank") <= REPORTED)
    totals = counts.where("first is null").select("lang", "n")
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocation_report(spark: SparkSession, root: str) -> DataFrame:
    """The collocations of all documents."""
    return mine_collocations(read_table(spark, root, "documents"))
