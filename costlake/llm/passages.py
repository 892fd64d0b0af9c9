"""Remove passages that an earlier document already holds.

First, short phrases that occur in several documents are found: one phrase is picked from each
window of words by its hash, so equal windows pick equal phrases. Documents are dealt into shards
of bounded size; each shard compiles the recurring phrases that it is told of into an Aho-Corasick
automaton and streams its documents through it. Only windows around a hit are compared exactly,
and all but the first document's copy of a window is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlake.llm.batches import BROADCAST_ROWS, annotate, byte_sizes, if_small, lists, slices
from costlake.llm.buckets import changes, whole_groups
from costlake.llm.pieces import spread
from costlake.llm.words import NOT_SPACE, Words, phrase_keys, split_words
from costlake.session import ship_package, work_dir
from costlake.sources.tables import read_table

#: Words of a window that counts as repeated, and of the phrases that stand for windows.
WINDOW, PHRASE = 13, 5
#: Text that one shard holds.
SHARD_BYTES = 16 << 20
#: Phrases that one automaton holds; a shard with more compiles several.
PHRASES = 150_000

CLEANED = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType()), T.StructField("text", T.StringType())])


def window_phrases(words: Words, window: int = WINDOW, phrase: int = PHRASE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first word of every window, the first word of the phrase that stands for it (the one with the
    smallest key, the leftmost of equals), and the keys of all phrases."""
    keys = phrase_keys(words.key, phrase)
    count = max(0, len(words.key) - window + 1)
    start = np.flatnonzero(words.row[:count] == words.row[window - 1:]) if count else np.zeros(0, np.int64)
    if not len(start):
        return start, start, keys
    best, least = np.zeros(count, np.int64), keys[:count].copy()
    for i in range(1, window - phrase + 1):
        smaller = keys[i:i + count] < least
        best[smaller] = i
        least[smaller] = keys[i:i + count][smaller]
    return start, start + best[start], keys


def recurring_phrases(documents: DataFrame) -> DataFrame:
    """``documents``: ``shard``, ``id``, ``text`` and ``content``, which tells rows apart that share an id. Returns, for each
    phrase that occurs in several of them, one place (``id``, ``content`` and word number) in each shard that has it."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, stop in slices(byte_sizes(batch.column(2))):
                part = batch.slice(first, stop - first)
                words = split_words(part.column(2), NOT_SPACE)
                _, place, keys = window_phrases(words)
                place = np.unique(place)
                row, key = words.row[place], keys[place]
                shard = part.column(0).to_numpy()[row]
                # One row for each phrase and shard, however many documents here share it.
                order = np.lexsort((row, shard, key))
                place, row, key, shard = place[order], row[order], key[order], shard[order]
                new_key = np.concatenate([[True], key[1:] != key[:-1]])[:len(key)]
                group = np.cumsum(new_key) - 1
                new = np.concatenate([[True], (key[1:] != key[:-1]) | (shard[1:] != shard[:-1])])[:len(key)]
                low, high = (np.zeros(group[-1] + 1 if len(group) else 0, np.int64) for _ in range(2))
                low[:] = len(part)
                np.minimum.at(low, group, row)
                np.maximum.at(high, group, row)
                yield pa.RecordBatch.from_arrays([
                    pa.array(key[new].view(np.int64)), pa.array(shard[new]), part.column(1).take(pa.array(row[new])), part.column(3).take(pa.array(row[new])),
                    pa.array((place - words.first[row])[new].astype(np.int32)), pa.array((low < high)[group[new]])],
                    names=["phrase", "shard", "id", "content", "place", "shared"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ("phrase",)):
            edges = np.concatenate([[0], changes(rows, ("phrase",)), [rows.num_rows]])
            shared, identifier = rows.column("shared").to_numpy().astype(np.int64), rows.column("id").to_numpy()
            several = np.maximum.reduceat(identifier, edges[:-1]) > np.minimum.reduceat(identifier, edges[:-1])
            wanted = np.repeat(several | (np.maximum.reduceat(shared, edges[:-1]) > 0), np.diff(edges))
            yield from rows.select(["shard", "id", "content", "place"]).filter(pa.array(wanted)).to_batches()

    picked = documents.select("shard", "id", "text", "content").mapInArrow(pick, "phrase long, shard int, id long, content long, place int, shared boolean")
    return picked.repartition("phrase").sortWithinPartitions("phrase").mapInArrow(repeated, "shard int, id long, content long, place int")


def spelled(sequence: np.ndarray) -> str:
    """Word numbers below a million as four letters each. Short alphabets keep the automaton's nodes
    small, and first letters have one of their own, so a match can only start at a word."""
    letters = sequence[:, None] >> np.array([15, 10, 5, 0]) & 31
    return (letters + np.array([64, 96, 96, 96])).astype(np.uint8).tobytes().decode("ascii")


def phrase_places(sequence: np.ndarray, places: np.ndarray, size: int) -> np.ndarray:
    """Whether one of the phrases of ``size`` words at ``places`` starts at each word of ``sequence``."""
    phrases = np.unique(sequence[places[:, None] + np.arange(size)], axis=0)
    hit = np.zeros(len(sequence) + 1, bool)
    for some in range(0, len(phrases), PHRASES):
        # Each automaton numbers its own words, from 1; all other words are 0.
        vocabulary, numbers = np.unique(phrases[some:some + PHRASES], return_inverse=True)
        number_of = np.zeros(int(sequence.max()) + 1, np.int64)
        number_of[vocabulary] = np.arange(1, len(vocabulary) + 1)
        automaton, letters = ahocorasick.Automaton(ahocorasick.STORE_LENGTH), spelled(numbers.reshape(-1) + 1)
        for i in range(0, len(letters), 4 * size):
            automaton.add_word(letters[i:i + 4 * size])
        automaton.make_automaton()
        for first in range(0, len(sequence), 1 << 20):
            text = spelled(number_of[sequence[first:first + (1 << 20) + size - 1]])
            ends = np.fromiter((end for end, _ in automaton.iter(text)), np.int64)
            hit[first + (ends + 1) // 4 - size] = True
    return hit


def row_keys(rows: pa.Table) -> np.ndarray:
    """The id of each row or, where several rows share it, a hash. ``content`` is 0 for all other rows."""
    return rows.column("id").to_numpy() ^ rows.column("content").to_numpy()


def repeated_windows(documents: pa.Table, phrases: pa.Table) -> pa.Table:
    """The windows of a shard that hold a recurring phrase, by key, document (``id`` and ``content``) and word number.

    A window that several documents of the shard share is settled here for all but the first of them:
    those rows have no key.
    """
    names = ["window", "id", "content", "place"]
    empty = pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.int64(), pa.int32())], names=names)
    if not phrases.num_rows or not documents.num_rows:
        return empty
    key = row_keys(documents)
    documents, key = documents.take(np.argsort(key, kind="stable")), np.sort(key)
    identifier, content = (documents.column(c).to_numpy() for c in ("id", "content"))
    words = split_words(documents.column("text").combine_chunks(), NOT_SPACE)
    _, sequence = np.unique(words.key, return_inverse=True)
    row = np.searchsorted(key, row_keys(phrases))
    hit = phrase_places(sequence, words.first[row] + phrases.column("place").to_numpy(), PHRASE)
    start, phrase, _ = window_phrases(words)
    start = start[hit[phrase]]
    if not len(start):
        return empty
    key = phrase_keys(words.key, WINDOW)[start]
    order = np.argsort(key, kind="stable")
    key, start = key[order], start[order]
    owner = identifier[words.row[start]]
    edges = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
    later = owner > np.repeat(np.minimum.reduceat(owner, edges), np.diff(np.append(edges, len(key))))
    return pa.table([pa.array(key.view(np.int64), mask=later), pa.array(owner), pa.array(content[words.row[start]]),
                     pa.array((start - words.first[words.row[start]]).astype(np.int32))], names=names)


def later_windows(found: DataFrame) -> DataFrame:
    """Of all windows that ``repeated_windows`` found, the words of those that a document with a smaller id
    holds too: ``id``, ``content`` and ``spans``, the first and one-past-last word numbers in turn."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, ("window",)):
            edges = np.concatenate([[0], changes(rows, ("window",)), [rows.num_rows]])
            owner = rows.column("id").to_numpy()
            later = owner > np.repeat(np.minimum.reduceat(owner, edges[:-1]), np.diff(edges))
            yield from rows.select(["id", "content", "place"]).filter(pa.array(later)).to_batches()

    open_ = found.where("window is not null").repartition("window").sortWithinPartitions("window").mapInArrow(judge, "id long, content long, place int")
    settled = found.where("window is null").select("id", "content", "place")
    places = open_.unionByName(settled).groupBy("id", "content").agg(F.sort_array(F.collect_set("place")).alias("places"))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column(2).flatten().to_numpy().astype(np.int64)
            row = np.repeat(np.arange(batch.num_rows), np.diff(batch.column(2).offsets.to_numpy()))
            new = np.concatenate([[True], (row[1:] != row[:-1]) | (place[1:] > place[:-1] + WINDOW)])[:len(place)]
            last = np.append(new[1:], True)[:len(place)]
            spans = np.stack([place[new], place[last] + WINDOW], axis=1).reshape(-1).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists(pa.array(spans), 2 * np.bincount(row[new], minlength=batch.num_rows))],
                                             names=["id", "content", "spans"])
    return places.mapInArrow(merge, "id long, content long, spans array<int>")


def remove_repeats(documents: DataFrame, identifier: str = "doc_id", text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Remove every word that lies in a window of ``WINDOW`` words which also starts in a document with a
    smaller id.

    Words are runs of anything but ASCII white space. Windows are judged on the texts as given. Returns
    ``kept`` (the document's columns) and ``found``: ``n_words``, ``n_removed`` and ``text``, the words left,
    joined by spaces. Null and empty texts have no words. Ids are whole numbers; rows that repeat an id
    do not make each other's words repeated, and rows without an id keep all words and repeat nothing.
    """
    spark = documents.sparkSession
    ship_package(spark)
    work_dir(spark)  # checkpoints below
    number, hashed = F.col(identifier).cast("long"), F.xxhash64(F.lit(1), text)
    texts = documents.select(number.alias("id"), F.col(text).alias("text"), hashed.alias("hash")).where("id is not null and text is not null")
    copies = texts.select("id", "hash", F.md5("text").alias("digest"), F.octet_length("text").alias("size")).checkpoint()
    # Rows that share an id, but not their text, are told apart by its hash.
    shared = copies.groupBy("id").agg(F.min("hash").alias("low"), F.max("hash").alias("high")).where("low < high").select("id", F.lit(True).alias("several")).checkpoint()
    content = F.when(F.col("several"), F.col("hash")).otherwise(0).alias("content")
    texts = texts.join(if_small(shared), "id", "left").select("id", "text", content)
    copies = copies.join(if_small(shared), "id", "left").select("id", content, "digest", "size")
    first = copies.groupBy("digest").agg(F.min("id").alias("first"))
    copied = copies.join(first, "digest").where("id > first").select("id", "content").distinct().checkpoint()
    shards = 1 + (copies.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES

    # A later copy of a whole text adds no window, and all of its windows are repeated.
    originals = texts.join(if_small(copied), ["id", "content"], "left_anti").withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    originals = originals.select("shard", "id", "text", "content")
    phrases = recurring_phrases(originals)
    found = originals.groupBy("shard").cogroup(phrases.groupBy("shard")).applyInArrow(repeated_windows, "window long, id long, content long, place int").checkpoint()
    everything = F.array(F.lit(0), F.lit(-1))  # of a copy, if it is as long as a window
    # These names are longer than any of the document's own columns.
    ids, contents, spans = (f"{name}{'_' * max(map(len, documents.columns))}" for name in ("id", "content", "spans"))
    removed = later_windows(found).unionByName(copied.select("id", "content", everything.alias("spans"))).toDF(ids, contents, spans).checkpoint()
    numbers = removed.agg(F.sum(F.size(spans))).first()[0] or 0
    removed = F.broadcast(removed) if numbers <= 4 * BROADCAST_ROWS else removed
    joined = documents.join(removed, (number == F.col(ids)) & ((F.col(contents) == 0) | (hashed == F.col(contents))), "left")

    def prepare():
        def find(column: pa.Array, spans: pa.Array) -> list[pa.Array]:
            words = split_words(column, NOT_SPACE)
            count = np.diff(words.first)
            spans = spans.fill_null([])
            start, end = spans.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, 2).T
            row = np.repeat(np.arange(len(spans)), np.diff(spans.offsets.to_numpy()) // 2)
            end = np.where(end < 0, np.where(count[row] >= WINDOW, count[row], 0), end)
            edge = np.zeros(len(words.key) + 1, np.int64)
            np.add.at(edge, words.first[row] + start, 1)
            np.add.at(edge, words.first[row] + end, -1)
            left = np.cumsum(edge[:-1]) == 0
            rest = np.bincount(words.row[left], minlength=len(count))
            return [pa.array(count), pa.array(count - rest), joined_words(words, np.flatnonzero(left), rest).cast(pa.string())]
        return find
    return annotate(joined, [joined[text], joined[spans]], CLEANED, prepare, keep or documents.columns)


def joined_words(words: Words, chosen: np.ndarray, per_row: np.ndarray) -> pa.Array:
    """The chosen words of each row, joined by single spaces."""
    length = words.end[chosen] - words.start[chosen] + 1  # with the space behind
    data = words.data[np.minimum(spread(words.start[chosen], length), len(words.data) - 1)]
    total = np.concatenate([[0], np.cumsum(length)])
    data[total[1:] - 1] = ord(" ")
    ends = total[np.concatenate([[0], np.cumsum(per_row)])]
    full = np.diff(ends) > 0
    data = np.delete(data, ends[1:][full] - 1)
    offsets = ends - np.concatenate([[0], np.cumsum(full)])
    return pa.LargeStringArray.from_buffers(len(per_row), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its words, those removed as repeats of earlier documents, and a digest of the rest."""
    found = remove_repeats(read_table(spark, root, "documents").select("doc_id", "text"), keep=["doc_id"])
    return found.select("kept.doc_id", "found.n_words", "found.n_removed", F.sha2("found.text", 256).alias("kept_sha256"))
