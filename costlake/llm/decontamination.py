"""Find passages of benchmark items in training documents.

Each task builds an FM-index over the runs of benchmark words in its documents and searches
all benchmark phrases in it backwards. Documents are neither shuffled nor joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from costlake.llm.batches import annotate, lists
from costlake.llm.fm_index import FmIndex
from costlake.llm.words import ALPHANUMERIC, LOWER, Words, split_words
from costlake.sources.tables import read_table

#: Consecutive words of an item that make a match.
WINDOW = 13
#: A document is contaminated when at least one in so many of its words lies in a match.
CONTAMINATED_ONE_IN = 20
#: Words that one index holds, and benchmark text that one pass searches.
INDEX_WORDS = 1 << 20
PASS_BYTES = 32 << 20

FOUND = StructType([StructField("n_words", IntegerType()),
                    StructField("spans", ArrayType(ArrayType(IntegerType()))),
                    StructField("items", ArrayType(StringType()))])


class Phrases:
    """The distinct windows of a set of items, as rows of word numbers with zeros in front."""

    def __init__(self, ids: list, texts: list, window: int):
        words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC, LOWER)
        self.vocabulary, number = np.unique(words.key, return_inverse=True)
        rows, owners = [], []
        for i, (first, stop) in enumerate(zip(words.first[:-1], words.first[1:])):
            item = number[first:stop] + 1
            for start in range(max(1, len(item) - window + 1) if len(item) else 0):
                part = item[start:start + window]
                rows.append(np.pad(part, (window - len(part), 0)))
                owners.append(i)
        table = np.array(rows, np.int64).reshape(-1, window)
        self.phrases, which = np.unique(table, axis=0, return_inverse=True)
        self.lengths = (self.phrases > 0).sum(axis=1)
        self.owners: list[set] = [set() for _ in self.phrases]
        for phrase, owner in zip(which.reshape(-1), owners):
            if ids[owner] is not None:
                self.owners[phrase].add(str(ids[owner]))

    def occurrences(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Phrase number and first word of every occurrence that lies in one row."""
        if not len(self.phrases) or not len(words.key):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, words.key), len(self.vocabulary) - 1)
        symbol = np.where(self.vocabulary[at] == words.key, at + 1, 0)
        # Runs of benchmark words; a word of another row starts a new run.
        known = symbol > 0
        breaks = np.flatnonzero(np.concatenate([[True], (known[1:] != known[:-1]) | (words.row[1:] != words.row[:-1])]))
        size = np.diff(np.append(breaks, len(known)))
        run = known[breaks] & (size >= self.lengths.min())
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        for text, place in self._pieces(symbol, breaks[run], size[run]):
            index = FmIndex(text, len(self.vocabulary))
            low, high = index.search(self.phrases)
            count = np.maximum(high - low, 0)
            phrase = np.repeat(np.arange(len(count)), count)
            rows = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
            found.append((phrase, place[index.locate(rows)]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def _pieces(self, symbol: np.ndarray, start: np.ndarray, size: np.ndarray):
        """Texts of bounded size for the index, and the word at each of their positions. A run
        longer than one index is cut into pieces that overlap by a window less one word, so each
        occurrence lies whole in exactly one piece."""
        window = self.phrases.shape[1]
        cuts = [(s + at, min(INDEX_WORDS + window - 1, n - at))
                for s, n in zip(start.tolist(), size.tolist())
                for at in range(0, n if n <= INDEX_WORDS else n - window + 1, INDEX_WORDS)]
        batch, total = [], 0
        for i, (first, length) in enumerate(cuts):
            batch.append((first, length))
            total += length + 1
            if total >= INDEX_WORDS or i == len(cuts) - 1:
                first, length = np.array(batch).T
                begin = np.cumsum(length + 1) - (length + 1)
                place = np.arange(total) - np.repeat(begin - first, length + 1)
                ends = begin + length
                text = symbol[np.minimum(place, len(symbol) - 1)]
                text[ends] = 0
                yield text, place
                batch, total = [], 0


def _once(phrase, at):
    """Drop an occurrence that two overlapping pieces both hold."""
    pair = np.unique(np.stack([phrase, at]), axis=1)
    return pair[0], pair[1]


def _searcher(ids: list, texts: list, window: int):
    def prepare():
        phrases = Phrases(ids, texts, window)

        def find(texts: pa.Array, spans: pa.Array | None = None, items: pa.Array | None = None) -> list[pa.Array]:
            words = split_words(texts, ALPHANUMERIC, LOWER)
            phrase, at = _once(*phrases.occurrences(words))
            covered = np.zeros(len(words.key) + 1, np.int64)
            np.add.at(covered, at, 1)
            np.add.at(covered, at + phrases.lengths[phrase] if len(at) else at, -1)
            hit = np.cumsum(covered[:-1]) > 0
            names: dict[int, set] = {}
            row = words.row[at]
            for r, p in set(zip(row.tolist(), phrase.tolist())):
                names.setdefault(r, set()).update(phrases.owners[p])
            for r, (old_spans, old_items) in enumerate(zip(spans.to_pylist(), items.to_pylist()) if spans is not None else ()):
                for start, end in old_spans:
                    hit[words.first[r] + start:words.first[r] + end] = True
                if old_items:
                    names.setdefault(r, set()).update(old_items)
            # Neighbouring and overlapping occurrences merge into one span of words.
            edge = np.concatenate([[False], (hit[1:] == hit[:-1]) & (words.row[1:] == words.row[:-1])])[:len(hit)]
            start = np.flatnonzero(hit & ~edge)
            end = np.flatnonzero(hit & ~np.append(edge[1:], False)) + 1 if len(hit) else start
            base = words.first[words.row[start]]
            bounds = np.stack([start - base, end - base], axis=1).astype(np.int32).reshape(-1)
            pairs = lists(pa.array(bounds), np.full(len(start), 2))
            per_row = np.bincount(words.row[start], minlength=len(texts))
            return [pa.array(np.diff(words.first).astype(np.int32)), lists(pairs, per_row),
                    pa.array([sorted(names.get(r, ())) for r in range(len(texts))], pa.list_(pa.string()))]
        return find
    return prepare


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                            item_text: str = "text", window: int = WINDOW, keep: list[str] | None = None) -> DataFrame:
    """Mark the words of each document that lie in a phrase of a benchmark item.

    Words are runs of ASCII letters and digits and non-ASCII characters, with A-Z in lower case.
    An item's phrases are its ``window`` consecutive words, or all its words if it has fewer.
    Returns ``kept`` (the document's columns) and ``found``: ``n_words``, ``spans`` (merged
    first and one-past-last word numbers) and ``items`` (sorted ids of the items found). Null or
    empty texts have no words; items without words or id add no name; repeated rows are judged
    alike. A benchmark above ``PASS_BYTES`` is searched in several passes over the same rows,
    so what a task holds stays bounded.
    """
    items = benchmark.select(F.col(item_id).alias("id"), F.col(item_text).alias("text")).where("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    parts = [items] if passes == 1 else [items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i) for i in range(passes)]
    out, inputs = documents, [documents[text]]
    for i, part in enumerate(parts):
        rows = part.collect()  # at most about PASS_BYTES
        last = i == len(parts) - 1
        out = annotate(out, inputs, FOUND, _searcher([r["id"] for r in rows], [r["text"] for r in rows], window),
                       keep=keep if last and len(parts) == 1 else None)
        if not last:
            out = out.select(*[F.col(f"kept.`{c}`") for c in documents.columns], F.col("found").alias("_found_before"))
            inputs = [out[text], out["_found_before.spans"], out["_found_before.items"]]
    if len(parts) > 1:
        out = out.select(F.struct(*[F.col(f"kept.`{c}`") for c in keep or documents.columns]).alias("kept"), "found")
    return out


def with_contamination(found: DataFrame) -> DataFrame:
    """Add ``n_hit`` and ``contaminated`` to the result of ``find_benchmark_passages``."""
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])
    return found.withColumn("n_hit", hit).withColumn(
        "contaminated", (F.col("n_hit") > 0) & (CONTAMINATED_ONE_IN * F.col("n_hit") >= F.col("found.n_words")))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its words, those inside benchmark phrases, and a digest of the items found."""
    found = find_benchmark_passages(read_table(spark, root, "documents").select("doc_id", "text"),
                                    read_table(spark, root, "benchmark"), keep=["doc_id"])
    return with_contamination(found).select(
        "kept.doc_id", F.col("found.n_words").cast("long").alias("n_words"), "n_hit",
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items"), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without those that benchmark passages contaminate; columns stay as they are."""
    return with_contamination(find_benchmark_passages(documents, benchmark)).where("not contaminated").select("kept.*")
