"""Align the tokens of two tokenizers on the same texts, and weigh each pair by the documents that link it.

Documents with the same text share their alignment: texts meet by their full content, each distinct
one is encoded and aligned once, and its links count as often as documents hold it. A second step looks
the corpus-wide counts up, and the measures of a text go back to all documents that hold it.

A text is stored with a digest, its measures and its distinct linked pairs, so nothing is encoded twice.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlake.llm.batches import annotate, lists
from costlake.llm.pieces import MODEL_FILE, SPACE, spread
from costlake.llm.stretches import BYTE_FILE, ByteTokenizer, Stretches, split_stretches, tokenizer_path
from costlake.session import snapshot_path, work_dir, write_snapshot
from costlake.sources.tables import read_table

#: Pair counts that are sent to the executors at once, 16 bytes each; more are sent in turns.
PAIRS_AT_ONCE = 4_000_000
#: Text that is aligned at once. More shares more words but takes more memory.
BATCH_BYTES = 1 << 20

MEASURES = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNED = T.StructType([*[T.StructField(c, T.LongType()) for c in MEASURES], T.StructField("groups_sha256", T.StringType()),
                        T.StructField("pairs", T.ArrayType(T.LongType())), T.StructField("times", T.ArrayType(T.IntegerType()))])


class PieceTokenizer:
    """A SentencePiece model, given as the content of its file, with the bytes that each id stands for."""

    def __init__(self, file: bytes):
        self.file = file
        self.model = sentencepiece.SentencePieceProcessor(model_proto=file)
        self.size = self.model.get_piece_size()
        content = [bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace(SPACE, " ").encode()
                   for i in range(self.size) for piece in [self.model.id_to_piece(i)]]
        self.content = np.frombuffer(b"".join(content), np.uint8)
        self.length = np.array([len(c) for c in content])
        self.start = np.cumsum(self.length) - self.length

    @classmethod
    def load(cls, path: str) -> "PieceTokenizer":
        with open(path, "rb") as file:
            return cls(file.read())

    def __reduce__(self):
        return PieceTokenizer, (self.file,)

    def encode_stretches(self, parts: Stretches) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all distinct stretches, flat, and their number for each. The model adds the first space."""
        texts = [parts.data[a + 1:b].tobytes().decode() for a, b in zip(parts.start[parts.one].tolist(), parts.end[parts.one].tolist())]
        # A lone space at the end of a text is all that the model adds, and would give no pieces.
        ids = [own or [self.model.piece_to_id(SPACE)] for own in self.model.encode(texts, num_threads=1)]
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter(chain.from_iterable(ids), np.int64, int(count.sum())), count


class Aligned:
    """The distinct stretches of a column, each aligned: ``links`` as codes of the two ids, and ``written`` out."""

    def __init__(self, parts: Stretches, first: ByteTokenizer, second: PieceTokenizer):
        a, self.n_a = first.encode_stretches(parts)
        b, self.n_b = second.encode_stretches(parts)
        start, size = parts.start[parts.one], (parts.end - parts.start)[parts.one]
        # Bytes of the second tokenizer must be those of the text; the first one keeps every text.
        made = np.concatenate([[0], np.cumsum(second.length[b])])[np.concatenate([[0], np.cumsum(self.n_b)])]
        self.lossless = np.diff(made) == size
        same = np.flatnonzero(self.lossless)
        content = second.content[spread(second.start[b], second.length[b])]
        differs = parts.data[spread(start[same], size[same])] != content[spread(made[:-1][same], size[same])]
        wrong = np.concatenate([[0], np.cumsum(differs)])[np.concatenate([[0], np.cumsum(size[same])])]
        self.lossless[same[np.diff(wrong) > 0]] = False

        # Lay the lossless stretches end to end. Each piece of text between two neighbouring token ends links one pair.
        a, b = a[np.repeat(self.lossless, self.n_a)], b[np.repeat(self.lossless, self.n_b)]
        end_a, end_b, edge = np.cumsum(first.length[a]), np.cumsum(second.length[b]), np.cumsum(np.where(self.lossless, size, 0))
        total = int(edge[-1]) if len(edge) else 0
        in_a, in_b = np.zeros(total + 1, bool), np.zeros(total + 1, bool)
        in_a[end_a], in_b[end_b] = True, True
        ends = np.flatnonzero(in_a | in_b)
        link_a, link_b = (np.cumsum(x[ends]) - x[ends] for x in (in_a, in_b))
        self.pairs = a[link_a] * second.size + b[link_b]
        self.first_link = np.searchsorted(ends, np.concatenate([[0], edge]), "right")
        shared = np.flatnonzero(in_a & in_b)
        self.groups = np.diff(np.searchsorted(shared, np.concatenate([[0], edge]), "right"))
        self.n_links = np.diff(self.first_link)
        self.written = written(a, b, np.cumsum(in_a & in_b), end_a, end_b, self.groups)


def written(a: np.ndarray, b: np.ndarray, groups_before: np.ndarray, end_a: np.ndarray, end_b: np.ndarray, groups: np.ndarray) -> list[bytes]:
    """The groups of every stretch, as ``a1,a2|b1;a3|b2``. ``groups_before`` counts the groups that end at or before each byte."""
    def sides(end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        before = groups_before[end]
        closes = np.diff(before, prepend=0) > 0
        return before - closes, closes
    (group_a, closes_a), (group_b, closes_b) = sides(end_a), sides(end_b)
    order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
    ids = np.concatenate([a, b])[order]
    marks = np.concatenate([np.where(closes_a, ord("|"), ord(",")), np.where(closes_b, ord(";"), ord(","))])[order]
    text, size = decimals(ids)
    ends = np.cumsum(size)
    text[ends - 1] = marks
    whole = text.tobytes()
    last = ends[np.flatnonzero(marks == ord(";"))]
    cuts = np.concatenate([[0], last])[np.concatenate([[0], np.cumsum(groups)])].tolist()
    return [whole[i:j - 1] for i, j in zip(cuts, cuts[1:])]


def decimals(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ids in decimal, one byte left free behind each, and their sizes with that byte."""
    table = [b"%d " % i for i in range(int(ids.max(initial=0)) + 1)]
    sizes = np.fromiter(map(len, table), np.int64, len(table))
    size = sizes[ids]
    return np.frombuffer(b"".join(table), np.uint8)[spread((np.cumsum(sizes) - sizes)[ids], size)], size


def align_texts(texts: DataFrame, first: ByteTokenizer, second: PieceTokenizer, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Encode a space and each text with both tokenizers and align the tokens by their bytes.

    Returns ``kept`` and ``found``: the numbers of tokens, groups and links, a digest of the groups, and the distinct
    linked ``pairs`` with the ``times`` that the text links them. Texts that are null, empty or changed by a
    tokenizer have no tokens, and an empty digest.
    """
    def prepare():
        def find(column: pa.Array) -> list[pa.Array]:
            parts = split_stretches(column, space_first=True)
            found = Aligned(parts, first, second)
            rows, which = len(column), parts.which
            row = np.repeat(np.arange(rows), np.diff(parts.first))
            bad = np.bincount(row[~found.lossless[which]], minlength=rows) > 0
            which, row = which[~bad[row]], row[~bad[row]]
            edges = np.searchsorted(row, np.arange(rows + 1)).tolist()
            measures = [np.bincount(row, weights=x[which], minlength=rows).astype(np.int64) for x in (found.n_a, found.n_b, found.groups, found.n_links)]
            digests = [hashlib.sha256(b";".join([found.written[k] for k in which[i:j].tolist()])).hexdigest() if j > i else ""
                       for i, j in zip(edges, edges[1:])]
            # Distinct stretches of a row first, then their distinct pairs.
            codes, times = distinct(row * len(parts.one) + which, None)
            row, which = np.divmod(codes, max(1, len(parts.one)))
            numbers, seen = pd.factorize(found.pairs)
            link = spread(found.first_link[which], found.n_links[which])
            codes, times = distinct(np.repeat(row, found.n_links[which]) * len(seen) + numbers[link], np.repeat(times, found.n_links[which]))
            row, number = np.divmod(codes, max(1, len(seen)))
            count = np.bincount(row, minlength=rows)
            return [*map(pa.array, measures), pa.array(digests, pa.string()), lists(pa.array(seen[number], pa.int64()), count),
                    lists(pa.array(times.astype(np.int32)), count)]
        return find
    return annotate(texts, [texts[text]], ALIGNED, prepare, keep, BATCH_BYTES)


def distinct(codes: np.ndarray, times: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes in order, and how often each occurs, or the sum of its ``times``."""
    if times is None:
        return np.unique(codes, return_counts=True)
    order = np.argsort(codes)
    codes = codes[order]
    new = np.flatnonzero(np.diff(codes, prepend=-1))
    return codes[new], np.add.reduceat(times[order], new) if len(new) else new


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``documents``: how many documents link each pair. ``aligned``: ``copies`` and ``pairs`` of each text."""
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = batch.column(1)
            copies = np.repeat(batch.column(0).to_numpy(), np.diff(pairs.offsets.to_numpy()))
            code, documents = distinct(pairs.flatten().to_numpy(), copies)
            yield pa.RecordBatch.from_arrays([pa.array(code, pa.int64()), pa.array(documents, pa.int64())], names=["pair", "documents"])
    parts = aligned.select("copies", "pairs").mapInArrow(combine, "pair long, documents long")
    return parts.groupBy("pair").agg(F.sum("documents").alias("documents"))


def weigh(aligned: DataFrame, counts: DataFrame, second_size: int) -> DataFrame:
    """``text_key``, ``n_best`` and ``count_sum`` of each text, from the corpus-wide ``counts`` of its pairs.

    The counts are sent in ranges of bounded size; every range adds its part.
    """
    spark = aligned.sparkSession
    first_id = F.floor(F.col("pair") / second_size)
    best = counts.groupBy(first_id.alias("a")).agg(F.max("documents").alias("most"))  # a row per id of the first tokenizer at most
    marked = counts.withColumn("a", first_id).join(F.broadcast(best), "a").select("pair", "documents", (F.col("documents") == F.col("most")).alias("best"))
    turns = max(1, -(-marked.count() // PAIRS_AT_ONCE))
    marked = marked.withColumn("turn", F.pmod(F.xxhash64("pair"), F.lit(turns))).checkpoint()
    sums = None
    for turn in range(turns):
        table = marked.where(F.col("turn") == turn).select("pair", "documents", "best").toArrow().sort_by("pair")
        columns = [table.column(i).to_numpy() for i in range(3)]
        sent = spark.sparkContext.broadcast((columns[0], np.where(columns[2], -columns[1], columns[1])))  # best counts are negative

        def add(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            known, count = sent.value
            for batch in batches:
                pairs, times = batch.column(1), batch.column(2).flatten().to_numpy().astype(np.int64)
                code, rows = pairs.flatten().to_numpy(), batch.num_rows
                row = np.repeat(np.arange(rows), np.diff(pairs.offsets.to_numpy()))
                at = np.minimum(np.searchsorted(known, code), max(0, len(known) - 1))
                value = np.where(known[at] == code, count[at], 0) if len(known) else np.zeros(len(code), np.int64)
                order = np.concatenate([[0], np.cumsum(np.abs(value) * times)]), np.concatenate([[0], np.cumsum((value < 0) * times)])
                edges = np.searchsorted(row, np.arange(rows + 1))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(order[1][edges])), pa.array(np.diff(order[0][edges]))],
                                                 names=["text_key", "n_best", "count_sum"])
        part = aligned.select("text_key", "pairs", "times").mapInArrow(add, "text_key binary, n_best long, count_sum long")
        sums = part if sums is None else sums.unionByName(part)
    return sums if turns == 1 else sums.groupBy("text_key").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))


def align_documents(documents: DataFrame, first: ByteTokenizer, second: PieceTokenizer, identifier: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups_sha256`` of every document.

    ``n_best`` counts links whose pair is the most common one of its first id, ties included, and ``count_sum`` adds up
    the documents of all links. Null, empty and altered texts give zeros. Every row counts as a document, also one that
    repeats an id or has none.
    """
    spark = documents.sparkSession
    work_dir(spark)
    key = F.unhex(F.sha2(F.col("text"), 256)).alias("text_key")
    rows = documents.select(F.col(identifier).alias("doc_id"), F.col(text).alias("text"))
    texts = rows.where("text != ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies")).select(key, "copies", "text")
    found = align_texts(texts, first, second, keep=["text_key", "copies"]).select("kept.*", "found.*")
    aligned = write_snapshot(found, snapshot_path(spark, "aligned_texts"))
    weights = weigh(aligned, pair_counts(aligned).checkpoint(), second.size)
    measured = aligned.drop("pairs", "times", "copies").join(weights, "text_key")
    joined = rows.select("doc_id", key).join(measured, "text_key", "left")
    numbers = [F.coalesce(c, F.lit(0)).alias(c) for c in [*MEASURES, "n_best", "count_sum"]]
    return joined.select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def alignment_report(spark: SparkSession, root: str) -> DataFrame:
    """The alignment of a byte-level and a SentencePiece tokenizer on all documents."""
    return align_documents(read_table(spark, root, "documents"), ByteTokenizer(tokenizer_path(BYTE_FILE)), PieceTokenizer.load(tokenizer_path(MODEL_FILE)))
