"""Language identification with a small convolutional network over bytes.

The network looks at windows of fixed length: an embedding per byte, filters of several
widths, the maximum of each filter over the window, and a softmax over the languages. A
document's prediction averages the log probabilities of all its windows, weighted by length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from costlake.llm.batches import annotate
from costlake.llm.words import LOWER, text_bytes
from costlake.sources.tables import read_table

UNDETERMINED = "und"
WINDOW_BYTES = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
EMBEDDING = 8
#: Training reads at most this many excerpts of this many characters for each language.
EXCERPTS, EXCERPT_CHARS = 800, 1000

FOUND = T.StructType([T.StructField("language", T.StringType()), T.StructField("score", T.DoubleType())])


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of folded bytes, filled up with zeros, with the row and the bytes used of each.
    Upper-case ASCII and Latin letters are folded; an empty text has one window of zeros."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    # In UTF-8 the Latin-1 capitals are 0xC3 and a byte that is 0x20 below the small letter's.
    data[1:] += np.uint8(0x20) * ((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] < 0x9F))
    size = np.diff(offsets)
    count = np.maximum(1, -(-size // WINDOW_BYTES))
    row = np.repeat(np.arange(len(size)), count)
    start = (np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)) * WINDOW_BYTES
    used = np.minimum(size[row] - start, WINDOW_BYTES)
    place = np.arange(WINDOW_BYTES)
    at = np.minimum((offsets[row] + start)[:, None] + place, len(data) - 1)
    return np.where(place < used[:, None], data[at], 0).astype(np.uint8), row, used


@dataclass
class ByteNetwork:
    languages: list[str]
    embedding: np.ndarray  # byte, dimension
    filters: np.ndarray    # place in the widest filter and dimension, filter
    bias: np.ndarray
    output: np.ndarray     # filter, language
    prior: np.ndarray

    @classmethod
    def untrained(cls, languages: list[str], seed: int = 7) -> "ByteNetwork":
        draw = np.random.default_rng(seed)
        inputs, count = max(WIDTHS) * EMBEDDING, len(WIDTHS) * FILTERS
        return cls(languages, draw.normal(0, 0.5, (256, EMBEDDING)).astype(np.float32),
                   draw.normal(0, inputs ** -0.5, (inputs, count)).astype(np.float32) * cls.reach(),
                   np.zeros(count, np.float32), draw.normal(0, 0.1, (count, len(languages))).astype(np.float32),
                   np.zeros(len(languages), np.float32))

    @staticmethod
    def reach() -> np.ndarray:
        """One where a filter of its width has a weight, else zero."""
        place = np.repeat(np.arange(max(WIDTHS)), EMBEDDING)[:, None]
        return (place < np.repeat(WIDTHS, FILTERS)).astype(np.float32)

    def columns(self, windows: np.ndarray) -> np.ndarray:
        """The inputs of the filters at each place of each window."""
        wide = np.pad(windows, ((0, 0), (0, max(WIDTHS) - 1)))
        vectors = np.ascontiguousarray(self.embedding[wide])
        a, b, c = vectors.strides
        shape = (len(windows), windows.shape[1], max(WIDTHS) * EMBEDDING)
        return np.lib.stride_tricks.as_strided(vectors, shape, (a, b, c)).reshape(-1, shape[2])

    def log_probabilities(self, windows: np.ndarray) -> np.ndarray:
        out = [np.zeros((0, len(self.languages)), np.float32)]
        for i in range(0, len(windows), 64):
            part = windows[i:i + 64]
            peaks = (self.columns(part) @ self.filters).reshape(len(part), part.shape[1], -1).max(axis=1)
            out.append(log_softmax(np.maximum(peaks + self.bias, 0) @ self.output + self.prior))
        return np.concatenate(out)

    def gradients(self, windows: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross entropy, for embedding, filters, bias, output and prior."""
        count, length = windows.shape
        columns = self.columns(windows)
        maps = (columns @ self.filters).reshape(count, length, -1)
        best = maps.argmax(axis=1)
        peaks = np.take_along_axis(maps, best[:, None], axis=1)[:, 0] + self.bias
        active = np.maximum(peaks, 0)
        error = np.exp(log_softmax(active @ self.output + self.prior))
        error[np.arange(count), truth] -= 1
        error /= count
        back = (error @ self.output.T) * (peaks > 0)
        # Only the place where a filter peaks passes its error on.
        seen = columns[(np.arange(count)[:, None] * length + best)]
        filters = np.einsum("nf,nfi->if", back, seen) * self.reach()
        embedding = np.zeros_like(self.embedding)
        wide = np.pad(windows, ((0, 0), (0, max(WIDTHS) - 1)))
        for place in range(max(WIDTHS)):
            weights = self.filters[place * EMBEDDING:(place + 1) * EMBEDDING].T
            letters = wide[np.arange(count)[:, None], best + place]
            np.add.at(embedding, letters, back[:, :, None] * weights)
        return [embedding, filters, back.sum(axis=0), active.T @ error, error.sum(axis=0)]


def log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=1, keepdims=True))


def fit_network(texts: list[str], labels: list[str], passes: int = 4, batch: int = 64, rate: float = 0.01,
                seed: int = 7) -> ByteNetwork:
    """Train on labelled texts with Adam. Every language gets the same weight in each pass."""
    languages = sorted(set(labels))
    network = ByteNetwork.untrained(languages, seed)
    windows, row, used = byte_windows(pa.array(texts, pa.string()))
    truth = np.searchsorted(languages, labels)[row] if languages else row
    draw = np.random.default_rng(seed)
    weights = [network.embedding, network.filters, network.bias, network.output, network.prior]
    first, second, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    kinds = [np.flatnonzero((truth == k) & (used > 0)) for k in range(len(languages))]
    kinds = [k for k in kinds if len(k)]
    share = max(map(len, kinds), default=0)
    for _ in range(passes if len(kinds) > 1 else 0):
        order = draw.permutation(np.concatenate([draw.permutation(np.resize(k, share)) for k in kinds]))
        for i in range(0, len(order), batch):
            step += 1
            part = order[i:i + batch]
            speed = rate * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step) * (1 - 0.8 * i / len(order))
            for w, g, m, v in zip(weights, network.gradients(windows[part], truth[part]), first, second):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= speed * m / (np.sqrt(v) + 1e-8)
    return network


def train(labelled: DataFrame, text: str = "text", language: str = "lang", excerpts: int = EXCERPTS) -> ByteNetwork:
    """Fit a network on a bounded, reproducible sample of the labelled texts: at most about ``excerpts``
    excerpts of ``EXCERPT_CHARS`` characters for each language. Null texts and labels are left out."""
    spread = F.xxhash64(text)
    piece = F.substring(text, F.lit(1) + F.pmod(spread, F.greatest(F.lit(1), F.length(text) - EXCERPT_CHARS)).cast("int"),
                        F.lit(EXCERPT_CHARS))
    known = labelled.where(F.col(language).isNotNull() & (F.length(text) > 0)).select(
        F.col(language).alias("language"), piece.alias("excerpt"), spread.alias("spread"),
        F.pmod(spread, F.lit(16)).alias("part"))
    # Numbered by language and part, so that a language with most of the rows is not sorted in one task.
    place = F.row_number().over(Window.partitionBy("language", "part").orderBy("spread", "excerpt"))
    rows = known.withColumn("place", place).where(F.col("place") <= -(-excerpts // 16)).orderBy(
        "language", "spread", "excerpt").select("language", "excerpt").collect()
    return fit_network([r["excerpt"] for r in rows], [r["language"] for r in rows])


def identify_languages(documents: DataFrame, network: ByteNetwork, text: str = "text",
                       keep: list[str] | None = None) -> DataFrame:
    """Add the likeliest language of each whole text.

    Returns ``kept`` (the document's columns) and ``found``: ``language`` and ``score``, its
    probability from 0 to 1. A text that is null, empty or without any letter gets ``und`` and 0,
    as does every text if the network has learned no language. Equal texts get equal results.
    """
    def prepare():
        def find(texts: pa.Array, lettered: pa.Array) -> list[pa.Array]:
            windows, row, used = byte_windows(texts)
            if not network.languages:
                return [pa.array([UNDETERMINED] * len(texts)), pa.array(np.zeros(len(texts)))]
            total = np.zeros((len(texts), len(network.languages)))
            np.add.at(total, row, network.log_probabilities(windows) * used[:, None])
            total /= np.maximum(1, np.bincount(row, used, len(texts)))[:, None]
            best, known = total.argmax(axis=1), lettered.to_numpy(zero_copy_only=False)
            score = np.exp(log_softmax(total).max(axis=1))
            names = np.array([*network.languages, UNDETERMINED], object)
            return [pa.array(names[np.where(known, best, len(network.languages))], pa.string()),
                    pa.array(np.where(known, score, 0.0))]
        return find

    lettered = F.coalesce(documents[text].rlike(r"\p{L}"), F.lit(False))
    return annotate(documents, [documents[text], lettered], FOUND, prepare, keep)


def held_out(identifier: str = "doc_id") -> F.Column:
    """The quarter of the documents whose language labels are never learned from."""
    return F.pmod(F.crc32(F.col(identifier).cast("string")), F.lit(4)) == 2


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document, learned from the labels of the other three quarters."""
    documents = read_table(spark, root, "documents").withColumn("held_out", held_out())
    network = train(documents.where("not held_out"))
    found = identify_languages(documents, network, keep=["doc_id", "held_out"])
    return found.select("kept.doc_id", "kept.held_out", F.col("found.language").alias("lang_pred"), "found.score")


def keep_identified(documents: DataFrame) -> DataFrame:
    """Drop documents whose language cannot be told and set ``lang`` to the language found."""
    found = identify_languages(documents, train(documents.where(~held_out())))
    names = [F.col("found.language").alias("lang") if c == "lang" else F.col(f"kept.`{c}`") for c in documents.columns]
    return found.where(F.col("found.language") != UNDETERMINED).select(*names)
