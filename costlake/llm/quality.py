"""Score text quality from trusted good documents and unlabelled web text.

Labels say which documents are good; the rest of the web is a mixture. The classifier minimises
the non-negative risk for positive and unlabelled data: the part of the unlabelled risk that good
documents explain is taken off, and never more than there is.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from costlake.llm.batches import annotate, byte_sizes, lists
from costlake.llm.words import NOT_SPACE, Words, phrase_keys, split_words
from costlake.sources.tables import read_table

#: Training reads at most so many good and so many unlabelled documents.
GOOD_SAMPLE, UNLABELLED_SAMPLE = 6000, 12000
THRESHOLD = 0.3
HIDDEN = 16

_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".,;:?'\"-()", "!", "|<>{}[]=/\\_", "#$%&*+@^~`")
_CLASS = np.full(256, len(_CLASSES))
for _number, _letters in enumerate(_CLASSES):
    _CLASS[list(_letters.encode())] = _number
FEATURES = len(_CLASSES) + 1 + 8

VECTOR = T.StructType([T.StructField("features", T.ArrayType(T.FloatType()))])
SCORE = T.StructType([T.StructField("score", T.DoubleType())])


def distinct_share(words: Words, size: int) -> np.ndarray:
    """Of the phrases of ``size`` words of each row, the share that is not a repeat; 1 without phrases."""
    keys = phrase_keys(words.key, size)
    whole = np.flatnonzero(words.row[:len(keys)] == words.row[size - 1:]) if len(keys) else np.zeros(0, np.int64)
    row, rows = words.row[whole], len(words.first) - 1
    both = np.unique(row.astype(np.uint64) << np.uint64(44) | keys[whole] >> np.uint64(20))
    count = np.bincount(row, minlength=rows)
    return np.where(count, np.bincount((both >> np.uint64(44)).astype(np.int64), minlength=rows) / np.maximum(count, 1), 1)


def text_features(texts: pa.Array) -> np.ndarray:
    """What kinds of characters a text uses, how long its words are and how much it repeats itself."""
    words = split_words(texts, NOT_SPACE)
    rows, sizes = len(texts), byte_sizes(texts)
    row = np.repeat(np.arange(rows), sizes)
    kinds = np.bincount(row * (len(_CLASSES) + 1) + _CLASS[words.data[:-8]], minlength=rows * (len(_CLASSES) + 1))
    kinds = kinds.reshape(rows, -1) / np.maximum(sizes, 1)[:, None]
    length, count = words.end - words.start, np.diff(words.first)
    per_word = lambda x: np.bincount(words.row, x, rows) / np.maximum(count, 1)
    same = np.concatenate([[False], (words.key[1:] == words.key[:-1]) & (words.row[1:] == words.row[:-1])])[:len(length)]
    mean = per_word(length)
    spread = np.sqrt(np.maximum(per_word(length * length) - mean ** 2, 0))
    other = [np.log1p(sizes), np.log1p(count), mean / 10, spread / 10, per_word(same), distinct_share(words, 1),
             distinct_share(words, 3), per_word(length == 1)]
    return np.column_stack([kinds, *other]).astype(np.float32)


@dataclass
class QualityModel:
    """A network with one hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def inputs(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8)

    def forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first, bias, second, last = self.weights
        hidden = np.tanh(inputs @ first + bias)
        return hidden, hidden @ second + last[0]

    def score(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.forward(self.inputs(features))[1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(good: np.ndarray, unlabelled: np.ndarray, prior: float, passes: int = 60, batch: int = 512, rate: float = 0.01,
        seed: int = 7) -> QualityModel:
    """Minimise prior * R(good, +) + max(0, R(unlabelled, -) - prior * R(good, -)) for the logistic loss."""
    draw = np.random.default_rng(seed)
    every = np.concatenate([good, unlabelled]) if len(good) + len(unlabelled) else np.zeros((1, FEATURES))
    model = QualityModel(every.mean(axis=0), every.std(axis=0) + 1e-3, [
        draw.normal(0, FEATURES ** -0.5, (FEATURES, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array([np.log(prior / (1 - prior))])])
    if not len(good) or not len(unlabelled):
        return model
    model.weights[2] = draw.normal(0, HIDDEN ** -0.5, HIDDEN)
    good, unlabelled = model.inputs(good), model.inputs(unlabelled)
    first, second = [[np.zeros_like(w) for w in model.weights] for _ in range(2)]
    steps = max(1, len(unlabelled) // batch)
    for step in range(1, passes * steps + 1):
        p, u = good[draw.integers(len(good), size=batch)], unlabelled[draw.integers(len(unlabelled), size=batch)]
        inputs = np.concatenate([p, u])
        hidden, out = model.forward(inputs)
        chance, is_good = sigmoid(out), np.arange(len(out)) < len(p)
        negative = np.logaddexp(0, out)  # the loss of calling an example bad
        rest = negative[~is_good].mean() - prior * negative[is_good].mean()
        as_bad = np.where(is_good, -prior / len(p), 1 / len(u)) * chance
        # Below zero the model has begun to fit the sample, so the step goes back up.
        error = np.where(is_good, prior / len(p) * (chance - 1), 0) + as_bad if rest >= 0 else -as_bad
        back = error[:, None] * model.weights[2] * (1 - hidden ** 2)
        gradients = [inputs.T @ back + 1e-4 * model.weights[0], back.sum(axis=0), hidden.T @ error, np.array([error.sum()])]
        speed = rate * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step) * (1 - step / (passes * steps + 1))
        for w, g, m, v in zip(model.weights, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= speed * m / (np.sqrt(v) + 1e-8)
    return model


def estimate_prior(good: np.ndarray, unlabelled: np.ndarray, least: float = 0.2) -> float:
    """The share of good documents among the unlabelled, from scores alone.

    Above any cut, good documents make up at most all of the unlabelled ones, so the share of the
    unlabelled above it over that of the good is an upper bound. The tightest bound counts, with
    some allowance for chance, over the cuts that leave ``least`` of the good documents.
    """
    if not len(good) or not len(unlabelled):
        return 0.5
    cuts = np.quantile(good, np.linspace(0, 1 - least, 81))
    above = lambda x: 1 - np.searchsorted(np.sort(x), cuts) / len(x)
    bound = above(unlabelled) / above(good)
    chance = (len(good) ** -0.5 + len(unlabelled) ** -0.5) / above(good)
    return float(np.clip(bound[np.argmin(bound + chance)], 0.05, 0.95))


def held_out(identifier: str = "doc_id") -> F.Column:
    """The fifth of the documents whose labels are never learned from."""
    return F.pmod(F.crc32(F.col(identifier).cast("string")), F.lit(5)) == 0


def train(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a model on bounded, reproducible samples: good documents by ``labels.quality``, and documents
    without a look at their labels. A first model with an even prior only serves to estimate the prior."""
    known = labels.where(~held_out())
    spread = F.xxhash64("doc_id")
    good = known.where("quality = 1").select("doc_id").orderBy(spread, "doc_id").limit(GOOD_SAMPLE).select("doc_id", F.lit(True).alias("good"))
    some = documents.where(~held_out()).select("doc_id").orderBy(spread, "doc_id").limit(UNLABELLED_SAMPLE).select("doc_id", F.lit(False).alias("good"))
    # Two bounded samples of ids, so this is small enough to send everywhere.
    sample = documents.select("doc_id", "text").join(F.broadcast(good.unionByName(some)), "doc_id")

    def prepare():
        return lambda texts: [lists(pa.array(text_features(texts).reshape(-1)), np.full(len(texts), FEATURES))]

    found = annotate(sample, [sample["text"]], VECTOR, prepare, ["doc_id", "good"])
    rows = found.select("kept.good", "found.features", "kept.doc_id").toArrow().sort_by([("doc_id", "ascending"), ("good", "ascending")])
    features = rows.column("features").combine_chunks().flatten().to_numpy().reshape(-1, FEATURES)
    is_good = rows.column("good").to_numpy()
    good_features, others = features[is_good], features[~is_good]
    first = fit(good_features, others, 0.5)
    return fit(good_features, others, estimate_prior(first.score(good_features), first.score(others)))


def score_quality(documents: DataFrame, model: QualityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``found.score``, from 0 to 1, to each document. The whole text is scored and nothing else; null
    counts as empty, and equal texts get equal scores."""
    def prepare():
        return lambda texts: [pa.array(model.score(text_features(texts)).astype(np.float64))]
    return annotate(documents, [documents[text]], SCORE, prepare, keep)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    model = train(documents, read_table(spark, root, "labels"))
    found = score_quality(documents.withColumn("held_out", held_out()), model, keep=["doc_id", "held_out"])
    return found.select("kept.doc_id", "kept.held_out", "found.score", (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"))
