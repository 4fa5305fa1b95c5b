"""Quality scores from random-indexing word vectors and a small neural network.

Every word (and every run of signs) falls into one of a fixed number of hash
buckets. A bucket has a sparse random index vector; its word vector is the sum
of the index vectors of all words found next to it anywhere in the corpus. A
document is the mean and the spread of its words' vectors. A two-layer network
learns quality from labelled documents, and a temperature, fitted on labelled
documents kept apart, makes its outputs probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drawmart.llm.corpus import read_corpus
from drawmart.llm.textarrays import WordReader, slices, summed_over_tasks

BUCKETS = 1 << 14
DIMS = 32
REACH = 2
MAX_EXAMPLES = 20_000
KEEP_SCORE = 0.7
_AGAIN = np.uint64(0x5851F42D4C957F2D)  # stands for a word that repeats the one before it


def held_out(key: F.Column) -> F.Column:
    """Documents whose labels are never learnt from: a fixed quarter by their key."""
    return F.coalesce(F.crc32(key.cast("string")) % 4 == 2, F.lit(False))


def _buckets(words) -> np.ndarray:
    """Each word's bucket; a repeated word gets the bucket of repetition."""
    again = np.zeros(len(words.hash), bool)
    again[1:] = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    return (np.where(again, _AGAIN, words.hash) >> np.uint64(64 - 14)).astype(np.int64)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Where each bucket's index vector is +1 and where it is -1."""
    rng = np.random.default_rng(11)
    plus = rng.integers(0, DIMS, BUCKETS)
    return plus, (plus + rng.integers(1, DIMS, BUCKETS)) % DIMS


def _contexts(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    reader, (plus, minus) = WordReader(), _index_vectors()
    total = np.zeros(BUCKETS * DIMS, np.int64)
    for batch in batches:
        for data, offsets in slices(batch["text"]):
            words = reader.read(data, offsets)
            bucket = _buckets(words)
            row = bucket * DIMS
            for reach in range(1, REACH + 1):
                same = words.text[reach:] == words.text[:-reach]
                for word, near in ((row[reach:], bucket[:-reach]), (row[:-reach], bucket[reach:])):
                    word, near = word[same], near[same]
                    total += np.bincount(word + plus[near], minlength=len(total))
                    total -= np.bincount(word + minus[near], minlength=len(total))
    return total


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Unit word vectors, one for each bucket, from the column ``text`` of the whole table."""
    vectors = summed_over_tasks(texts.select("text"), _contexts, BUCKETS * DIMS).reshape(BUCKETS, DIMS)
    vectors = np.sign(vectors) * np.sqrt(np.abs(vectors))
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: pa.Array, reader: WordReader, vectors: np.ndarray) -> np.ndarray:
    """For each text the mean and the standard deviation of its words' vectors; zeros without words."""
    out = []
    for data, offsets in slices(texts):
        words = reader.read(data, offsets)
        count = np.bincount(words.text, minlength=len(offsets) - 1)
        rows = np.zeros((len(count), 2 * DIMS), np.float32)
        full = np.flatnonzero(count)
        if len(full):
            found = vectors[_buckets(words)]
            first = (np.cumsum(count) - count)[full]
            mean = np.add.reduceat(found, first, axis=0) / count[full, None]
            square = np.add.reduceat(found * found, first, axis=0) / count[full, None]
            rows[full] = np.hstack([mean, np.sqrt(np.maximum(square - mean * mean, 0))])
        out.append(rows)
    return np.concatenate(out) if out else np.zeros((0, 2 * DIMS), np.float32)


class Network(NamedTuple):
    """A hidden layer of tanh units and one output, with input scale and temperature."""

    centre: np.ndarray
    scale: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float

    def scores(self, x: np.ndarray) -> np.ndarray:
        z = np.tanh((x - self.centre) / self.scale @ self.hidden + self.hidden_bias) @ self.out + self.out_bias
        return 1 / (1 + np.exp(-np.clip(z / self.temperature, -30, 30)))


def fit_network(x: np.ndarray, y: np.ndarray, units: int = 24, epochs: int = 60, seed: int = 5) -> Network:
    """Fit on four fifths of the rows by Adam; choose the temperature on the rest.

    Without rows of both labels the scores are the share of label 1, or a half.
    """
    rng = np.random.default_rng(seed)
    if len(np.unique(y)) < 2:
        share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
        width = 2 * DIMS
        return Network(np.zeros(width), np.ones(width), np.zeros((width, 1)), np.zeros(1), np.zeros(1),
                       float(np.log(share / (1 - share))), 1.0)
    order = rng.permutation(len(x))
    rest, part = order[:len(x) // 5], order[len(x) // 5:]
    centre, scale = x[part].mean(0), x[part].std(0) + 1e-6
    w = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], units)), np.zeros(units),
         rng.normal(0, units ** -0.5, units), np.zeros(1)]
    first, second, step = [np.zeros_like(p) for p in w], [np.zeros_like(p) for p in w], 0
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(part), max(1, len(part) // 256)):
            a = (x[rows] - centre) / scale
            h = np.tanh(a @ w[0] + w[1])
            error = (1 / (1 + np.exp(-np.clip(h @ w[2] + w[3], -30, 30))) - y[rows]) / len(rows)
            back = np.outer(error, w[2]) * (1 - h * h)
            step += 1
            for k, g in enumerate((a.T @ back + 1e-4 * w[0], back.sum(0), h.T @ error + 1e-4 * w[2],
                                   error.sum(keepdims=True))):
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                w[k] = w[k] - 0.01 * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    net = Network(centre, scale, w[0], w[1], w[2], float(w[3][0]), 1.0)

    def loss(t: float) -> float:
        p = np.clip(net._replace(temperature=t).scores(x[rest]), 1e-6, 1 - 1e-6)
        return float(-np.mean(np.where(y[rest] == 1, np.log(p), np.log(1 - p))))
    return net._replace(temperature=min(np.geomspace(0.5, 8, 33).tolist(), key=loss)) if len(rest) else net


def quality_model(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES):
    """A column function that scores texts from 0 to 1, higher for good ones.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``quality`` (0, 1 or null). Word vectors come from all of ``docs``. The
    network learns from at most ``max_examples`` labelled documents outside the
    held-out quarter, those whose keys have the least hashes.
    """
    sc = docs.sparkSession.sparkContext
    vectors = sc.broadcast(word_vectors(docs))
    sample = (labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id")))
              .select(F.col("doc_id").alias("labelled"), F.col("quality").cast("double").alias("y"))
              .orderBy(F.xxhash64("labelled"), "labelled", "y").limit(max_examples))

    @F.arrow_udf(T.ArrayType(T.FloatType()))
    def features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = WordReader()
        for texts in batches:
            yield pa.array(list(pooled(texts, reader, vectors.value)), pa.list_(pa.float32()))

    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), F.col("doc_id") == F.col("labelled"))
            .select("y", features("text").alias("x")).toArrow())
    x = np.asarray(rows["x"].combine_chunks().flatten() if len(rows) else [], np.float64).reshape(-1, 2 * DIMS)
    y = rows["y"].to_numpy()
    order = np.lexsort((*x.T, y))  # the same network, whatever order the rows arrive in
    network = fit_network(x[order], y[order])

    @F.arrow_udf(T.DoubleType())
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = WordReader()
        for texts in batches:
            yield pa.array(network.scores(pooled(texts, reader, vectors.value)), pa.float64())
    return score


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The quality score of every document, and whether it reaches the score to keep."""
    docs = read_corpus(spark, base)
    score = quality_model(docs, read_corpus(spark, base, "labels"))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_SCORE).cast("int")))
