"""Language identification by error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over
letter trigrams tells the languages that have it from those that don't; the
language whose codeword fits the classifiers' votes best, weighted by how sure
each is, wins. A wrong vote or two still leaves the right codeword nearest.

Votes are averages over a text's trigrams, so a long text is no surer than a
short one, and halves in two languages cancel out at any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drawmart.llm.corpus import read_corpus
from drawmart.llm.quality import held_out
from drawmart.llm.textarrays import LOWER, slices, summed_over_tasks

GRAM_BITS = 13
UNKNOWN = "und"
AMBIGUOUS_BELOW = 0.6
SHARPNESS = 5.0  # of the loss: a text in one language has votes near 1, scores above 0.7, and one in two halves below 0.6

# ASCII letters in lower case, all other ASCII characters as one separator.
_LETTERS = np.array([LOWER[c] if c > 127 or chr(c).isalpha() else 32 for c in range(256)], np.uint32)


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of the trigram that starts at each byte, and where each text's begin.

    Texts are set apart by a separator on either side, so short ones have trigrams too.
    """
    texts = len(offsets) - 1
    padded = np.full(len(data) + 2 * texts + 2, 32, np.uint32)
    place = np.arange(len(data)) + 2 * np.repeat(np.arange(texts), np.diff(offsets)) + 1
    padded[place] = _LETTERS[data]
    code = (padded[:-2] << np.uint32(16)) | (padded[1:-1] << np.uint32(8)) | padded[2:]
    return ((code * np.uint32(2654435761)) >> np.uint32(32 - GRAM_BITS)).astype(np.int64), offsets + 2 * np.arange(texts + 1)


def codewords(n: int, seed: int = 1) -> np.ndarray:
    """Codewords of -1 and 1 for ``n`` languages, far apart from each other.

    Up to five languages get every way to part them in two; more get the best
    of many random codes with ten bits for each doubling of their number.
    """
    if n <= 5:
        ways = [(1, *w) for w in product((1, -1), repeat=max(0, n - 1)) if -1 in w]
        return np.array(ways, np.float64).reshape(len(ways), n).T
    rng = np.random.default_rng(seed)
    codes = rng.choice([-1.0, 1.0], (200, n, int(np.ceil(10 * np.log2(n)))))
    codes = [c[:, np.abs(c.sum(0)) < n] for c in codes]
    return max(codes, key=lambda c: -np.max((c @ c.T) / c.shape[1] - 2 * np.eye(n)))


def classifiers(counts: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """For each bucket and bit, how much a trigram speaks for a 1.

    ``counts`` has a row for each language. The languages on either side weigh
    the same, whatever their share of the corpus.
    """
    share = (counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * counts.shape[1])
    weights = [np.log(share[bit > 0].mean(0)) - np.log(share[bit < 0].mean(0)) for bit in codes.T]
    return np.array(weights).reshape(len(weights), counts.shape[1]).T


def usual_votes(counts: np.ndarray, codes: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each bit, the middle between the average votes of trigrams on either side, and how far each side is from it."""
    share = (counts + 0.5) / (counts.sum(1, keepdims=True) + 0.5 * counts.shape[1])
    votes = (share @ weights).T
    sides = np.array([(v[bit > 0].mean(), v[bit < 0].mean()) for v, bit in zip(votes, codes.T, strict=True)]).reshape(-1, 2)
    return sides.mean(1), np.maximum((sides[:, 0] - sides[:, 1]) / 2, 1e-9)


def language_model(docs: DataFrame):
    """A column function from a text to its ``lang``, ``score`` and ``ambiguous`` flag.

    Learns from all rows of ``docs`` (``doc_id``, ``text``, ``lang``) with a
    language and outside the held-out quarter. A null text, or one without a
    letter, is ``und`` with score 0; so is every text if there was nothing to
    learn from. Of languages that fit equally well the first by name wins.
    Repeated rows count as often as they occur; equal texts get equal results.
    """
    sc = docs.sparkSession.sparkContext
    known = docs.where(F.col("lang").isNotNull() & ~held_out(F.col("doc_id"))).select("text", "lang")
    names = sorted(r.lang for r in known.select("lang").distinct().collect())
    size = 1 << GRAM_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total, place = np.zeros(len(names) * size, np.int64), pa.array(names, pa.string())
        for batch in batches:
            lang, first = pc.index_in(batch["lang"].cast(pa.string()), place).to_numpy(), 0
            for data, offsets in slices(batch["text"]):
                grams, begin = _grams(data, offsets)
                own = np.repeat(lang[first:first + len(offsets) - 1], np.diff(begin)).astype(np.int64)
                total += np.bincount(own * size + grams[:len(own)], minlength=len(total))
                first += len(offsets) - 1
        return total

    codes = codewords(len(names))
    counts = summed_over_tasks(known, count, len(names) * size).reshape(len(names), size)
    weights = classifiers(counts, codes)
    middle, reach = usual_votes(counts, codes, weights)
    weights = sc.broadcast(weights)
    result = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType()),
                           T.StructField("ambiguous", T.BooleanType())])

    @F.arrow_udf(result)
    def predict(texts: pa.Array) -> pa.Array:
        votes = []
        for data, offsets in slices(texts):
            grams, begin = _grams(data, offsets)
            votes += [np.bincount(grams[a:b], minlength=size) @ weights.value / max(1, b - a)
                      for a, b in zip(begin[:-1].tolist(), begin[1:].tolist(), strict=True)]
        lettered = np.array([any(map(str.isalpha, t or "")) for t in texts.to_pylist()], bool)
        if not names:
            lettered[:] = False
        # The loss of a codeword: how strongly each bit's vote speaks against it.
        votes = (np.array(votes).reshape(len(texts), codes.shape[1]) - middle) / reach
        loss = np.logaddexp(0, -SHARPNESS * votes[:, None, :] * codes[None]).sum(2) / max(1, codes.shape[1])
        loss = loss if names else np.zeros((len(texts), 1))
        chance = np.exp(loss.min(1, keepdims=True) - loss)
        score = np.where(lettered, chance.max(1) / chance.sum(1), 0.0)
        best = loss.argmin(1)
        return pa.StructArray.from_arrays(
            [pa.array([names[b] if ok else UNKNOWN for b, ok in zip(best, lettered, strict=True)], pa.string()),
             pa.array(score), pa.array(score < AMBIGUOUS_BELOW)], ["lang", "score", "ambiguous"])
    return predict


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_corpus(spark, base)
    found = language_model(docs)("text")
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous"))
