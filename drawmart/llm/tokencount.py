"""Greedy word-piece token counts by a linear longest-match automaton.

Greedy word-piece splitting takes the longest vocabulary entry that the rest of
a word starts with, again and again. The automaton reads every character once:
its states are the nodes of the vocabulary's trie, and where a node has no edge
for the next character, its failure link leads to the node that stands for the
same characters after the greedy pieces before them are taken off. Only the
number of those pieces is stored with the link, so words are counted without
building a piece.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drawmart.llm.corpus import read_corpus

WORD_START = "Ġ"
REMEMBERED_WORDS = 200_000


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(other)) for b in range(256)]


def read_vocabulary(path: str) -> list[str]:
    """The pieces of a byte-level tokenizer file in JSON form."""
    with open(path, encoding="utf-8") as file:
        return list(json.load(file)["model"]["vocab"])


class PieceCounter:
    """Counts the greedy longest-match pieces of words.

    ``edges[node]`` maps a character to the next node. ``fail[node]`` is where
    to go on when no edge fits (-1: nowhere, the word can't be split) and
    ``popped[node]`` the number of pieces that are complete by then.
    """

    def __init__(self, pieces: Iterable[str]):
        self.edges, ends = [{}], [False]
        for piece in pieces:
            node = 0
            for c in piece:
                following = self.edges[node].get(c)
                if following is None:
                    following = self.edges[node][c] = len(self.edges)
                    self.edges.append({})
                    ends.append(False)
                node = following
            ends[node] = node > 0
        self.fail, self.popped = [-1] * len(ends), [0] * len(ends)
        level = [0]
        while level:  # links of shorter strings first
            below = []
            for node in level:
                for c, child in self.edges[node].items():
                    below.append(child)
                    if ends[child]:  # the whole string is a piece
                        self.fail[child], self.popped[child] = 0, 1
                        continue
                    at, taken = self.fail[node], self.popped[node]
                    while at >= 0 and c not in self.edges[at]:
                        taken += self.popped[at]
                        at = self.fail[at]
                    if at >= 0:
                        self.fail[child], self.popped[child] = self.edges[at][c], taken
            level = below

    def count(self, word: str) -> int:
        """The number of pieces, or 1 (an unknown word) if the word can't be split."""
        edges, fail, popped = self.edges, self.fail, self.popped
        node = taken = 0
        for c in word:
            following = edges[node].get(c)
            while following is None:
                taken += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
                following = edges[node].get(c)
            node = following
        while node:
            taken += popped[node]
            node = fail[node]
            if node < 0:
                return 1
        return taken


def token_counts(docs: DataFrame, pieces: list[str], text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``words`` and ``tokens`` of every row, for a byte-level vocabulary.

    Words end at ASCII white space; each is one start mark and its UTF-8 bytes.
    Null and empty texts have 0 of both. A task remembers the counts of a
    bounded number of words. Repeated rows give repeated results; other columns
    are ignored.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(pieces)
    result = T.StructType([T.StructField("words", T.LongType()), T.StructField("tokens", T.LongType())])

    @F.arrow_udf(result)
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter, letters, known = PieceCounter(vocabulary.value), byte_letters(), {}

        def tokens(word: bytes) -> int:
            if len(known) >= REMEMBERED_WORDS:
                known.clear()
            known[word] = n = counter.count(WORD_START + "".join([letters[b] for b in word]))
            return n

        for texts in batches:
            words, total = [], []
            for line in texts.cast(pa.binary()):
                split = (line.as_py() or b"").split()
                words.append(len(split))
                total.append(sum([known.get(w) or tokens(w) for w in split]))
            yield pa.StructArray.from_arrays([pa.array(words, pa.int64()), pa.array(total, pa.int64())],
                                             ["words", "tokens"])

    return docs.select(docs[key], count(docs[text]).alias("n")).select(key, "n.words", "n.tokens")


def document_tokens(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Words and word-piece tokens of every document.

    ``vocabulary`` is a byte-level tokenizer file, by default the 50k one in
    the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts(read_corpus(spark, base), read_vocabulary(path))
