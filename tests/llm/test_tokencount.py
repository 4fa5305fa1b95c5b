"""The automaton's counts against greedy splitting."""

from __future__ import annotations

import random

from drawmart.llm import tokencount


def greedy(word, pieces):
    n = 0
    while word:
        longest = max((len(p) for p in pieces if word.startswith(p)), default=0)
        if not longest:
            return 1
        word, n = word[longest:], n + 1
    return n


def test_counts_match_greedy_splitting():
    rng = random.Random(4)
    for _ in range(300):
        pieces = {"".join(rng.choices("abc", k=rng.randint(1, 6))) for _ in range(rng.randint(1, 14))}
        counter = tokencount.PieceCounter(pieces)
        for _ in range(60):
            word = "".join(rng.choices("abc", k=rng.randint(1, 16)))
            assert counter.count(word) == greedy(word, pieces), (word, pieces)


def test_documents(spark):
    letters = tokencount.byte_letters()
    pieces = [*letters, "Ġone", "Ġ", "tw", "Ġtwo"]
    docs = spark.createDataFrame([(1, "one two", "x"), (2, None, "x"), (3, " \n", "x"), (3, "é", "x"), (None, "onetwo", "x"),
                                  (4, "z" * 200_000, "x")], "doc_id long, text string, tokens string")
    rows = [(r.doc_id, r.words, r.tokens) for r in tokencount.token_counts(docs, pieces).collect()]
    assert rows == [(1, 2, 2), (2, 0, 0), (3, 0, 0), (3, 1, 3), (None, 1, 3), (4, 1, 200_001)]
    assert tokencount.token_counts(docs.limit(0), pieces).collect() == []
