"""Repeats against a search of every 100-byte string."""

from __future__ import annotations

import hashlib
import random

import numpy as np

from drawmart.llm import repeats


def plain(docs):
    """Bytes kept and spans removed for each (doc_id, text), in order."""
    seen, out = set(), {}
    for key, text in sorted({(k, t or "") for k, t in docs}):
        data = text.encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            part = data[i:i + 100]
            if part in seen:
                gone[i:i + 100] = b"\1" * 100
            seen.add(part)
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(gone)))
        out[key, text] = (sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest())
    return out


def test_suffix_ranks_follow_the_letters():
    rng = np.random.default_rng(3)
    for n in [*range(1, 12), 50, 200] * 12:
        s = rng.integers(1, 4, n)
        for depth in (3, 7, 30):
            rank = repeats.suffix_ranks(s, depth)
            parts = [tuple(s[i:i + depth].tolist()) for i in range(n)]
            order = np.argsort(rank, kind="stable")
            assert [parts[i] for i in order] == sorted(parts)


def test_documents_with_all_kinds_of_repeats(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 9))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))
    passages = [prose(rng.randint(12, 80)) for _ in range(12)]
    docs = [(rng.randrange(5000), prose(rng.randint(0, 30)) + rng.choice(passages)[rng.randint(0, 30):] + prose(rng.randint(0, 20))
             + rng.choice(passages)) for _ in range(120)]
    docs += [(6000 + i, docs[i][1]) for i in range(10)]  # exact copies
    docs += [(7000, "ha " * 300), (7001, "ha " * 90 + "x"), (7002, "a" * 99), (7003, "a" * 100), (7004, "a" * 101), (7005, ""),
             (7006, None), (7007, "a" * 5000), (3, "same key " + passages[0]), (3, "same key " + passages[1])]
    docs += docs[-3:-2] * 2  # repeated rows
    rng.shuffle(docs)
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, kept string").repartition(5)
    want = plain([d for d in docs if d[0] != 3])
    same_key = {d for d in docs if d[0] == 3}
    got = repeats.without_repeats(df.where("doc_id != 3")).collect()
    assert sorted((r.doc_id, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got) == sorted(
        (k, *want[k, t or ""]) for k, t in docs if k != 3)
    assert sum(r.n_removed for r in got) > 20_000
    both = repeats.without_repeats(df.where("doc_id = 3")).collect()
    assert len(both) == len(same_key)
    assert repeats.without_repeats(df.limit(0)).collect() == []


def test_a_line_in_many_different_texts(spark, monkeypatch):
    """The pieces around the line are not sorted together, however many texts have it."""
    rng = random.Random(4)
    limit, sorted_bytes, sort = 1_000, spark.sparkContext.accumulator(0), repeats.repeated_spans

    def counted(pieces, at):
        sorted_bytes.add(sum(map(len, pieces)))
        return sort(pieces, at)
    monkeypatch.setattr(repeats, "SORTED_BYTES", limit)
    monkeypatch.setattr(repeats, "repeated_spans", counted)

    def noise(n):
        return "".join(rng.choices("abcdefgh ", k=n))
    line, long_line = noise(95), noise(130)
    docs = [(i, noise(60) + rng.choice("xy") * 3 + line + rng.choice("xyz") * 4 + noise(60)) for i in range(400)]
    docs += [(1000 + i, noise(50) + long_line + noise(50)) for i in range(300)]
    docs += docs[:3]  # repeated rows
    rng.shuffle(docs)
    want = plain(docs)
    got = repeats.without_repeats(spark.createDataFrame(docs, "doc_id long, text string").repartition(5)).collect()
    assert sorted((r.doc_id, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got) == sorted(
        (k, *want[k, t]) for k, t in docs)
    assert sum(r.n_removed for r in got) > 60_000
    assert sorted_bytes.value < 20 * limit  # those of the 700 lines have 70,000 bytes at least
