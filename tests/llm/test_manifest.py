"""The dataset manifest against a plain one that hashes every parent anew."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest

from drawmart.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, key string, tree int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    values = (row["doc_id"], row["source"], row.get("lang"), row.get("n_chars"), text)
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha(*out[-1][i:i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def climb(tree, at, value):
    """The root with node ``at`` replaced, and the siblings passed on the way."""
    passed = []
    for nodes in tree[:-1]:
        run = at - at % 16
        others = nodes[run:run + 16]
        passed += [d for i, d in enumerate(others) if i != at % 16]
        others[at % 16] = value
        value, at = sha(*others), at // 16
    return value, passed


def by_hand(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r["source"], []).append(r)
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in order:
        groups[s].sort(key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, leaf(r, r["text"])))
        trees[s] = levels([leaf(r, r["text"]) for r in groups[s]])
    top = levels([trees[s][-1][0] for s in order])
    for g, s in enumerate(order):
        for i, r in enumerate(groups[s]):
            text = r["text"]
            if text is not None and r["doc_id"] is not None and zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
            sub, low = climb(trees[s], i, leaf(r, text))
            root, high = climb(top, g, sub)
            yield (r["doc_id"], trees[s][0][i], trees[s][-1][0], top[-1][0], sha(*low, *high), root, root == top[-1][0])


def result(spark, scratch, rows):
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    frame = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], SCHEMA)
    frame.write.parquet(f"{scratch}/documents.parquet")
    return manifest.document_manifest(spark, scratch)


def test_states_match_the_standard_hash():
    for n in range(17):
        text = "0123456789abcdef" * 4 * n
        state = manifest.START[None]
        for i in range(n):
            state = manifest.absorb(state, np.frombuffer(text[:64].encode(), ">u4").astype(np.uint32)[None])
        assert manifest._texts(manifest._as_text(manifest.absorb(state, manifest.ENDS[n:n + 1]))) == [sha(text)]


@pytest.mark.parametrize("sources", [["a", "b", None, "é", "B"], [f"s{i}" for i in range(40)]])
def test_every_column_matches_a_plain_manifest(spark, scratch, sources):
    rows = [dict(doc_id=i * 3, source=sources[0 if i % 3 else i % len(sources)], lang=None if i % 7 == 0 else "en",
                 n_chars=i, text=None if i % 11 == 0 else f"Text {i} É A" * (i % 5), key="x", tree=i) for i in range(700)]
    rows += [dict(doc_id=5, source="alone", text="A" * 300_000)]
    rows += [dict(doc_id=d, source="a", text="Twice") for d in (9, 9, None, None)] + [dict(doc_id=9, source="a", text="Other")]
    got = result(spark, scratch, rows)
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, by_hand(rows)))


@pytest.mark.parametrize("n", [0, 1, 16, 17])
def test_few_rows(spark, scratch, n):
    rows = [dict(doc_id=i, source="s", text="Aa") for i in range(n)]
    assert sorted(map(tuple, result(spark, scratch, rows).collect())) == sorted(by_hand(rows))
