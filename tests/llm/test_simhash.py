"""Fingerprints and components against definitions written out plainly."""

from __future__ import annotations

import random
import re

import numpy as np
import xxhash

from drawmart.llm import simhash
from drawmart.llm.components import connected_components


def plain_fingerprint(text):
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprint_of_odd_texts():
    for text in (None, "", " \t\n", "One", "a b c", "a b c d", "É é A b  c\x0bd e f", "x y " * 50):
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_trees_find_every_near_value():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 40, np.uint64)
    flips = (np.uint64(1) << rng.integers(0, 64, (40, 30, 3), np.uint64))
    values = np.unique(np.bitwise_xor.reduce(flips, axis=2) ^ centres[:, None])
    cells = np.arange(len(values)) * 3 // len(values)
    query, item = simhash.Trees(cells, values).near(cells, values, 4)
    got = set(zip(query.tolist(), item.tolist(), strict=True))
    assert len(got) == len(query)
    assert got == {(i, j) for i, a in enumerate(values) for j, b in enumerate(values)
                   if cells[i] == cells[j] and int(a ^ b).bit_count() <= 4}


def test_components_of_documents(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [rng.choices(words, k=rng.randint(1, 60)) for _ in range(25)]
    texts = [" ".join(w if rng.random() > 0.01 else "new" for w in rng.choice(base)) for _ in range(250)]
    texts += [None, "", "  ", "one", "one", "ONE"]
    rows = [(i * 3, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = components(prints, links)
    assert 10 < len(set(want.values())) < 200
    for shard in (simhash.SHARD, 3):  # crowded cells split into shards lose no link
        values = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in set(prints.values())],
                                       "value long")
        edges = [(a % (1 << 64), b % (1 << 64)) for a, b in simhash.near_links(values, 4, shard).collect()]
        groups = components(set(prints.values()), edges)
        assert {i: min(k for k, p in prints.items() if groups[p] == groups[prints[i]]) for i in prints} == want
    rows = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in rows} == want
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in rows} == prints
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_long_chains_and_stars_are_one_component(spark):
    chain = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1400)] + [(5000, 5000)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1400)}
