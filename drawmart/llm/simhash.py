"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits; similar texts differ in few of them. Fingerprints
within the radius of each other are linked, and a document's component is all
that links reach from it.

Search: fingerprints that differ in at most ``r`` bits agree in at least two of
``r + 2`` bit blocks, so each fingerprint goes to one cell for every pair of
blocks. A cell's fingerprints form a BK-tree, whose children are keyed by their
Hamming distance to the parent; a query follows only the edges whose distance
is within the radius of its own. All trees of a task grow and are searched level
by level as arrays. A crowded cell is split into shards and every pair of
shards gets a tree of its own, so a tree has a bounded size. Only the links that
join separate groups leave a task, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from drawmart.llm.components import connected_components
from drawmart.llm.corpus import read_corpus, stored

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
SHARD = 2048
SEED = 42


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included.

    ASCII letters are lower-cased, words end at ASCII white space, and a
    shingle's words are joined by one space. A bit is set if it is set in more
    than half of the shingles' XXH64 values. A text with fewer words is one
    shingle; one without words has fingerprint 0.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts)) + 1
    ends = np.cumsum(lengths) - 1
    n = max(1, len(parts) - words + 1)
    starts = (ends - lengths + 1)[:n].tolist()
    ends = ends[-n:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in zip(starts, ends, strict=True)), np.uint64, n)
    votes = np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view(np.uint64)[0])


def _fingerprints(words: int):
    @F.arrow_udf(T.LongType())
    def signed(texts: pa.Array) -> pa.Array:
        values = np.array([fingerprint(t, words) for t in texts.to_pylist()], np.uint64)
        return pa.array(values.view(np.int64))
    return signed


def _spread(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges lo..hi: the range's index and each member, as two arrays."""
    n = np.maximum(hi - lo, 0)
    owner = np.repeat(np.arange(len(n)), n)
    return owner, np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(lo, n)


class Trees:
    """BK-trees, one for each cell, stored by level.

    A level lists its nodes in order of (parent, distance to the parent), so
    the children that a query may follow are one stretch of the next level.
    """

    def __init__(self, cells: np.ndarray, values: np.ndarray):
        """``cells`` ascends from 0 and says which tree each value belongs to."""
        self.levels = []
        group, item, edge = cells, np.arange(len(values)), cells
        while len(item):
            first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
            self.levels.append((edge[first], item[first]))  # a node: code of its edge, and its value
            node = np.cumsum(np.r_[True, group[1:] != group[:-1]]) - 1
            rest = np.ones(len(item), bool)
            rest[first] = False
            parent, left = node[rest], item[rest]
            code = parent * (BITS + 1) + np.bitwise_count(values[left] ^ values[item[first]][parent])
            order = np.argsort(code, kind="stable")
            group = edge = code[order]
            item = left[order]
        self.values = values

    def near(self, cells: np.ndarray, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, value), by index, within ``radius`` of each other in their cell's tree."""
        found = [], []
        query, node = np.arange(len(queries)), cells
        for depth, (_, item) in enumerate(self.levels):
            at = item[node]
            distance = np.bitwise_count(queries[query] ^ self.values[at]).astype(np.int64)
            hit = distance <= radius
            found[0].append(query[hit])
            found[1].append(at[hit])
            if depth + 1 == len(self.levels):
                break
            edges = self.levels[depth + 1][0]
            code = node * (BITS + 1)
            lo = np.searchsorted(edges, code + np.maximum(distance - radius, 0))
            hi = np.searchsorted(edges, code + np.minimum(distance + radius, BITS), side="right")
            owner, node = _spread(lo, hi)
            query = query[owner]
        return np.concatenate(found[0]), np.concatenate(found[1])


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the sets that ``a`` and ``b`` are in; ``root`` maps every item to its set's least item."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]
    return root


def cell_links(cells: np.ndarray, values: np.ndarray, radius: int, work: int = 1 << 22):
    """Links that join all values of a cell within ``radius`` of each other, one less than each group has.

    ``cells`` ascends. Queries run in slices whose cells hold ``work`` pairs at
    most (or one query), which bounds memory.
    """
    cells = np.cumsum(np.r_[0, cells[1:] != cells[:-1]])
    trees, root = Trees(cells, values), np.arange(len(values))
    cost = np.cumsum(np.bincount(cells)[cells])
    start = 0
    while start < len(values):
        end = max(start + 1, int(np.searchsorted(cost, (cost[start - 1] if start else 0) + work, side="right")))
        query, item = trees.near(cells[start:end], values[start:end], radius)
        root = _joined(root, query + start, item)
        start = end
    child = np.flatnonzero(root != np.arange(len(root)))
    return values[child], values[root[child]]


def _search(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, values = np.empty(0, np.int64), np.empty(0, np.uint64)

        def links(c, v):
            a, b = cell_links(c, v, radius)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            cells = np.r_[cells, batch["cell"].to_numpy()]
            values = np.r_[values, batch["value"].to_numpy().view(np.uint64)]
            if len(cells) >= 1 << 18:  # all but the last cell, which may go on
                cut = int(np.searchsorted(cells, cells[-1]))
                if cut:
                    yield links(cells[:cut], values[:cut])
                    cells, values = cells[cut:], values[cut:]
        if len(cells):
            yield links(cells, values)
    return run


def near_links(values: DataFrame, radius: int = MAX_BITS, shard: int = SHARD) -> DataFrame:
    """Edges ``a, b`` that connect all of the distinct ``value`` rows within ``radius`` bits of each other."""
    blocks = radius + 2
    cuts = [round(i * BITS / blocks) for i in range(blocks + 1)]
    part = [F.shiftrightunsigned("value", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1))
            for lo, hi in zip(cuts, cuts[1:], strict=False)]
    width = max(hi - lo for lo, hi in zip(cuts, cuts[1:], strict=False))
    keys = [F.shiftleft(F.shiftleft(part[i], width).bitwiseOR(part[j]), 8).bitwiseOR(F.lit(k))
            for k, (i, j) in enumerate(combinations(range(blocks), 2))]
    keyed = values.select("value", F.explode(F.array(*keys)).alias("key"))
    shards = (keyed.groupBy(F.col("key").alias("k")).agg(F.count("*").alias("n")).where("n > 1")
              .select("k", F.ceil(F.col("n") / shard).alias("shards")))
    own = F.pmod(F.xxhash64("value"), F.col("shards"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1),
                        lambda s: F.xxhash64("key", F.least(s, own), F.greatest(s, own)))
    cells = (keyed.join(shards, F.col("key") == F.col("k"))
             .select("value", F.explode(pairs).alias("cell")))
    return (cells.repartition("cell").sortWithinPartitions("cell")
            .mapInArrow(_search(radius), "a long, b long"))


def near_duplicates(docs: DataFrame, *, words: int = SHINGLE_WORDS, radius: int = MAX_BITS,
                    text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, ``fingerprint`` (long), ``component_id`` and ``linked`` of every row.

    The component is the least key among all rows that links lead to, and
    ``linked`` the least of their fingerprints, which no other group has. Equal
    fingerprints are one value in the search, however many rows have them. Null
    and empty texts have fingerprint 0 and are linked like others. Repeated
    rows give repeated results; a null key is never a component's name unless
    the component has no other; other columns are ignored.
    """
    prints = stored(docs.select(docs[key], _fingerprints(words)(docs[text]).alias("fingerprint")), "fingerprints")
    least = stored(prints.groupBy(F.col("fingerprint").alias("value")).agg(F.min(key).alias("first")), "values")
    groups = connected_components(near_links(least.select("value"), radius))
    # The least key over each group of linked fingerprints; others keep their own.
    first = (least.join(groups, F.col("value") == F.col("node"), "left")
             .select("value", "first", F.coalesce("component", "value").alias("group")))
    names = first.groupBy("group").agg(F.min("first").alias("component_id"))
    named = first.join(names, "group").select("value", "component_id", F.col("group").alias("linked"))
    return (prints.join(named, F.col("fingerprint") == F.col("value"))
            .select(key, "fingerprint", "component_id", "linked"))


def without_near_duplicates(docs: DataFrame, *, words: int = SHINGLE_WORDS, radius: int = MAX_BITS,
                            text: str = "text", key: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the least key.

    Rows that share a key are told apart by their fingerprints, so documents
    with unlike texts stay even under one key. A row without a key stays only
    if its group has no other.
    """
    found = stored(near_duplicates(docs, words=words, radius=radius, text=text, key=key)
                   .select(F.col(key).alias("_key"), F.col("fingerprint").alias("_print"), "linked"), "near-duplicates")
    kept = (found.groupBy("linked").agg(F.min(F.struct(F.col("_key").isNull(), "_key", "_print")).alias("row"))
            .select("row._key", "row._print"))
    shared = found.groupBy(F.col("_key").alias("k")).agg(F.count("*").alias("_rows")).where("_rows > 1")
    kept = stored(kept.join(shared, F.col("_key").eqNullSafe(F.col("k")), "left").drop("k"), "kept-documents")
    # Both cases read one and the same join, so texts are dealt out once. Only rows
    # that share a key are fingerprinted again.
    joined = docs.join(kept, docs[key].eqNullSafe(F.col("_key")))
    again = _fingerprints(words)(F.when(F.col("_rows") > 1, docs[text]))
    sharing = joined.where(F.col("_rows") > 1).where(again == F.col("_print")).dropDuplicates(["_key", "_print"])
    columns = [docs[c] for c in docs.columns]
    return joined.where("_rows IS NULL").select(*columns).union(sharing.select(*columns))


def document_components(spark: SparkSession, base: str) -> DataFrame:
    """The fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_corpus(spark, base))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")
