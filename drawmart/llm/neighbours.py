"""Approximate nearest neighbours in a graph built by NN-descent.

Every vector keeps a list of its nearest known others. Neighbours of a vector
are likely neighbours of each other, so in each step they are introduced: all
that a vector's list names, or whose lists name it, are compared, and better
ones enter the lists. The first lists come from random cuts of the space. A
query then walks the finished graph greedily, always to the neighbours of the
nearest vectors that it has not yet been to, until none is nearer.

Lists are built and walked with components rounded to 8 bits, which costs some
recall within groups of almost equal vectors; results are scored on the
original ones. Equal vectors are one node of the graph.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drawmart.llm.corpus import read_corpus, stored
from drawmart.llm.vectors import matrix, usable
from drawmart.operators.joins import bounded_broadcast

# Length of a list, random cuts of the space, and vectors that are compared at once in a cut.
LIST, CUTS, LEAF = 48, 6, 2048
# Steps end when fewer than this share of all list entries are new, or after so many.
SETTLED, STEPS = 0.03, 8

GRAPH = "node long, code binary, ids array<long>, scores array<float>, fresh array<boolean>"


def _encode(x: np.ndarray) -> np.ndarray:
    """A scale (4 bytes) and a signed byte for each component, row by row."""
    scale = np.maximum(np.abs(x).max(1, keepdims=True) / 127, 1e-30).astype(np.float32)
    return np.hstack([scale.view(np.uint8), np.rint(x / scale).astype(np.int8).view(np.uint8)])


def _decode(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Components as whole numbers, and the scale of each row."""
    raw = np.frombuffer(b"".join(codes.to_pylist()), np.uint8).reshape(len(codes), -1)
    # Sums of products of bytes are exact in 32 bits up to about a thousand of them.
    wide = np.float32 if raw.shape[1] <= 1024 else np.float64
    return raw[:, 4:].view(np.int8).astype(wide), raw[:, :4].copy().view(np.float32)[:, 0] if len(raw) else raw[:, 0]


def _lists(owner: np.ndarray, rows: int, *values: np.ndarray) -> list[pa.Array]:
    """Values sorted by their owner as one list for each of ``rows``."""
    offsets = pa.array(np.searchsorted(owner, np.arange(rows + 1)).astype(np.int32))
    return [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in values]


def _cut(seed: int, leaf_bits: int):
    """A function that encodes vectors and names the part of the space each lies in, for every cut."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch["vector"]).astype(np.float64)
            planes = np.random.default_rng(seed).normal(size=(CUTS, x.shape[1], leaf_bits))
            sides = np.stack([(x @ p > 0) @ (1 << np.arange(leaf_bits)) for p in planes], 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch["node"], pa.array([c.tobytes() for c in _encode(x)], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * CUTS), pa.array(sides.ravel()))],
                ["node", "code", "leaves"])
    return run


def _compared(group: pa.Table) -> pa.Table:
    """For each vector of a group its nearest others there."""
    group = group.combine_chunks()
    ids, (x, scale) = group["node"].to_numpy(), _decode(group["code"].combine_chunks())
    k, found = min(LIST, len(ids) - 1), []
    for start in range(0, len(ids) if k else 0, 512):
        scores = (x[start:start + 512] @ x.T) * (scale[start:start + 512, None] * scale[None])
        scores[np.arange(len(scores)), start + np.arange(len(scores))] = -np.inf
        at = np.argpartition(-scores, k - 1, 1)[:, :k]
        found.append((at, np.take_along_axis(scores, at, 1)))
    at, scores = (np.concatenate(x).ravel() for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0))
    return pa.table([group["node"], *_lists(np.repeat(np.arange(len(ids)), k), len(ids), ids[at], scores.astype(np.float32))],
                    ["node", "ids", "scores"])


def _introduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs in each row's ``members`` that better the first one's list, unless they have met before."""
    for batch in batches:
        members = batch["members"]
        ends = np.asarray(members.offsets) - members.offsets[0].as_py()
        flat = members.flatten()
        ids, floor, fresh = (flat.field(c).to_numpy(zero_copy_only=False) for c in ("id", "floor", "fresh"))
        x, scale = _decode(flat.field("code"))
        found = []
        for a, b in zip(ends[:-1], ends[1:]):
            scores = (x[a:b] @ x[a:b].T) * (scale[a:b, None] * scale[None, a:b])
            i, j = np.nonzero((scores > floor[a:b, None]) & (fresh[a:b, None] | fresh[None, a:b]))
            i, j = i[i != j], j[i != j]
            found.append((ids[a + i], ids[a + j], scores[i, j]))
        node, other, score = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0)] * 3
        yield pa.RecordBatch.from_arrays([pa.array(node.astype(np.int64)), pa.array(other.astype(np.int64)),
                                          pa.array(score.astype(np.float32))], ["node", "other", "score"])


def _visited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scores of the neighbours that each query sees from a vector it goes to, if they better its list."""
    for batch in batches:
        ids, size = batch["ids"].flatten().to_numpy(), np.diff(np.asarray(batch["ids"].offsets))
        query, at = batch["node"].to_numpy(), np.repeat(np.arange(len(batch)), size)
        (x, scale), (q, own) = _decode(batch["codes"].flatten()), _decode(batch["code"])
        scores = np.einsum("ij,ij->i", x, q[at]) * (scale * own[at])
        good = (scores > batch["floor"].to_numpy()[at]) & (ids != query[at])
        yield pa.RecordBatch.from_arrays([pa.array(query[at][good]), pa.array(ids[good]),
                                          pa.array(scores[good].astype(np.float32))], ["node", "other", "score"])


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lists with what was found for them; only new entries are fresh."""
    for batch in batches:
        parts = []
        for ids, scores, new in (("ids", "scores", False), ("found", "found_scores", True)):
            size = np.diff(np.asarray(batch[ids].offsets))
            parts.append((np.repeat(np.arange(len(batch)), size), batch[ids].flatten().to_numpy(zero_copy_only=False),
                          batch[scores].flatten().to_numpy(zero_copy_only=False), np.full(size.sum(), new)))
        owner, other, score, new = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((new, other, -score, owner))  # the same pair always has the same score
        again = (owner[order][1:] == owner[order][:-1]) & (other[order][1:] == other[order][:-1])
        order = order[np.r_[True, ~again]] if len(order) else order
        rank = np.arange(len(order)) - np.searchsorted(owner[order], owner[order])
        order = order[rank < LIST]
        yield pa.RecordBatch.from_arrays(
            [batch["node"], batch["code"], *_lists(owner[order], len(batch), other[order].astype(np.int64),
                                                   score[order].astype(np.float32), new[order])],
            ["node", "code", "ids", "scores", "fresh"])


def _with_found(lists: DataFrame, found: DataFrame) -> DataFrame:
    """``lists`` after taking in ``found`` (``node, other, score``), of which only the best reach a list."""
    best = Window.partitionBy("node").orderBy(F.desc("score"), "other")
    new = (found.withColumn("rank", F.dense_rank().over(best)).where(F.col("rank") <= LIST)
           .groupBy("node").agg(F.collect_list(F.struct("other", "score")).alias("f"))
           .select(F.col("node").alias("n"), "f"))
    none = F.expr("cast(array() as array<struct<other:long,score:float>>)")
    return stored(lists.join(new, F.col("node") == F.col("n"), "left").withColumn("f", F.coalesce("f", none))
                  .select("node", "code", "ids", "scores", F.col("f.other").alias("found"),
                          F.col("f.score").alias("found_scores"))
                  .mapInArrow(_merge, GRAPH), "neighbour-lists")


def _fresh(lists: DataFrame) -> int:
    return lists.agg(F.sum(F.size(F.filter("fresh", lambda x: x)))).first()[0] or 0


def _floor() -> F.Column:
    """What a newcomer must better: the last score of a full list."""
    return F.when(F.size("scores") >= LIST, F.element_at("scores", -1)).otherwise(F.lit(float("-inf"))).cast("float")


def neighbour_graph(nodes: DataFrame, seed: int = 1) -> DataFrame:
    """A list of near neighbours for each of ``nodes`` (``node``, ``vector``), whose vectors all differ."""
    total = nodes.count()
    bits = max(0, math.ceil(math.log2(max(total, 1) / LEAF)))
    cut = stored(nodes.mapInArrow(_cut(seed, bits), "node long, code binary, leaves array<long>"), "neighbour-cuts")
    parts = cut.select("node", "code", F.posexplode("leaves").alias("cut", "leaf"))
    # A part that holds many vectors is dealt out, so that none is too large to compare.
    crowded = (parts.groupBy(F.col("cut").alias("c"), F.col("leaf").alias("l")).count()
               .where(F.col("count") > 1.5 * LEAF).withColumn("shares", F.ceil(F.col("count") / LEAF)))
    share = F.coalesce(F.pmod(F.xxhash64("node", "cut"), F.col("shares")), F.lit(0)).alias("share")
    lists = (parts.join(bounded_broadcast(crowded), (F.col("cut") == F.col("c")) & (F.col("leaf") == F.col("l")), "left")
             .select("node", "code", "cut", "leaf", share).groupBy("cut", "leaf", "share")
             .applyInArrow(_compared, "node long, ids array<long>, scores array<float>")
             .groupBy("node").agg(F.flatten(F.collect_list("ids")).alias("found"),
                                  F.flatten(F.collect_list("scores")).alias("found_scores")))
    empty = [F.expr(f"cast(array() as array<{t}>)").alias(c) for c, t in (("ids", "long"), ("scores", "float"))]
    graph = stored(cut.join(lists, "node").select("node", "code", *empty, "found", "found_scores")
                   .mapInArrow(_merge, GRAPH), "neighbour-lists")
    for step in range(STEPS):
        if _fresh(graph) <= SETTLED * LIST * total:
            break
        graph = _with_found(graph, _introductions(graph, step))
    return graph


def _introductions(graph: DataFrame, step: int) -> DataFrame:
    """Pairs of vectors that share a neighbour, in either direction, and better a list."""
    named = graph.select("node", F.explode(F.arrays_zip("ids", "fresh")).alias("e")).select("node", "e.ids", "e.fresh")
    both = (named.select(F.col("node").alias("host"), F.col("ids").alias("id"), "fresh")
            .union(named.select("ids", "node", "fresh"))
            .repartition("id").groupBy("id", "host").agg(F.max("fresh").alias("fresh")))
    guests = both.join(graph.select(F.col("node").alias("id"), "code", _floor().alias("floor")), "id")
    # A vector that very many lists name hosts them in several groups, others in each step.
    crowds = (named.groupBy(F.col("ids").alias("h")).count().where(F.col("count") > 2 * LIST)
              .withColumn("tables", F.ceil(F.col("count") / LIST)))
    table = F.coalesce(F.pmod(F.xxhash64("id", F.lit(step)), F.col("tables")), F.lit(0)).alias("table")
    return (guests.join(bounded_broadcast(crowds), F.col("host") == F.col("h"), "left")
            .select("host", table, F.struct("id", "fresh", "floor", "code").alias("guest"))
            .groupBy("host", "table").agg(F.collect_list("guest").alias("members")).select("members")
            .mapInArrow(_introduced, "node long, other long, score float"))


def _walked(graph: DataFrame, starts: DataFrame) -> DataFrame:
    """The lists of ``starts`` (``node``) after a greedy walk from each through the graph."""
    near = (graph.select("node", F.explode("ids").alias("id"))
            .join(graph.select(F.col("node").alias("id"), F.col("code").alias("c")), "id")
            .groupBy(F.col("node").alias("place")).agg(F.collect_list(F.struct("id", "c")).alias("n"))
            .select("place", F.col("n.id").alias("ids"), F.col("n.c").alias("codes")))
    near = stored(near, "neighbour-map")
    lists = stored(graph.join(starts, "node", "left_semi")
                   .withColumn("fresh", F.transform("ids", lambda x: F.lit(True))), "neighbour-walk")
    while _fresh(lists):
        going = (lists.select("node", "code", _floor().alias("floor"), F.explode(F.arrays_zip("ids", "fresh")).alias("e"))
                 .where("e.fresh").select("node", "code", "floor", F.col("e.ids").alias("place")))
        seen = going.join(near, "place").select("node", "code", "floor", "ids", "codes")
        lists = _with_found(lists, seen.mapInArrow(_visited, "node long, other long, score float"))
    return lists


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` found nearest to each of ``queries``, its own row apart.

    ``vectors`` has ``vec_id`` and ``vector`` (arrays of doubles, all of one
    length), ``queries`` the ``vec_id`` of some. Nearest is the largest inner
    product on the vectors as given; ties go to the smaller ``vec_id``. Null ids
    and null or zero vectors take no part; of rows that share a ``vec_id`` one
    does, that with the least vector. Returns ``query_id, rank, vec_id, score``.
    Lists hold 48 vectors, so ``k`` should stay well below that.
    """
    rows = stored(vectors.where(F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0))
                  .groupBy("vec_id").agg(F.min("vector").alias("vector")), "neighbour-rows")
    nodes = stored(rows.groupBy("vector").agg(F.min("vec_id").alias("node")).select("node", "vector"), "neighbour-nodes")
    # Copies of a vector: the first of each are all that a result can name.
    of_node = rows.join(nodes, "vector").select("node", "vec_id")
    first = Window.partitionBy("node").orderBy("vec_id")
    copies = (of_node.withColumn("n", F.row_number().over(first)).where(F.col("n") <= k + 1).select("node", "vec_id"))
    asked = stored(of_node.join(queries.select("vec_id").distinct(), "vec_id")
                   .select("node", F.col("vec_id").alias("query_id")), "neighbour-queries")
    lists = _walked(neighbour_graph(nodes), asked.select("node").distinct())
    # The query's own vector is a candidate too, for the sake of its copies.
    found = (lists.select(F.col("node").alias("q"), F.explode(F.concat(F.array("node"), "ids")).alias("node"))
             .join(nodes, "node").join(nodes.select(F.col("node").alias("q"), F.col("vector").alias("own")), "q")
             .select("q", "node", F.aggregate(F.zip_with("vector", "own", lambda x, y: x * y), F.lit(0.0),
                                              lambda total, x: total + x).alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.join(copies, "node").join(asked.withColumnRenamed("node", "q"), "q").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest found to every twentieth embedding among all others."""
    vectors = usable(read_corpus(spark, base, "embeddings"), "embedding").select(
        "vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("vector"))
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
