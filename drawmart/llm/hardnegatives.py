"""Hard negatives: rows of another label that lie close to an anchor, but not too close.

Anchors are put into clusters by direction. In every block of rows each cluster
has one shared list: the block's rows by an upper bound on their inner product
with any member, from the angle between row and centre less the widest angle of
a member. Every member walks that list until the bound falls below the worst
result it would still keep; all that follows is certain to be worse.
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

CLUSTERS = 16
# Anchors from which the clusters' centres are learned, at most.
CENTRE_SAMPLE = 4096
# Rows of a block and anchors that meet it at once, at most.
BLOCK_ROWS, GROUP_ANCHORS = 1 << 17, 1 << 15
# List entries that a member looks at before it tests its bound again.
STRIDE = 1024


def _directions(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def cluster_centres(x: np.ndarray, clusters: int = CLUSTERS, steps: int = 8) -> np.ndarray:
    """Centres, of length 1, of clusters by direction (spherical k-means)."""
    unit = _directions(x)
    centres = unit[np.linspace(0, len(unit) - 1, min(clusters, len(unit))).astype(int)]
    for _ in range(steps):
        own = (unit @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, unit)
        centres = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 1e-9, _directions(sums), centres)
    return centres


def _best(who: np.ndarray, score: np.ndarray, ident: np.ndarray, row: np.ndarray, k: int) -> np.ndarray:
    """Which entries are among the first ``k`` of their ``who``, by score and then by least ident."""
    order = np.lexsort((row, ident, -score, who))
    first = np.searchsorted(who[order], who[order])
    return order[np.arange(len(order)) - first < k]


def walk(members: np.ndarray, bounds: np.ndarray, rows: np.ndarray, ids: np.ndarray, admits,
         low: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first ``k`` admitted rows for each task of each member: task, row and score.

    ``rows`` are in the order of the cluster's list and ``bounds`` what a member
    of length 1 can score at most from there on. ``admits(active, part, scores)``
    gives entries as (task, member's place in active, row's place in part); a task
    belongs to one member. ``low[m]`` holds the least score that member m's tasks
    may keep; it rises with what they find.
    """
    length = np.linalg.norm(members, axis=1)
    found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
    floors, active = low.copy(), np.arange(len(members))
    for start in range(0, len(rows), STRIDE):
        # Scores are whole numbers, so a bound short of the floor by less than a half is no proof.
        active = active[length[active] * bounds[start] * (1 + 1e-9) + 0.5 >= floors[active].min(1)]
        if not len(active):
            break
        scores = members[active] @ rows[start:start + STRIDE].T
        task, at, col = admits(active, slice(start, start + STRIDE), scores, floors)
        if not len(task):
            continue
        found = [np.concatenate(x) for x in zip(found, (task, col + start, scores[at, col]))]
        keep = _best(found[0], found[2], ids[found[1]], found[1], k)
        found = [x[keep] for x in found]
        tasks, begin, count = np.unique(found[0], return_index=True, return_counts=True)
        full = count == k
        worst = found[2][begin[full] + k - 1]
        flat = floors.reshape(-1)
        flat[tasks[full]] = np.maximum(flat[tasks[full]], worst)
    return found[0], found[1], found[2]


def _search(centres: np.ndarray, k: int, low: float | None, high: float | None):
    """A function on a block of rows and a group of anchors: the block's share of each anchor's results.

    Without limits, each anchor has one task: the ``k`` best rows of its own
    label. With them, one for each of its positives: the ``k`` best rows of
    other labels from ``low`` to ``high`` percent of the positive's score.
    """
    def run(block: pa.Table, anchors: pa.Table) -> pa.Table:
        ids, labels = (block[c].to_numpy() for c in ("vec_id", "label"))
        rows = matrix(block["vector"].combine_chunks()).astype(np.float64)
        names, own_label = (anchors[c].to_numpy() for c in ("anchor_id", "anchor_label"))
        members = matrix(anchors["anchor"].combine_chunks()).astype(np.float64)
        out = []
        if len(rows) and len(members):
            length, unit = np.linalg.norm(rows, axis=1), _directions(members)
            near = unit @ centres.T
            angle = np.arccos(np.clip(_directions(rows) @ centres.T, -1, 1))
            goals = None if low is None else anchors["positives"].to_pylist()
            for c in range(len(centres)):
                cluster = np.flatnonzero(near.argmax(1) == c)
                if not len(cluster):
                    continue
                widest = np.arccos(np.clip(near[cluster, c].min(), -1, 1))
                bound = length * np.cos(np.maximum(0, angle[:, c] - widest))
                listed = np.argsort(-bound, kind="stable")
                for start in range(0, len(cluster), STRIDE):
                    part = cluster[start:start + STRIDE]
                    out.append(_walk_part(part, listed, bound, rows, ids, labels, members, names, own_label, goals))
        parts = [np.concatenate(x) for x in zip(*out)] if out else [np.zeros(0, np.int64)] * 4
        return pa.table([pa.array(x.astype(np.int64)) for x in parts], ["anchor_id", "goal", "vec_id", "score"])

    def _walk_part(part, listed, bound, rows, ids, labels, members, names, own_label, goals):
        label = labels[listed]
        if goals is None:
            width, floor = 1, np.full((len(part), 1), -np.inf)

            def admits(active, span, scores, floors):
                good = ((label[span][None] == own_label[part[active]][:, None])
                        & (ids[listed[span]][None] != names[part[active]][:, None]) & (scores >= floors[active]))
                at, col = np.nonzero(good)
                return active[at], at, col
        else:
            width = max(len(goals[a]) for a in part)
            goal = np.array([goals[a] + [-1] * (width - len(goals[a])) for a in part], np.float64).reshape(len(part), width)
            # A positive below zero leaves no room between its limits.
            floor = np.where(goal >= 0, np.ceil(goal * low / 100), np.inf)

            def admits(active, span, scores, floors):
                other = label[span][None] != own_label[part[active]][:, None]
                tasks = [np.nonzero(other & (scores >= floors[active, j][:, None])
                                    & (100 * scores <= high * goal[active, j][:, None])) for j in range(width)]
                return (np.concatenate([active[at] * width + j for j, (at, _) in enumerate(tasks)]),
                        *(np.concatenate(x) for x in zip(*tasks)))
        task, row, score = walk(members[part], bound[listed], rows[listed], ids[listed], admits, floor, k)
        found = np.zeros(len(task)) if goals is None else goal.reshape(-1)[task]
        return names[part[task // width]], found, ids[listed[row]], score

    return run


def _first(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The best ``k`` results of every ``by`` over all blocks, with their rank from 1."""
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                   low: float = 30, high: float = 90) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels within limits.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``, an array of whole
    numbers as doubles, all of one length; ``anchors`` has the ``vec_id`` of
    some. The score of two rows is their inner product, exact up to 2**53; ties
    go to the smaller ``vec_id``. An anchor's positives are the best
    ``positives`` other rows of its label; for each, the best ``negatives`` rows
    of other labels count whose score is ``low`` to ``high`` percent of the
    positive's. Rows with a null take no part; of rows that share a ``vec_id``
    one does, that with the least label and vector. Returns ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``.

    Every row is scored or proven too far by its bound: rows are dealt to
    blocks, anchors to groups, and each pair of the two is one small task.
    """
    once = (vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL").groupBy("vec_id")
            .agg(F.min(F.struct("label", "vector")).alias("v")).select("vec_id", "v.label", "v.vector"))
    rows = stored(once, "negatives-rows")
    asked = stored(rows.join(anchors.select("vec_id").distinct(), "vec_id")
                   .select(F.col("vec_id").alias("anchor_id"), F.col("label").alias("anchor_label"),
                           F.col("vector").alias("anchor")), "negatives-anchors")
    sample = asked.orderBy(F.xxhash64("anchor_id"), "anchor_id").limit(CENTRE_SAMPLE).select("anchor").collect()
    centres = cluster_centres(np.array([r.anchor for r in sample], np.float64)) if sample else np.zeros((0, 1))
    # Enough blocks for every core, none too large for a task.
    cores, total = rows.sparkSession.sparkContext.defaultParallelism, rows.count()
    blocks = max(math.ceil(total / BLOCK_ROWS), min(4 * cores, math.ceil(total / STRIDE)), 1)
    groups = max(math.ceil(asked.count() / GROUP_ANCHORS), 1)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = rows.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                        every(groups).alias("group"))

    def over_all_blocks(anchors: DataFrame, *search) -> DataFrame:
        met = anchors.select("*", every(blocks).alias("block"),
                             F.pmod(F.xxhash64("anchor_id"), F.lit(groups)).cast("int").alias("group"))
        return (dealt.groupBy("block", "group").cogroup(met.groupBy("block", "group"))
                .applyInArrow(_search(centres, *search), "anchor_id long, goal long, vec_id long, score long"))

    liked = stored(_first(over_all_blocks(asked, positives, None, None), ["anchor_id"], positives)
                   .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")),
                   "negatives-positives")
    goals = liked.groupBy("anchor_id").agg(F.collect_set("positive_score").alias("positives"))
    found = _first(over_all_blocks(asked.join(goals, "anchor_id"), negatives, low, high), ["anchor_id", "goal"], negatives)
    return (liked.join(found.withColumnRenamed("goal", "positive_score"), ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def noisy_label_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, with components in steps of 1/256 and some labels shifted."""
    shifted = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    vectors = usable(read_corpus(spark, base, "embeddings"), "embedding").select(
        "vec_id", shifted.alias("label"), steps.alias("vector"))
    return hard_negatives(vectors, vectors.where(F.col("vec_id") % 100 == 0))
