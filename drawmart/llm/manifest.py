"""A Merkle manifest of a dataset that resumes copied hash states.

Every row is a leaf; 16 consecutive nodes become their parent, up to one root
for each group of rows and one over all groups. A child's digest, written as 64
hexadecimal digits, fills exactly one block of SHA-256. So the state of the
hash before each child is eight numbers, and a parent keeps them all. To see
what a changed row does to the root, its parent's state before it is taken up
again with the new digest and the children to its right; what lies to its left
is never hashed again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drawmart.llm.corpus import read_corpus, stored
from drawmart.operators.joins import bounded_broadcast

CHILDREN = 16


def _roots_of_primes(power: float, n: int) -> np.ndarray:
    """The first 32 bits after the point of the first n primes to a power."""
    primes = [p for p in range(2, 312) if all(p % d for d in range(2, int(p ** 0.5) + 1))][:n]
    return np.array([int(p ** power % 1 * 2 ** 32) for p in primes], np.uint32)


START, ROUND_KEYS = _roots_of_primes(1 / 2, 8), _roots_of_primes(1 / 3, 64)


def _turn(x: np.ndarray, n: int) -> np.ndarray:
    return (x >> np.uint32(n)) | (x << np.uint32(32 - n))


def absorb(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """SHA-256 states (n x 8) after one more block each (n x 16, as numbers of 32 bits)."""
    w = list(blocks.T)
    for t in range(16, 64):
        a, b = w[t - 15], w[t - 2]
        w.append(w[t - 16] + (_turn(a, 7) ^ _turn(a, 18) ^ (a >> np.uint32(3)))
                 + w[t - 7] + (_turn(b, 17) ^ _turn(b, 19) ^ (b >> np.uint32(10))))
    a, b, c, d, e, f, g, h = states.T
    for t in range(64):
        one = h + (_turn(e, 6) ^ _turn(e, 11) ^ _turn(e, 25)) + ((e & f) ^ (~e & g)) + ROUND_KEYS[t] + w[t]
        two = (_turn(a, 2) ^ _turn(a, 13) ^ _turn(a, 22)) + ((a & b) ^ (a & c) ^ (b & c))
        a, b, c, d, e, f, g, h = one + two, a, b, c, d + one, e, f, g
    return states + np.stack([a, b, c, d, e, f, g, h], 1)


def _last_blocks() -> np.ndarray:
    """For 0 to 16 children, the block that ends a message of as many digests."""
    ends = np.zeros((CHILDREN + 1, 16), np.uint32)
    ends[:, 0], ends[:, 15] = 1 << 31, np.arange(CHILDREN + 1) * 512
    return ends


ENDS = _last_blocks()


def _as_text(states: np.ndarray) -> np.ndarray:
    """Finished states as blocks of their hexadecimal digits, what a parent hashes."""
    raw = states.astype(">u4").view(np.uint8)
    digits = np.frombuffer(b"0123456789abcdef", np.uint8)
    text = np.stack([digits[raw >> 4], digits[raw & 15]], 2).reshape(len(states), 64)
    return np.ascontiguousarray(text).view(">u4").astype(np.uint32)


def _blocks(digests: pa.Array) -> np.ndarray:
    """Hexadecimal digests as blocks, one row each."""
    text = b"".join(digests.cast(pa.binary()).to_pylist())
    return np.frombuffer(text, ">u4").reshape(-1, 16).astype(np.uint32)


def _texts(blocks: np.ndarray) -> list[str]:
    text = blocks.astype(">u4").tobytes().decode("ascii")
    return [text[i:i + 64] for i in range(0, len(text), 64)]


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest and kept states of every run of children; a node alone in its tree is its own digest."""
    for batch in batches:
        children = batch["children"]
        first = np.asarray(children.offsets)
        sizes, blocks = np.diff(first), _blocks(children.flatten())
        first = first[:-1] - first[0]
        state, kept = np.repeat(START[None], len(sizes), 0), np.zeros((len(sizes), CHILDREN, 8), np.uint32)
        for slot in range(CHILDREN):
            on = np.flatnonzero(sizes > slot)
            kept[on, slot] = state[on]
            state[on] = absorb(state[on], blocks[first[on] + slot])
        digests = _as_text(absorb(state, ENDS[sizes]))
        lone = np.asarray(batch["n"]) == 1
        digests[lone] = blocks[first[lone]]
        states = [None if alone else k[:m].astype(">u4").tobytes() for alone, k, m in zip(lone, kept, sizes)]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_texts(digests)), pa.array(states, pa.binary())],
                                         [*batch.schema.names, "digest", "states"])


def fold(values: np.ndarray, slots: np.ndarray, sizes: np.ndarray, states: np.ndarray,
         blocks: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Digests of parents in which one child each is replaced by ``values``.

    ``states`` are the parents' states before that child, ``slots`` its place
    among their ``sizes`` children, which lie in ``blocks`` from ``first`` on.
    """
    state = absorb(states, values)
    for slot in range(1, CHILDREN):
        on = np.flatnonzero((slots < slot) & (slot < sizes))
        if len(on):
            state[on] = absorb(state[on], blocks[first[on] + slot])
    return _as_text(absorb(state, ENDS[sizes]))


def _fold_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every leaf of each run of leaves, the root with the leaf replaced, and a hash of its siblings."""
    for whole in batches:
        for start in range(0, len(whole), 2048):
            batch = whole.slice(start, 2048)
            rows, steps = batch["rows"], batch["steps"].to_pylist()
            sizes = np.diff(np.asarray(rows.offsets))
            run = np.repeat(np.arange(len(sizes)), sizes)
            slot = np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            leaves = rows.flatten()
            value = _blocks(leaves.field("replaced"))
            texts = leaves.field("leaf").to_pylist()
            own = [{"slot": None, "states": s, "children": None} for s in batch["states"].to_pylist()]
            at = np.cumsum(sizes) - sizes
            for step, first, size in zip(own, at, sizes):
                step["children"] = texts[first:first + size]
            paths = [[o, *s] for o, s in zip(own, steps)]
            for level in range(max(map(len, paths), default=0)):
                # A tree's only node has no states and goes up as it is.
                on = np.array([len(p) > level and p[level]["states"] is not None for p in paths], bool)
                docs = np.flatnonzero(on[run])
                if not len(docs):
                    continue
                here = [p[level] if use else None for p, use in zip(paths, on)]
                count = np.array([len(h["children"]) if h else 0 for h in here])
                first = np.cumsum(count) - count
                blocks = np.frombuffer("".join("".join(h["children"]) for h in here if h).encode(), ">u4")
                kept = np.frombuffer(b"".join(h["states"] for h in here if h), ">u4").reshape(-1, 8)
                place = slot if level == 0 else np.array([h["slot"] if h else 0 for h in here])[run]
                r = run[docs]
                value[docs] = fold(value[docs], place[docs], count[r], kept[first[r] + place[docs]].astype(np.uint32),
                                   blocks.reshape(-1, 16).astype(np.uint32), first[r])
            above = ["".join(c for s in p[1:] for i, c in enumerate(s["children"]) if i != s["slot"]).encode()
                     for p in paths]
            runs = ["".join(o["children"]).encode() for o in own]
            proofs = [hashlib.sha256(runs[r][:64 * s] + runs[r][64 * s + 64:] + above[r]).hexdigest()
                      for r, s in zip(run.tolist(), slot.tolist())]
            row = pa.array(run)
            yield pa.RecordBatch.from_arrays(
                [leaves.field("key"), leaves.field("leaf"), batch["subroot"].take(row), batch["root"].take(row),
                 pa.array(proofs, pa.string()), pa.array(_texts(value), pa.string())],
                ["key", "leaf", "subroot", "root", "proof_sha256", "folded_root"])


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """``nodes`` with their ``position`` (from 0) and number ``n`` in their ``tree``, by ``order``.

    Ranges of the order are sorted each on its own and written down; counts of
    a tree's rows in earlier ranges give where each range begins.
    """
    dealt = stored(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("line")),
                   "manifest-order")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("tree", "part").agg(F.min("line").alias("first"), F.count("*").alias("rows"))
              .select(F.col("tree").alias("t"), F.col("part").alias("p"), F.sum("rows").over(tree).alias("n"),
                      (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift")))
    return (dealt.join(bounded_broadcast(starts), F.col("tree").eqNullSafe(F.col("t")) & (F.col("part") == F.col("p")))
            .select(*nodes.columns, (F.col("line") + F.col("shift")).alias("position"), "n"))


def _grown(nodes: DataFrame, rows: Column | None = None) -> list[DataFrame]:
    """The levels over numbered ``nodes`` (``tree, position, n, digest``), each a table of runs of children.

    ``rows``, if given, is gathered with the children of the lowest level.
    """
    levels, most = [], None
    while most is None or most > 1:
        extra = [rows.alias("row")] if rows is not None and not levels else []
        run = F.floor(F.col("position") / CHILDREN).alias("run")
        runs = (nodes.groupBy("tree", "n", run)
                .agg(F.array_sort(F.collect_list(F.struct("position", "digest", *extra))).alias("c"))
                .select("tree", F.col("run").alias("position"), "n", F.col("c.digest").alias("children"),
                        *[F.col("c.row").alias("rows") for _ in extra]))
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in runs.schema)
        levels.append(stored(runs.mapInArrow(_hash_runs, f"{schema}, digest string, states binary"), "manifest-level"))
        nodes = levels[-1].select("tree", "position", F.ceil(F.col("n") / CHILDREN).alias("n"), "digest")
        most = nodes.agg(F.max("n")).first()[0] or 0
    return levels


def _paths_down(levels: list[DataFrame], top: DataFrame) -> DataFrame:
    """The lowest level's runs with all ``steps`` from them up to the root.

    ``top`` has ``tree, steps, subroot, root`` for each tree's last run.
    """
    runs = (levels[-1].join(top.withColumnRenamed("tree", "t"), F.col("tree").eqNullSafe(F.col("t"))).drop("t"))
    for lower in reversed(levels[:-1]):
        above = runs.select(F.col("tree").alias("t"), F.col("position").alias("p"), "subroot", "root",
                            F.col("steps").alias("up"), F.struct("states", "children").alias("own"))
        slot = (F.col("position") % CHILDREN).cast("int")
        runs = (lower.join(above, F.col("tree").eqNullSafe(F.col("t")) & (F.floor(F.col("position") / CHILDREN) == F.col("p")))
                .select(*lower.columns, "subroot", "root", _with_step(slot, "own", "up").alias("steps")))
    return runs


def _with_step(slot: Column, own: str, up: str) -> Column:
    step = F.struct(slot.alias("slot"), F.col(own)["states"].alias("states"), F.col(own)["children"].alias("children"))
    return F.concat(F.array(step), F.col(up))


def verified_manifest(rows: DataFrame) -> DataFrame:
    """Every row of a dataset with its place in the manifest and what its claimed content does to the root.

    ``rows`` has ``tree`` (the group, null allowed), ``key`` (the order within
    it), ``leaf`` (the digest recorded for the row) and ``replaced`` (that of
    the content now found). Returns ``key``, ``leaf``, ``subroot`` of the group,
    ``root``, ``proof_sha256`` (a hash of all digests that a proof for the row
    needs), ``folded_root`` (the root with ``replaced`` in place of ``leaf``)
    and ``verified``, whether both roots agree. Null groups and keys come first.
    Rows that repeat a key are ordered by leaf, so equal rows are
    interchangeable; each has its result. An empty table gives an empty result.
    """
    leaves = _numbered(rows.select("tree", "key", "leaf", "replaced"), ["key", "leaf", "replaced"])
    nodes = leaves.withColumn("digest", F.col("leaf"))
    groups = _grown(nodes, F.struct("key", "leaf", "replaced"))
    subroots = groups[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("group"), "digest")
    numbered = stored(_numbered(subroots, ["group"]), "manifest-subroots")
    upper = _grown(numbered, F.struct("group", F.col("digest").alias("subroot")))
    nothing = F.expr("cast(array() as array<struct<slot:int,states:binary,children:array<string>>>)")
    top = upper[-1].select("tree", nothing.alias("steps"), F.lit(None).cast("string").alias("subroot"),
                           F.col("digest").alias("root"))
    runs = _paths_down(upper, top)
    trees = (runs.select("root", "steps", F.struct("states", "children").alias("own"), F.posexplode("rows").alias("slot", "r"))
             .select(F.col("r.group").alias("tree"), _with_step(F.col("slot"), "own", "steps").alias("steps"),
                     F.col("r.subroot").alias("subroot"), "root"))
    paths = _paths_down(groups, trees).select("rows", "states", "steps", "subroot", "root")
    key = rows.schema["key"].dataType.simpleString()
    return (paths.mapInArrow(_fold_paths, f"key {key}, leaf string, subroot string, root string, "
                                          "proof_sha256 string, folded_root string")
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes before it, so none runs into the next; null is ``-``."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
    return F.sha2(F.concat(*map(framed, columns)), 256)


CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """The manifest of all documents by source, tested against copies of which a fifth lost their capitals."""
    docs = read_corpus(spark, base)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", CAPITALS, CAPITALS.lower())
    tampered = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    leaf = row_digest(*fields, F.col("text"))
    rows = docs.select(F.col("source").alias("tree"), F.col("doc_id").alias("key"), leaf.alias("leaf"),
                       F.when(tampered, row_digest(*fields, lowered)).otherwise(leaf).alias("replaced"))
    return verified_manifest(rows).withColumnRenamed("key", "doc_id")
