"""Mix the sources of a corpus to target weights by systematic sampling.

Every source gets a target, a number of words the mix should take from it.
Within a source each document is expected ``target / source size`` times. The
documents are laid in a fixed order, their expected copies are summed up from
a start offset, and a document is taken once for each whole number its stretch
of that sum crosses. The order runs from short to long texts, so the taken
documents are spread evenly over all lengths and their words add up to nearly
the target.

The running sum never needs one task per source: documents are counted in
small blocks (source, length class, hash), the block counts are summed up, and
each block adds its own start to the positions within it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drawmart.llm.corpus import read_corpus, stored

WORD = r"[^\x20\x09-\x0D]+"
MAX_COPIES = 3
BLOCKS = 256

_ROW, _SIZE, _SOURCE = "_row", "_size", "_source"


def word_count(text) -> F.Column:
    """Words of a text, split at ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = (1, 2, 3),
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """``source, source_size, target`` from rows of ``source, size``.

    Sources in code-point order (null last) get the weights in turn and share
    the size of the whole corpus by them. No target exceeds ``max_copies``
    times its source; what a source cannot take is shared by the others.

    A source is full when an even share per weight would exceed what it can
    give per weight. Going through the sources from the least that each can
    give, the share of the rest only falls once one is not full, so one pass of
    running sums over the sources (one row each) settles all targets.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    per_source = (per_source
                  .withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                                                     (turn + 1).cast("int")))
                  .withColumn("most", F.col("source_size") * F.lit(float(max_copies))))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    return (per_source
            .withColumn("share", (F.sum("source_size").over(whole)
                                  - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                        / (F.sum("weight").over(whole)
                           - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
            .withColumn("full", F.col("most") <= F.col("share") * F.col("weight"))
            .withColumn("open_share", F.max(F.when(~F.col("full"), F.col("share"))).over(whole))
            .select("source", "source_size",
                    F.when(F.col("full"), F.col("most"))
                    .otherwise(F.least(F.col("most"), F.col("open_share") * F.col("weight")))
                    .alias("target")))


def mix_sources(docs: DataFrame, size: F.Column, *, key: str = "doc_id", source: str = "source",
                weights: Sequence[float] = (1, 2, 3), max_copies: int = MAX_COPIES,
                blocks: int = BLOCKS, seed: int = 7) -> DataFrame:
    """How often each row of ``docs`` enters the mix.

    Returns every input row as the struct ``row``, with ``size``,
    ``source_size``, ``target`` and ``copies`` (0 to ``max_copies``). Columns
    of the input may have any names. Repeated rows count as documents of their
    own; a null source is a source; a row of size 0 may be copied but adds no
    words; an empty table gives an empty result. Equal input and ``seed`` give
    equal copies.
    """
    sized = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"),
                        docs[source].alias("source"), size.alias("size"), docs[key].alias("key"))
    targets = source_targets(sized, weights, max_copies)
    # Classes of lengths within about 2 % of each other keep the number of blocks small.
    sized = sized.withColumns({
        "class": F.floor(F.log1p(F.col("size").cast("double")) * 50).cast("int"),
        "block": F.pmod(F.xxhash64("key", "size"), F.lit(blocks)).cast("int")})
    counts = sized.groupBy("source", "class", "block").agg(F.count("*").alias("n"))
    earlier = (Window.partitionBy("source").orderBy("class", "block")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = (counts.withColumn("start", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
              .join(targets, counts["source"].eqNullSafe(targets["source"]))
              .select(counts["source"].alias("s"), F.col("class").alias("c"), F.col("block").alias("b"),
                      "start", "source_size", "target"))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    # 16 bits of offset stay exact beside any position that a double holds.
    offset = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(65536)) + 0.5) / 65536
    within = Window.partitionBy("source", "class", "block").orderBy("size", "key")
    position = F.col("start") + F.row_number().over(within)
    return (sized
            .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("class") == F.col("c"))
                  & (F.col("block") == F.col("b")))
            .withColumns({"position": position, "expected": expected, "offset": offset})
            .select("row", "size", "source_size", "target",
                    F.least(F.floor(F.col("offset") + F.col("position") * F.col("expected"))
                            - F.floor(F.col("offset") + (F.col("position") - 1) * F.col("expected")),
                            F.ceil("expected")).alias("copies")))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: every row of ``docs`` as often as it is taken, with its number in ``copy``.

    A column of ``docs`` named ``copy`` is replaced.
    """
    mix = mix_sources(docs, word_count(docs["text"]), **options)
    return (mix.where("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("n"))
            .select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "copy"], F.col("n").alias("copy")))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per document, the words that a mix of all sources by weights 1, 2, 3 takes from it."""
    docs = read_corpus(spark, base)
    sizes = stored(docs.select("doc_id", "source", word_count("text").alias("size")), "document-sizes")
    mix = mix_sources(sizes, F.col("size"))
    return mix.select("row.doc_id", "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"))
