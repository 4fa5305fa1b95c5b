"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drawmart.llm.corpus import stored


def _to_least(edges: DataFrame, keep: F.Column) -> DataFrame:
    """Hang the neighbours ``b`` of every node ``a`` that ``keep`` admits on the least of them and ``a``.

    Only the minimum of a neighbourhood is gathered, so a node with very many
    neighbours is a large join key, which Spark splits, and never a large row.
    """
    least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    low = F.least("low", "a")
    return edges.join(least, F.col("a") == F.col("node")).where(keep).select(F.col("b").alias("x"), low.alias("y"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` of every node in ``edges`` (columns ``a``, ``b``); component is its least node.

    Alternates between hanging larger neighbours and hanging smaller ones on
    the least neighbour until all edges point at the component's least node;
    the number of steps grows with the logarithm of the size of a component.
    Each step is written to the shared folder. Loops and repeated edges do no
    harm; an empty table gives an empty result.
    """
    def one_way(df: DataFrame) -> DataFrame:
        return (df.where("x != y").select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b"))
                .distinct())

    links = stored(one_way(edges.select(F.col("a").alias("x"), F.col("b").alias("y"))), "links")
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(links.select("b", "b").distinct()))
        state = now
        both = links.union(links.select("b", "a"))
        larger = one_way(_to_least(both, F.col("b") > F.col("a")))
        least = larger.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        smaller = (larger.join(least, F.col("a") == F.col("node"))
                   .select(F.explode(F.array(F.struct(F.col("b").alias("x"), F.col("low").alias("y")),
                                             F.struct(F.col("a").alias("x"), F.col("low").alias("y")))).alias("e"))
                   .select("e.x", "e.y"))
        links = stored(one_way(smaller), "links")
