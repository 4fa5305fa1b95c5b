"""Tables whose files are ordered by several columns at once.

Rows lie along a Z-order curve: the bits of each column's place in its own order
are interleaved, so that a file holds a narrow range of every column. Parquet
keeps the least and greatest value of each; a filter on any one of the columns
then skips most of the table, which sorting by one column gives for that only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from drawmart.operators.joins import bounded_broadcast

# Each column's order is cut into 2**8 stretches with about as many rows.
BITS = 8


def _stretches(df: DataFrame, column: str) -> DataFrame:
    """For each value of ``column`` the stretch of its order that it lies in, by number of rows."""
    counts = df.groupBy(F.col(column).alias(f"_{column}")).agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.orderBy(f"_{column}").rowsBetween(Window.unboundedPreceding, -1)  # one row for each value
    everything = Window.partitionBy()
    at = F.coalesce(F.sum("n").over(earlier), F.lit(0)) / F.sum("n").over(everything)
    return counts.select(f"_{column}", F.floor(at * (1 << BITS)).cast("int").alias(f"_at_{column}"))


def _interleaved(places: list[Column]) -> Column:
    bits = [F.shiftleft(F.shiftright(p, b).bitwiseAND(F.lit(1)).cast("long"), b * len(places) + i)
            for b in range(BITS) for i, p in enumerate(places)]
    return reduce(Column.bitwiseOR, bits)


def write_clustered(df: DataFrame, target: str, by: list[str], files: int) -> None:
    """Overwrite ``target`` with about ``files`` files ordered along a curve over the columns ``by``.

    A filter on one of two columns reads about 2 / sqrt(files) of the table.
    The columns should have far fewer values than the table has rows. Rows that
    share all of them may still be split over files, so a busy value is no hot task.
    """
    placed = df
    for column in by:
        placed = placed.join(bounded_broadcast(_stretches(df, column)), F.col(column).eqNullSafe(F.col(f"_{column}")))
    curve = _interleaved([F.col(f"_at_{column}") for column in by])
    order = [F.col("_curve"), *[F.col(c) for c in by], F.col("_tie")]
    (placed.select(*df.columns, curve.alias("_curve"), F.xxhash64(*df.columns).alias("_tie"))
     .repartitionByRange(files, *order).sortWithinPartitions(*order).drop("_curve", "_tie")
     .write.mode("overwrite").parquet(target))
