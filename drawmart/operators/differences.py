"""What differs between two versions of a table, found through a tree of row hashes.

The leaves of the tree are small parts of the table, each with a digest that
does not depend on the order of its rows; above them are whole partitions. Only
what has another digest in the other version is looked at again, so two versions
that agree but for a few partitions are compared row by row only there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTS = 256


def comparable(df: DataFrame) -> DataFrame:
    """``df`` with every map as its entries sorted by key, so equal rows can be grouped and hashed."""
    return df.select(*[F.array_sort(F.map_entries(f.name)).alias(f.name) if isinstance(f.dataType, T.MapType)
                       else F.col(f.name) for f in df.schema.fields])


def _part(df: DataFrame) -> Column:
    return F.pmod(F.xxhash64(*df.columns), F.lit(PARTS)).alias("_part")


def row_digests(df: DataFrame, by: str) -> DataFrame:
    """For each part of each ``by`` partition: its number of rows and two sums of row hashes.

    Sums, unlike exclusive or, tell one copy of a row from three. The result is
    small and can be stored with a version of the table, to be compared later.
    """
    rows = comparable(df)

    def total(seed: int) -> Column:
        return F.sum(F.xxhash64(F.lit(seed), *rows.columns).cast("decimal(38,0)"))

    return (rows.groupBy(F.col(by), _part(rows))
            .agg(F.count(F.lit(1)).alias("_rows"), total(1).alias("_one"), total(2).alias("_two")))


def _unequal(a: DataFrame, b: DataFrame, keys: list[str]) -> DataFrame:
    """Keys whose digests differ or that only one side has."""
    sums = [F.sum(c).alias(c) for c in ("_rows", "_one", "_two")]
    a, b = (d.groupBy(*keys).agg(*sums) for d in (a, b))
    # NULL keys are keys; a row that only one side has is left over on its own.
    both = a.withColumn("_side", F.lit(1)).unionByName(b.withColumn("_side", F.lit(-1)))
    return (both.groupBy(*keys, "_rows", "_one", "_two").agg(F.sum("_side").alias("_left"))
            .where("_left != 0").select(*keys).distinct())


def changed_rows(before: DataFrame, after: DataFrame, by: str, digests=None) -> DataFrame:
    """Every distinct row whose number of copies differs, with ``copies_before`` and ``copies_after``.

    Both versions have the same columns and are partitioned by ``by``, a text. Two
    rows are equal if all columns are: NULL equals NULL, and maps with the same
    entries are equal. An altered row thus comes twice, with its old and its new
    content; maps come as sorted entries. Equality is that of two 64-bit hashes
    of the row. ``digests`` may hold the
    :func:`row_digests` of both versions if they were stored before.
    """
    spark = before.sparkSession
    old, new = digests or (row_digests(before, by), row_digests(after, by))
    names = [r[0] for r in _unequal(old, new, [by]).collect()]  # partitions of the table
    here = F.col(by).isin(*[n for n in names if n is not None])
    here = here | F.col(by).isNull() if None in names else here
    parts = _unequal(old.where(here), new.where(here), [by, "_part"])
    # At most PARTS short rows for each partition of the table.
    parts = F.broadcast(parts.select(F.col(by).alias("_by"), F.col("_part").alias("_p")))
    keys = (by, "_one", "_two")

    def suspects(df: DataFrame, side: str) -> DataFrame:
        rows = comparable(df.where(here))
        hashes = [F.xxhash64(F.lit(seed), *rows.columns).alias(k) for seed, k in enumerate(keys[1:], 1)]
        counts = [F.lit(int(side == s)).alias(s) for s in ("copies_before", "copies_after")]
        return (rows.select("*", _part(rows), *hashes)
                .join(parts, F.col(by).eqNullSafe(F.col("_by")) & (F.col("_part") == F.col("_p")), "left_semi")
                .drop("_part").select("*", *counts))

    if not names:
        return suspects(spark.createDataFrame([], before.schema), "copies_before").limit(0).drop(*keys[1:])
    both = suspects(before, "copies_before").unionByName(suspects(after, "copies_after"))
    # Rows are matched by 128 bits of hash, so columns that the caller does not select are not shuffled.
    return (both.repartition(*keys).groupBy(*keys)
            .agg(*[F.first(c).alias(c) for c in before.columns if c != by],
                 *[F.sum(c).cast("long").alias(c) for c in ("copies_before", "copies_after")])
            .where("copies_before != copies_after").select(*before.columns, "copies_before", "copies_after"))
