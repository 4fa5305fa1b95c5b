"""Reading warehouse tables with their declared schemas.

A table is a Parquet file or folder ``<base>/<name>.parquet``; ``base`` is
always an argument. Reading with the declared schema skips inference and keeps
text ids such as ``01000`` intact.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drawmart.schemas import TABLES


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns=None) -> DataFrame:
    """One named table with its declared schema; ``columns`` prunes the scan."""
    df = spark.read.schema(TABLES[name]).parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet folder holds any data file yet."""
    try:
        return bool(spark.read.parquet(path).columns)
    except AnalysisException:
        return False


def scan_partition(spark: SparkSession, table: str, columns=None, **parts) -> DataFrame:
    """Read a catalog table, keeping one value per partition column.

    The catalog knows the columns' types, so a game ``01000`` stays text. Values
    are bound as column predicates, never spliced into SQL text, so Spark reads
    the matching partitions only.
    """
    df = spark.table(table)
    for k, v in parts.items():
        if v is not None:
            df = df.where(F.col(k) == F.lit(v))
    return df.select(*columns) if columns else df
