"""Join helpers for dimension and lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a dimension is shipped whole to every task.
DIMENSION_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DIMENSION_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows of the dimension. Beyond the
    bound the frame is returned unmarked and Spark plans a shuffle join, where
    adaptive execution still splits skewed keys.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
