"""Embedding tables: which rows take part, and their components as matrices in tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows of ``vectors`` whose ``vector`` can be compared.

    It must hold finite numbers only and as many as most vectors do (of equally
    common lengths the greatest).
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = vectors.where(F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
    length = whole.groupBy(F.size(vector).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return whole.where(F.size(vector) == (length.d if length else 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long lists of numbers as the rows of a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))
