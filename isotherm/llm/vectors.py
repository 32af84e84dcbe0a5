"""Columns of number lists as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usual_length(df: DataFrame, column: str) -> int:
    """The length that most lists of ``column`` have, the greatest of several; 0 without any."""
    size = F.size(column).alias("size")
    counts = df.where(F.col(column).isNotNull()).groupBy(size).agg(F.count("*").alias("times"))
    row = counts.orderBy(F.desc("times"), F.desc("size")).first()
    return row["size"] if row else 0


def matrix(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of usable lists, and their numbers as doubles, a row each.

    A list is usable when it has ``length`` entries, all of them finite numbers.
    """
    sizes = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    fits = np.flatnonzero(sizes == length) if length else np.empty(0, np.int64)
    values = column.take(pa.array(fits)).flatten().cast(pa.float64())
    values = pc.fill_null(values, np.nan).to_numpy(zero_copy_only=False).reshape(len(fits), length)
    good = np.isfinite(values).all(axis=1)
    return fits[good], values[good]
