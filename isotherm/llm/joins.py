"""Joins on keys of which a few may hold many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is common when it has more than one in so many of all rows, so there are fewer common keys than this.
COMMON_SHARE = 1000


def join_counted(rows: DataFrame, keys: DataFrame, on: list[str], total: int) -> DataFrame:
    """Inner join of ``rows`` with ``keys``, which has each key once and in ``times`` its number of rows.

    ``total`` is the number of rows.  Common keys, fewer than COMMON_SHARE,
    are sent to all tasks, so that their rows stay where they are; the others
    are shuffled.  The result has no column ``times``.
    """
    often = F.col("times") * COMMON_SHARE > total
    common = F.broadcast(keys.where(often).drop("times"))
    rare = keys.where(~often).drop("times")
    return rows.join(common, on).unionByName(rows.join(common.select(*on), on, "left_anti").join(rare, on))
