"""Sums of doubles that come out the same in any order of rows.

Adding doubles rounds at every step, so the last digits depend on how rows are
dealt to tasks.  Here each value is split into three whole numbers, in units of
2**-10, 2**-40 and 2**-70, and those are added exactly.  Only the result is
rounded, so equal inputs give equal bits on any cluster.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PARTS = ("high", "middle", "low")
_FIRST, _NEXT = 2.0**10, 2.0**30
# Greater values, such as "1e300" in a delivery, would not fit a long; they are added as doubles.
_LARGEST = 2.0**30


def sum_parts(value: str | Column, name: str) -> list[Column]:
    """Aggregates of ``value`` that ``total`` turns into its sum."""
    v = F.col(value) if isinstance(value, str) else value
    fits = F.abs(v) < F.lit(_LARGEST)
    sums, left = [], v * F.lit(_FIRST)
    for part in _PARTS:
        sums.append(F.sum(F.when(fits, F.floor(left))).alias(f"{name}_{part}"))
        left = (left - F.floor(left)) * F.lit(_NEXT)
    return [*sums, F.sum(F.when(~fits, v)).alias(f"{name}_rest")]


def merged_parts(name: str) -> list[Column]:
    """Aggregates that add up the parts of several groups."""
    return [F.sum(f"{name}_{part}").alias(f"{name}_{part}") for part in (*_PARTS, "rest")]


def total(name: str) -> Column:
    """The sum, from its aggregated parts; null without any value."""
    high, middle, low, rest = (F.col(f"{name}_{part}") for part in (*_PARTS, "rest"))
    exact = high / F.lit(_FIRST) + (middle + low / F.lit(_NEXT)) / F.lit(_FIRST * _NEXT)
    return F.when(rest.isNull(), exact).otherwise(rest + F.coalesce(exact, F.lit(0.0)))
