"""Columns that only travel through an operator."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def set_aside(df: DataFrame, used: list[str], made: list[str]) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """Rename all columns but ``used``, so that none can clash with those of an operator.

    The second value is a function for the operator's result: it gives the
    columns their names back, in the old order, and puts ``made`` behind them.
    A column of ``df`` that has the name of a made one is replaced by it;
    ``used`` columns that the result lacks are left out.
    """
    replaced = {c.lower() for c in made}
    hidden = {c: c if c in used else f"_aside_{i}" for i, c in enumerate(df.columns)}
    kept = {c: h for c, h in hidden.items() if c.lower() not in replaced}
    renamed = df.select(*(F.col(f"`{c}`").alias(h) for c, h in hidden.items() if c in used or c in kept))

    def restore(result: DataFrame) -> DataFrame:
        own = [F.col(h).alias(c) for c, h in kept.items() if h in result.columns]
        return result.select(*own, *made)

    return renamed, restore
