"""Color scales held in a table (one row per stop) applied to values.

Each palette's stops are sorted by threshold; among equal thresholds the
lowest stop_no wins.  The stops become half-open intervals [t_i, t_i+1)
plus two open ends, so coloring a value is one range lookup: the interval
gives the low and the high stop at once.  Palettes are configuration (a few
dozen rows); their interval table is broadcast after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.operators.common import checked_small

# Stops a palette table may hold to be broadcast.
MAX_PALETTE_STOPS = 100_000


def effective_stops(palettes: DataFrame) -> DataFrame:
    """The stops that can win: the lowest stop_no of each (palette, threshold)."""
    first = F.min_by(F.struct("stop_no", "red", "green", "blue"), F.col("stop_no"))
    return (
        palettes.groupBy("palette", "threshold")
        .agg(first.alias("s"))
        .select("palette", "threshold", "s.stop_no", "s.red", "s.green", "s.blue")
    )


def palette_intervals(palettes: DataFrame) -> DataFrame:
    """Per palette, intervals [lo_t, hi_t) with the low and high stop of each.

    Below the first threshold only the high stop exists; at or above the last
    only the low stop.  Bounds are null for the open ends.
    """
    stops = effective_stops(palettes)
    w = Window.partitionBy("palette").orderBy("threshold")
    ordered = stops.select(
        "palette",
        F.col("threshold").alias("lo_t"),
        F.col("stop_no").alias("lo_stop"),
        F.col("red").alias("lo_red"),
        F.col("green").alias("lo_green"),
        F.col("blue").alias("lo_blue"),
        F.lead("threshold").over(w).alias("hi_t"),
        F.lead("stop_no").over(w).alias("hi_stop"),
        F.lead("red").over(w).alias("hi_red"),
        F.lead("green").over(w).alias("hi_green"),
        F.lead("blue").over(w).alias("hi_blue"),
        F.row_number().over(w).alias("pos"),
    )
    below = ordered.where(F.col("pos") == 1).select(
        "palette",
        F.lit(None).cast("double").alias("lo_t"),
        F.lit(None).cast("int").alias("lo_stop"),
        F.lit(None).cast("int").alias("lo_red"),
        F.lit(None).cast("int").alias("lo_green"),
        F.lit(None).cast("int").alias("lo_blue"),
        F.col("lo_t").alias("hi_t"),
        F.col("lo_stop").alias("hi_stop"),
        F.col("lo_red").alias("hi_red"),
        F.col("lo_green").alias("hi_green"),
        F.col("lo_blue").alias("hi_blue"),
    )
    return ordered.drop("pos").unionByName(below)


def _in_interval(value: str):
    v = F.col(value)
    lo_ok = F.col("lo_t").isNull() | (F.col("lo_t") <= v)
    hi_ok = F.col("hi_t").isNull() | (v < F.col("hi_t"))
    # NaN compares above every number, so it falls in the top open interval.
    return lo_ok & hi_ok


def bracket_values(values: DataFrame, palettes: DataFrame, value: str = "value") -> DataFrame:
    """Every value row paired with every palette, with its bracketing stops.

    Adds palette, lo_stop, hi_stop and the colors of both stops.  A palette
    without stops pairs with nothing.
    """
    intervals, small = checked_small(palette_intervals(palettes), MAX_PALETTE_STOPS)
    side = F.broadcast(intervals) if small else intervals
    return values.join(side, _in_interval(value), "inner")


def ramp_values(values: DataFrame, palettes: DataFrame, value: str = "value") -> DataFrame:
    """Every value row colored with every palette: adds palette, red, green, blue."""
    b = bracket_values(values, palettes, value)
    v = F.col(value)
    a = (v - F.col("lo_t")) / (F.col("hi_t") - F.col("lo_t"))

    def channel(name: str):
        lo, hi = F.col(f"lo_{name}"), F.col(f"hi_{name}")
        blended = F.floor(a * (hi - lo).cast("double") + lo + F.lit(0.5)).cast("int")
        return F.when(F.col("lo_stop").isNull(), hi).when(F.col("hi_stop").isNull(), lo).otherwise(blended)

    keep = [c for c in values.columns]
    return b.select(*keep, "palette", channel("red").alias("red"), channel("green").alias("green"), channel("blue").alias("blue"))


def palette_scales(palettes: DataFrame) -> DataFrame:
    """Each palette as one row: ``palette`` and ``scale``, its winning stops sorted by threshold."""
    stop = F.struct(F.col("threshold").cast("double").alias("threshold"), *(F.col(c).cast("int").alias(c) for c in ("red", "green", "blue")))
    return effective_stops(palettes).groupBy("palette").agg(F.array_sort(F.collect_list(stop)).alias("scale"))
