"""Approximate aggregates: distinct counts, quantiles and heavy hitters.

All are single-pass hash aggregates whose partial states (HyperLogLog++
registers, quantile summaries, counters) are merged after the shuffle, so a
hot key adds to one partial state per task and never to one big group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.parse import fill_id, utc_date
from isotherm.operators.layers import distinct_requests, layer_id
from isotherm.operators.observations import locate_temperatures

# Relative standard deviation of the distinct counters; 1 % keeps errors
# well inside 5 % while each counter stays a few kilobytes.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def reporting_stations(readings: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per year, an estimate of the distinct filled station keys among all its rows."""
    key = F.struct(fill_id("stn").alias("stn"), fill_id("wban").alias("wban"))
    return readings.groupBy("year").agg(F.approx_count_distinct(key, rsd).alias("stations"))


def temperature_quantiles(readings: DataFrame, stations: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per year, approximate 5th, 50th and 95th percentiles of joined daily temperatures."""
    joined = locate_temperatures(readings, stations)
    q = F.percentile_approx("temp_c", [0.05, 0.5, 0.95], accuracy)
    return joined.groupBy("year").agg(q.alias("q")).select(
        "year", F.col("q")[0].alias("q05"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q95")
    )


def unique_clients(requests: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per UTC day and layer id, an estimate of the distinct clients."""
    return (
        requests.select(
            utc_date(F.col("requested_at")).alias("day"), layer_id(F.col("layer")).alias("layer_id"), "client"
        )
        .groupBy("day", "layer_id")
        .agg(F.approx_count_distinct("client", rsd).alias("clients"))
    )


def popular_tiles(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Tiles taking at least ``share`` of their layer's distinct requests.

    Retries are removed by request id, then counts per (layer, tile) are a
    partial-aggregated hash count: the tile domain per layer is small, so
    the counts are exact, which is within any approximation bound, and the
    requests are read once.
    """
    req = distinct_requests(requests).select(layer_id(F.col("layer")).alias("layer_id"), "zoom", "x", "y")
    req = req.where(F.col("layer_id").isNotNull())
    per_tile = req.groupBy("layer_id", "zoom", "x", "y").agg(F.count(F.lit(1)).alias("requests"))
    per_layer = per_tile.groupBy("layer_id").agg(F.sum("requests").alias("total"))
    return (
        per_tile.join(per_layer, "layer_id")
        .where(F.col("requests") >= F.lit(share) * F.col("total"))
        .select("layer_id", "zoom", "x", "y", "requests")
    )


__all__ = ["popular_tiles", "reporting_stations", "temperature_quantiles", "unique_clients"]
