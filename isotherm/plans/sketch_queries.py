"""Approximate per-year statistics of readings (distinct stations, quantiles)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import sketches
from isotherm.sources.tables import read_readings, read_stations


def approx_reporting_stations(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct station keys delivering readings in each year."""
    return sketches.reporting_stations(read_readings(spark, root))


def approx_temperature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of joined daily temperatures per year."""
    return sketches.temperature_quantiles(read_readings(spark, root), read_stations(spark, root))
