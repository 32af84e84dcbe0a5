"""The clean daily record of every station location, and what is free of its gaps.

A location's days are compared only with its own days of the same calendar
month.  Such a group holds one row per day at most, however many readings or
stations the location has, so windows over it are bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.parse import MISSING_TEMPERATURE_MARKER, calendar_date, parse_decimal, to_celsius
from isotherm.operators.readings import deduplicate_readings
from isotherm.operators.stations import clean_stations

# Differences up to this many degrees beyond the limit are rounding.
ROUNDING = 0.001


def daily_temperatures(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Mean temp_c and number of readings per date and location, each key's latest delivery counting once.

    Impossible dates, text that is no number and the missing-value marker are
    left out; repeated rows, of stations too, change nothing.
    """
    temp_f = parse_decimal("temp")
    days = (
        deduplicate_readings(readings)
        .select("stn", "wban", calendar_date("year", "month", "day").alias("date"), temp_f.alias("temp_f"))
        .where(F.col("date").isNotNull() & (F.col("temp_f") != MISSING_TEMPERATURE_MARKER))
    )
    joined = days.join(clean_stations(stations).distinct(), ["stn", "wban"])
    return joined.groupBy("date", "lat", "lon").agg(F.avg(to_celsius("temp_f")).alias("temp_c"), F.count("*").alias("readings"))


def with_suspects(days: DataFrame, spreads: float) -> DataFrame:
    """``days`` with suspect: farther than ``spreads`` median deviations from the median of its calendar month."""
    month = Window.partitionBy("lat", "lon", F.month("date"))
    off = days.withColumn("off", F.abs(F.col("temp_c") - F.median("temp_c").over(month)))
    limit = F.lit(float(spreads)) * F.median("off").over(month)
    return off.withColumn("suspect", F.col("off") - limit > ROUNDING).drop("off")


def location_anomalies(days: DataFrame, first: int, last: int) -> DataFrame:
    """How much each location's year differs from its own normal months: year, lat, lon, value.

    A month's normal is the mean of that month over the years first..last
    that have it; months without one are left out.
    """
    months = days.groupBy("lat", "lon", F.year("date").alias("year"), F.month("date").alias("month")).agg(F.avg("temp_c").alias("t"))
    normal = F.avg(F.when(F.col("year").between(first, last), F.col("t"))).over(Window.partitionBy("lat", "lon", "month"))
    return months.withColumn("off", F.col("t") - normal).where("off is not null").groupBy("year", "lat", "lon").agg(F.avg("off").alias("value"))
