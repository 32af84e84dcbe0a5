"""Jobs over the clean daily record: the record itself, yearly anomalies and the choice of the distance power."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators import climate
from isotherm.operators import grids as grid_ops
from isotherm.operators.common import materialize
from isotherm.operators.interpolate import leave_one_out
from isotherm.plans.grid_queries import DEFAULT_BASELINE
from isotherm.plans.sql import GRID_NODES_CTE, LOCATED_STATIONS_CTE, date_sql, distance_sql, idw_sql, parse_decimal_sql
from isotherm.session import output_root
from isotherm.sources.sinks import replace_years
from isotherm.sources.tables import read_readings, read_stations

# How many median deviations from the month's median make a day suspect, unless the caller says otherwise.
DEFAULT_SPREADS = 6.0
# The distance powers that are compared when the caller names none.
DEFAULT_POWERS = (1.0, 2.0, 3.0, 4.0, 6.0)


def clean_days(spark: SparkSession, root: str, spreads: float = DEFAULT_SPREADS) -> DataFrame:
    """The clean daily record with its suspect days, not stored."""
    return climate.with_suspects(climate.daily_temperatures(read_readings(spark, root), read_stations(spark, root)), spreads)


def clean_daily_temperatures(spark: SparkSession, root: str, spreads: float = DEFAULT_SPREADS, output: str | None = None) -> DataFrame:
    """One temperature per date and location, unlikely ones marked; written by year, over that of an earlier run."""
    out = output or output_root(spark)
    days = materialize(clean_days(spark, root, spreads))
    replace_years(days.withColumn("year", F.year("date")), f"{out}/daily", read_readings(spark, root))
    return days.select("date", "lat", "lon", "temp_c", "readings", "suspect")


_CLEAN_DAYS_CTE = f"""{LOCATED_STATIONS_CTE},
latest AS (
  SELECT coalesce(stn, '-1') AS stn, coalesce(wban, '-1') AS wban, year, month, day, arg_max(temp, (loaded_at, temp)) AS temp
  FROM readings GROUP BY ALL
),
valid AS (SELECT stn, wban, {date_sql('year', 'month', 'day')} AS date, {parse_decimal_sql('temp')} AS f FROM latest),
days AS (
  SELECT date, lat, lon, avg((f - 32e0) * 5e0 / 9e0) AS temp_c, count(*) AS readings
  FROM valid JOIN (SELECT DISTINCT * FROM located) USING (stn, wban)
  WHERE date IS NOT NULL AND f <> 9999.9e0 GROUP BY ALL
),
apart AS (SELECT *, abs(temp_c - median(temp_c) OVER (PARTITION BY lat, lon, month(date))) AS away FROM days),
clean AS (
  SELECT date, lat, lon, temp_c, readings,
         away > {DEFAULT_SPREADS}e0 * median(away) OVER (PARTITION BY lat, lon, month(date)) + 0.001e0 AS suspect
  FROM apart
)"""

CLEAN_DAILY_TEMPERATURES_SQL = f"WITH {_CLEAN_DAYS_CTE} SELECT * FROM clean"


def temperature_anomaly_index(
    spark: SparkSession,
    root: str,
    spreads: float = DEFAULT_SPREADS,
    first: int = DEFAULT_BASELINE[0],
    last: int = DEFAULT_BASELINE[1],
    output: str | None = None,
) -> DataFrame:
    """How much warmer than normal the world was in each year, whichever stations reported.

    Every location is compared with its own normal months, so stations that
    come and go do not shift the mean.  The anomalies' grids are written by year.
    """
    out = output or output_root(spark)
    samples = materialize(climate.location_anomalies(clean_days(spark, root, spreads).where("not suspect"), first, last))
    grids = materialize(grid_ops.make_grids(samples).withColumnRenamed("temp_c", "anomaly"))
    replace_years(grids, f"{out}/anomalies", read_readings(spark, root))
    means = grid_ops.area_weighted_means(grids.withColumnRenamed("anomaly", "temp_c"))
    locations = samples.groupBy("year").agg(F.count("*").alias("locations"))
    return means.join(locations, "year").select("year", F.col("temp_c").alias("anomaly"), "locations")


TEMPERATURE_ANOMALY_INDEX_SQL = f"""
WITH {_CLEAN_DAYS_CTE},
months AS (SELECT lat, lon, year(date) AS year, month(date) AS month, avg(temp_c) AS t FROM clean WHERE NOT suspect GROUP BY ALL),
normals AS (
  SELECT lat, lon, month, avg(t) AS normal FROM months
  WHERE year BETWEEN {DEFAULT_BASELINE[0]} AND {DEFAULT_BASELINE[1]} GROUP BY ALL
),
samples AS (SELECT year, lat, lon, avg(t - normal) AS value FROM months JOIN normals USING (lat, lon, month) GROUP BY ALL),
{GRID_NODES_CTE},
{idw_sql('nodes', 't.grid_lat, t.grid_lon')},
means AS (SELECT year, sum(value * cos(radians(grid_lat))) / sum(cos(radians(grid_lat))) AS anomaly FROM idw GROUP BY year)
SELECT CAST(year AS INTEGER) AS year, anomaly, (SELECT count(*) FROM samples s WHERE s.year = m.year) AS locations FROM means m
"""


def idw_power_scores(spark: SparkSession, root: str, spreads: float = DEFAULT_SPREADS, powers: Sequence[float] = DEFAULT_POWERS) -> DataFrame:
    """How well each distance power predicts every location's year from the others, and which does best."""
    days = clean_days(spark, root, spreads).where("not suspect")
    samples = materialize(days.groupBy(F.year("date").alias("year"), "lat", "lon").agg(F.avg("temp_c").alias("value")))
    scores = [
        leave_one_out(samples, power)
        .groupBy(F.lit(float(power)).alias("power"))
        .agg(F.count("*").alias("samples"), F.avg(F.abs(F.col("predicted") - F.col("value"))).alias("mean_abs_error"))
        for power in sorted(set(powers))
    ]
    table = materialize(reduce(DataFrame.unionByName, scores))
    least = table.agg(F.min(F.struct("mean_abs_error", "power"))["power"]).first()[0]
    return table.withColumn("best", F.col("power") == F.lit(least))


IDW_POWER_SCORES_SQL = f"""
WITH {_CLEAN_DAYS_CTE},
samples AS (SELECT year(date) AS year, lat, lon, avg(temp_c) AS value FROM clean WHERE NOT suspect GROUP BY ALL),
pairs AS (
  SELECT t.year, t.lat, t.lon, t.value AS actual, s.lat AS s_lat, s.lon AS s_lon, s.value, {distance_sql('t.lat', 't.lon', 's.lat', 's.lon')} AS d
  FROM samples t JOIN samples s ON s.year = t.year AND NOT (s.lat = t.lat AND s.lon = t.lon)
),
predicted AS (
  SELECT power, year, lat, lon, actual,
         coalesce(arg_min(value, (s_lat, s_lon)) FILTER (WHERE d < 1000),
                  sum(value * pow(d, -power)) FILTER (WHERE d >= 1000) / sum(pow(d, -power)) FILTER (WHERE d >= 1000)) AS guess
  FROM pairs, (SELECT unnest({[*DEFAULT_POWERS]}::DOUBLE[]) AS power) GROUP BY ALL
),
scores AS (SELECT power, count(*) AS samples, avg(abs(guess - actual)) AS mean_abs_error FROM predicted GROUP BY power)
SELECT *, power = (SELECT arg_min(power, (mean_abs_error, power)) FROM scores) AS best FROM scores
"""
