"""Queries over readings: scans, typing, validation, quality reports and means.

Each query takes a session and the folder holding the tables and returns a
DataFrame; the ``*_SQL`` constants are reference SQL (DuckDB) for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import observations as obs
from isotherm.operators import readings as ops
from isotherm.plans.sql import (
    JOINED_READINGS_CTE,
    LOCATED_STATIONS_CTE,
    date_sql,
    parse_decimal_sql,
    parse_int_sql,
)
from isotherm.sources.tables import FIRST_YEAR, LAST_YEAR, read_readings, read_stations, read_year, read_years

# The year used by single-year queries when the caller names none.
DEFAULT_YEAR = 2000


def scan_readings(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One year's readings as delivered, tagged with that year."""
    return read_year(spark, root, year)


SCAN_READINGS_SQL = f"SELECT stn, wban, year, month, day, temp FROM readings WHERE year = {DEFAULT_YEAR}"


def scan_years(spark: SparkSession, root: str) -> DataFrame:
    """All readings of 1975..2015 in one scan."""
    return read_years(spark, root, FIRST_YEAR, LAST_YEAR)


SCAN_YEARS_SQL = f"SELECT stn, wban, year, month, day, temp FROM readings WHERE year BETWEEN {FIRST_YEAR} AND {LAST_YEAR}"


def fill_station_keys(spark: SparkSession, root: str) -> DataFrame:
    return ops.fill_station_keys(read_readings(spark, root))


FILL_STATION_KEYS_SQL = (
    "SELECT coalesce(stn, '-1') AS stn, coalesce(wban, '-1') AS wban, year, month, day, temp, loaded_at FROM readings"
)


def cast_fields(spark: SparkSession, root: str) -> DataFrame:
    return ops.cast_fields(read_readings(spark, root))


CAST_FIELDS_SQL = f"""
SELECT stn, wban, year, {parse_int_sql('month')} AS month, {parse_int_sql('day')} AS day,
       {parse_decimal_sql('temp')} AS temp_f,
       ({parse_int_sql('month')} IS NOT NULL AND {parse_int_sql('day')} IS NOT NULL
        AND {parse_decimal_sql('temp')} IS NOT NULL) AS ok
FROM readings
"""


def reading_dates(spark: SparkSession, root: str) -> DataFrame:
    return ops.reading_dates(read_readings(spark, root))


READING_DATES_SQL = f"SELECT stn, wban, year, month, day, {date_sql('year', 'month', 'day')} AS date FROM readings"


def to_celsius(spark: SparkSession, root: str) -> DataFrame:
    return ops.with_celsius(read_readings(spark, root))


TO_CELSIUS_SQL = f"""
SELECT stn, wban, year, month, day, temp, ({parse_decimal_sql('temp')} - 32e0) * 5e0 / 9e0 AS temp_c FROM readings
"""


def deduplicate_readings(spark: SparkSession, root: str) -> DataFrame:
    return ops.deduplicate_readings(read_readings(spark, root))


DEDUPLICATE_READINGS_SQL = """
SELECT coalesce(stn, '-1') AS stn, coalesce(wban, '-1') AS wban, year, month, day,
       arg_max(temp, (loaded_at, temp)) AS temp, max(loaded_at) AS loaded_at, count(*) AS copies
FROM readings GROUP BY 1, 2, 3, 4, 5
"""


def station_day_counts(spark: SparkSession, root: str) -> DataFrame:
    return ops.station_day_counts(read_readings(spark, root))


STATION_DAY_COUNTS_SQL = f"""
SELECT coalesce(stn, '-1') AS stn, coalesce(wban, '-1') AS wban, year, count(*) AS rows,
       count(DISTINCT {date_sql('year', 'month', 'day')}) AS days,
       (CASE WHEN (year % 4 = 0 AND year % 100 <> 0) OR year % 400 = 0 THEN 366 ELSE 365 END)
         - count(DISTINCT {date_sql('year', 'month', 'day')}) AS missing_days
FROM readings GROUP BY 1, 2, 3
"""


def unmatched_readings(spark: SparkSession, root: str) -> DataFrame:
    return ops.unmatched_readings(read_readings(spark, root), read_stations(spark, root))


UNMATCHED_READINGS_SQL = f"""
WITH {LOCATED_STATIONS_CTE},
known AS (SELECT DISTINCT coalesce(stn, '-1') AS stn, coalesce(wban, '-1') AS wban FROM stations),
r AS (SELECT coalesce(stn, '-1') AS stn, coalesce(wban, '-1') AS wban, year FROM readings)
SELECT r.stn, r.wban, r.year, count(*) AS rows,
       CASE WHEN max(k.stn) IS NULL THEN 'unknown' ELSE 'unlocated' END AS reason
FROM r LEFT JOIN known k ON r.stn = k.stn AND r.wban = k.wban
WHERE NOT EXISTS (SELECT 1 FROM located l WHERE l.stn = r.stn AND l.wban = r.wban)
GROUP BY r.stn, r.wban, r.year
"""


def reading_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return ops.reading_quality_report(read_readings(spark, root), read_stations(spark, root))


READING_QUALITY_REPORT_SQL = f"""
WITH {LOCATED_STATIONS_CTE},
keys AS (SELECT DISTINCT stn, wban FROM located),
r AS (
  SELECT *, {date_sql('year', 'month', 'day')} AS date, {parse_decimal_sql('temp')} AS temp_f,
         EXISTS (SELECT 1 FROM keys k WHERE k.stn = coalesce(readings.stn, '-1')
                 AND k.wban = coalesce(readings.wban, '-1')) AS matched
  FROM readings
),
d AS (SELECT year, count(*) AS distinct_rows FROM (SELECT DISTINCT stn, wban, year, month, day, temp, loaded_at FROM readings) GROUP BY year)
SELECT r.year, count(*) AS rows,
       count(*) FILTER (WHERE NOT matched) AS unmatched_rows,
       count(*) FILTER (WHERE date IS NULL) AS bad_date_rows,
       count(*) FILTER (WHERE temp_f IS NULL) AS bad_temp_rows,
       count(*) FILTER (WHERE temp_f = 9999.9e0) AS marker_rows,
       count(*) - any_value(d.distinct_rows) AS repeated_rows
FROM r JOIN d USING (year) GROUP BY r.year
"""


def locate_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Dated, located Celsius temperatures of every valid matched reading."""
    joined = obs.locate_temperatures(read_readings(spark, root), read_stations(spark, root))
    return joined.select("date", "lat", "lon", "temp_c")


LOCATE_TEMPERATURES_SQL = f"WITH {JOINED_READINGS_CTE} SELECT date, lat, lon, temp_c FROM joined"


def yearly_location_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean Celsius temperature at each station location in each year (the flagship query)."""
    return obs.yearly_location_means(read_readings(spark, root), read_stations(spark, root))


YEARLY_LOCATION_MEANS_SQL = f"""
WITH {JOINED_READINGS_CTE}
SELECT year, lat, lon, avg(temp_c) AS temp_c, count(*) AS readings FROM joined GROUP BY year, lat, lon
"""


def monthly_location_means(spark: SparkSession, root: str) -> DataFrame:
    return obs.monthly_location_means(read_readings(spark, root), read_stations(spark, root))


MONTHLY_LOCATION_MEANS_SQL = f"""
WITH {JOINED_READINGS_CTE}
SELECT year, CAST(month(date) AS INTEGER) AS month, lat, lon, avg(temp_c) AS temp_c, count(*) AS readings
FROM joined GROUP BY 1, 2, 3, 4
"""


def location_means_pooled(spark: SparkSession, root: str) -> DataFrame:
    return obs.pooled_location_means(read_readings(spark, root), read_stations(spark, root))


LOCATION_MEANS_POOLED_SQL = f"""
WITH {JOINED_READINGS_CTE}
SELECT lat, lon, avg(temp_c) AS temp_c, count(*) AS readings FROM joined GROUP BY lat, lon
"""


def station_coverage(spark: SparkSession, root: str) -> DataFrame:
    return obs.station_coverage(read_readings(spark, root), read_stations(spark, root))


STATION_COVERAGE_SQL = f"""
WITH {JOINED_READINGS_CTE}
SELECT year, count(DISTINCT (stn, wban)) AS stations, count(DISTINCT (lat, lon)) AS locations, count(*) AS readings
FROM joined GROUP BY year
"""


def hottest_readings(spark: SparkSession, root: str) -> DataFrame:
    return obs.hottest_readings(read_readings(spark, root), read_stations(spark, root))


HOTTEST_READINGS_SQL = f"""
WITH {JOINED_READINGS_CTE},
ranked AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY temp_c DESC) AS rn FROM joined),
thr AS (SELECT year, min(temp_c) AS t FROM ranked WHERE rn <= 10 GROUP BY year)
SELECT j.year, j.stn, j.wban, j.date, j.lat, j.lon, j.temp_c FROM joined j JOIN thr USING (year) WHERE j.temp_c >= thr.t
"""


def observations_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Valid readings as dated Celsius observations (the load job's output rows)."""
    return ops.valid_observations(read_readings(spark, root)).select(
        "stn", "wban", "year", "date", "temp_c", "loaded_at"
    )
