"""Queries over the station list: scanning, locating, duplicates, sharing and density.

Each query takes a session and the folder holding the tables and returns a
DataFrame; the constants beside them are reference SQL (DuckDB) used by the
tests to check the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import stations as ops
from isotherm.plans.sql import LOCATED_STATIONS_CTE, parse_decimal_sql
from isotherm.sources.tables import read_stations


def scan_stations(spark: SparkSession, root: str) -> DataFrame:
    """The station list as delivered: four text columns, nothing changed."""
    return read_stations(spark, root).select("stn", "wban", "lat", "lon")


SCAN_STATIONS_SQL = "SELECT stn, wban, lat, lon FROM stations"


def located_stations(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose coordinates both parse, with lat and lon as numbers."""
    return ops.located_stations(read_stations(spark, root))


LOCATED_STATIONS_SQL = f"""
SELECT stn, wban, {parse_decimal_sql('lat')} AS lat, {parse_decimal_sql('lon')} AS lon
FROM stations
WHERE {parse_decimal_sql('lat')} IS NOT NULL AND {parse_decimal_sql('lon')} IS NOT NULL
"""


def duplicate_station_keys(spark: SparkSession, root: str) -> DataFrame:
    """Station keys listed more than once, which multiply every matching reading."""
    return ops.duplicate_station_keys(read_stations(spark, root))


DUPLICATE_STATION_KEYS_SQL = f"""
WITH s AS (
  SELECT coalesce(stn, '-1') AS k_stn, coalesce(wban, '-1') AS k_wban, stn, wban, lat, lon,
         {parse_decimal_sql('lat')} AS plat, {parse_decimal_sql('lon')} AS plon
  FROM stations
),
g AS (
  SELECT k_stn, k_wban, count(*) AS rows,
         count(DISTINCT CASE WHEN plat IS NOT NULL AND plon IS NOT NULL THEN (plat, plon) END) AS locations
  FROM s GROUP BY k_stn, k_wban
),
d AS (
  SELECT k_stn, k_wban, count(*) AS distinct_rows
  FROM (SELECT DISTINCT k_stn, k_wban, stn, wban, lat, lon FROM s) GROUP BY k_stn, k_wban
)
SELECT g.k_stn AS stn, g.k_wban AS wban, g.rows, g.locations, g.rows - d.distinct_rows AS exact_copies
FROM g JOIN d USING (k_stn, k_wban) WHERE g.rows > 1
"""


def shared_locations(spark: SparkSession, root: str) -> DataFrame:
    """Locations held by two or more distinct station keys."""
    return ops.shared_locations(read_stations(spark, root))


SHARED_LOCATIONS_SQL = f"""
WITH {LOCATED_STATIONS_CTE}
SELECT lat, lon, count(DISTINCT (stn, wban)) AS stations
FROM located GROUP BY lat, lon HAVING count(DISTINCT (stn, wban)) >= 2
"""


def station_density(spark: SparkSession, root: str) -> DataFrame:
    """Distinct located station keys per one-degree cell."""
    return ops.station_density(read_stations(spark, root))


STATION_DENSITY_SQL = f"""
WITH {LOCATED_STATIONS_CTE}
SELECT CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon,
       count(DISTINCT (stn, wban)) AS stations
FROM located GROUP BY 1, 2
"""
