"""Queries that measure distances and interpolate yearly means at sites.

Sites are points where users want values.  Samples are the yearly location
means.  Each query takes a session and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.color import TEMPERATURE_SCALE, ramp
from isotherm.functions.geo import great_circle as great_circle_col
from isotherm.operators import interpolate as ip
from isotherm.operators.observations import samples as make_samples
from isotherm.operators.stations import located_stations, station_location_counts
from isotherm.plans.sql import LOCATED_STATIONS_CTE, SAMPLES_CTE, distance_sql, idw_sql
from isotherm.sources.tables import read_readings, read_stations, read_table

# The fixed point distances are measured to when the caller names none.
DEFAULT_POINT = (0.0, 0.0)


def read_sites(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sites")


def located_sites(spark: SparkSession, root: str) -> DataFrame:
    """Sites with both coordinates."""
    return read_sites(spark, root).where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select("site_id", "lat", "lon")


def yearly_samples(spark: SparkSession, root: str) -> DataFrame:
    return make_samples(read_readings(spark, root), read_stations(spark, root))


def great_circle(spark: SparkSession, root: str, lat0: float = DEFAULT_POINT[0], lon0: float = DEFAULT_POINT[1]) -> DataFrame:
    """Distance in meters from every site to (lat0, lon0); null when a coordinate is null."""
    sites = read_sites(spark, root)
    return sites.select("site_id", great_circle_col("lat", "lon", F.lit(float(lat0)), F.lit(float(lon0))).alias("meters"))


GREAT_CIRCLE_SQL = f"SELECT site_id, {distance_sql('lat', 'lon', '0e0', '0e0')} AS meters FROM sites"


def station_distances(spark: SparkSession, root: str) -> DataFrame:
    """Every located site paired with every distinct located station location."""
    return ip.distances_to_locations(
        located_sites(spark, root), located_stations(read_stations(spark, root)), ["site_id"]
    )


STATION_DISTANCES_SQL = f"""
WITH {LOCATED_STATIONS_CTE},
loc AS (SELECT DISTINCT lat, lon FROM located)
SELECT s.site_id, l.lat, l.lon, {distance_sql('s.lat', 's.lon', 'l.lat', 'l.lon')} AS meters
FROM sites s, loc l WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
"""


def nearest_station(spark: SparkSession, root: str) -> DataFrame:
    """Nearest located station location of each site, its distance and its station count."""
    stations = read_stations(spark, root)
    counts = station_location_counts(stations)
    nearest = ip.nearest_locations(located_sites(spark, root), counts.select("lat", "lon"), ["site_id"])
    return nearest.join(counts, ["lat", "lon"]).select("site_id", "lat", "lon", "meters", "stations")


NEAREST_STATION_SQL = f"""
WITH {LOCATED_STATIONS_CTE},
loc AS (SELECT lat, lon, count(DISTINCT (stn, wban)) AS stations FROM located GROUP BY lat, lon),
pairs AS (
  SELECT s.site_id, l.lat, l.lon, l.stations, {distance_sql('s.lat', 's.lon', 'l.lat', 'l.lon')} AS meters
  FROM sites s, loc l WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL
)
SELECT site_id, arg_min(lat, (meters, lat, lon)) AS lat, arg_min(lon, (meters, lat, lon)) AS lon,
       min(meters) AS meters, arg_min(stations, (meters, lat, lon)) AS stations
FROM pairs GROUP BY site_id
"""


def snap_to_station(spark: SparkSession, root: str) -> DataFrame:
    """For each site and year, the yearly mean closer than 1 km (least lat, lon), if any."""
    snapped = ip.snap_samples(located_sites(spark, root), yearly_samples(spark, root), ["site_id"])
    return snapped.select("year", "site_id", "lat", "lon", F.col("value").alias("temp_c"))


SNAP_TO_STATION_SQL = f"""
WITH {SAMPLES_CTE},
pairs AS (
  SELECT s.year, t.site_id, s.lat, s.lon, s.value, {distance_sql('t.lat', 't.lon', 's.lat', 's.lon')} AS d
  FROM sites t, samples s WHERE t.lat IS NOT NULL AND t.lon IS NOT NULL
)
SELECT year, site_id, arg_min(lat, (lat, lon)) AS lat, arg_min(lon, (lat, lon)) AS lon,
       arg_min(value, (lat, lon)) AS temp_c
FROM pairs WHERE d < 1000 GROUP BY year, site_id
"""


def idw_predict(spark: SparkSession, root: str, power: float = ip.DEFAULT_POWER) -> DataFrame:
    """IDW temperature at every located site for every year with samples."""
    values = ip.idw(located_sites(spark, root), yearly_samples(spark, root), ["site_id"], ["year"], power=power)
    return values.select("year", "site_id", F.col("value").alias("temp_c"))


IDW_PREDICT_SQL = f"""
WITH {SAMPLES_CTE},
targets AS (SELECT site_id, lat AS t_lat, lon AS t_lon FROM sites WHERE lat IS NOT NULL AND lon IS NOT NULL),
{idw_sql('targets', 't.site_id')}
SELECT year, site_id, value AS temp_c FROM idw
"""


def color_at_points(spark: SparkSession, root: str) -> DataFrame:
    """The temperature-scale color of the IDW value at each site and year."""
    values = idw_predict(spark, root)
    c = ramp(F.col("temp_c"), TEMPERATURE_SCALE)
    return values.select("year", "site_id", c["red"].alias("red"), c["green"].alias("green"), c["blue"].alias("blue"))


def idw_leave_one_out(spark: SparkSession, root: str, power: float = ip.DEFAULT_POWER) -> DataFrame:
    """Each sample predicted from the other samples of its year, with the error."""
    predicted = ip.leave_one_out(yearly_samples(spark, root), power)
    return predicted.select("year", "lat", "lon", F.col("value").alias("temp_c"), "predicted", (F.col("predicted") - F.col("value")).alias("error"))


IDW_LEAVE_ONE_OUT_SQL = f"""
WITH {SAMPLES_CTE},
targets AS (SELECT year AS t_year, lat AS t_lat, lon AS t_lon, value AS t_value FROM samples),
{idw_sql('targets', 't.t_year, t.t_lat, t.t_lon, t.t_value', 's.year = t.t_year AND NOT (s.lat = t.t_lat AND s.lon = t.t_lon)')}
SELECT year, t_lat AS lat, t_lon AS lon, t_value AS temp_c, value AS predicted, value - t_value AS error FROM idw
"""
