"""Queries over the yearly one-degree grids: making them and what derives from them.

Grids come from the yearly location means by IDW (power 6, 1 km snap) at all
64,800 nodes.  A query that reads a grid several times materializes it once
into the shared checkpoint folder first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators import grids as ops
from isotherm.operators.common import materialize
from isotherm.operators.tiles import corner_offsets
from isotherm.plans.interpolation_queries import located_sites, yearly_samples
from isotherm.plans.reading_queries import DEFAULT_YEAR
from isotherm.plans.sql import GRIDS_CTE

# The baseline period of normals when the caller names none.
DEFAULT_BASELINE = (1975, 1989)
# The rolling-normals window when the caller names none.
DEFAULT_WINDOW_YEARS = 10


def yearly_grid_table(spark: SparkSession, root: str, power: float = 6.0) -> DataFrame:
    """Every year's grid (year, grid_lat, grid_lon, temp_c), not yet materialized."""
    return ops.make_grids(yearly_samples(spark, root), power=power)


def stored_grids(spark: SparkSession, root: str) -> DataFrame:
    """Every year's grid, computed once and stored in the checkpoint folder."""
    return materialize(yearly_grid_table(spark, root))


def yearly_grids(spark: SparkSession, root: str) -> DataFrame:
    """Each year's temperature grid at all 64,800 nodes."""
    return yearly_grid_table(spark, root)


YEARLY_GRIDS_SQL = f"WITH {GRIDS_CTE} SELECT year, grid_lat, grid_lon, temp_c FROM grids"


def make_grid(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """One year's grid; no rows when the year has no samples."""
    samples = yearly_samples(spark, root).where(F.col("year") == year)
    return ops.make_grids(samples).select("grid_lat", "grid_lon", "temp_c")


MAKE_GRID_SQL = f"WITH {GRIDS_CTE} SELECT grid_lat, grid_lon, temp_c FROM grids WHERE year = {DEFAULT_YEAR}"


def grid_normals(spark: SparkSession, root: str, first: int = DEFAULT_BASELINE[0], last: int = DEFAULT_BASELINE[1]) -> DataFrame:
    """Per node, the mean of the yearly grids over the baseline years that have one."""
    samples = yearly_samples(spark, root).where(F.col("year").between(first, last))
    return ops.normals(ops.make_grids(samples), first, last)


GRID_NORMALS_SQL = f"""
WITH {GRIDS_CTE}
SELECT grid_lat, grid_lon, avg(temp_c) AS temp_c, CAST(count(*) AS INTEGER) AS years
FROM grids WHERE year BETWEEN {DEFAULT_BASELINE[0]} AND {DEFAULT_BASELINE[1]} GROUP BY 1, 2
"""


def deviation_grids(spark: SparkSession, root: str, first: int, last: int, grids: DataFrame | None = None) -> DataFrame:
    """Every year's grid minus the normals of first..last: year, grid_lat, grid_lon, deviation."""
    g = grids if grids is not None else stored_grids(spark, root)
    return ops.deviations(g, ops.normals(g, first, last))


def grid_deviation(
    spark: SparkSession,
    root: str,
    year: int = DEFAULT_YEAR,
    first: int = DEFAULT_BASELINE[0],
    last: int = DEFAULT_BASELINE[1],
) -> DataFrame:
    """Year Y's grid minus the baseline normals, node by node."""
    samples = yearly_samples(spark, root).where((F.col("year") == year) | F.col("year").between(first, last))
    g = materialize(ops.make_grids(samples))
    dev = ops.deviations(g.where(F.col("year") == year), ops.normals(g, first, last))
    return dev.select("grid_lat", "grid_lon", "deviation")


GRID_DEVIATION_SQL = f"""
WITH {GRIDS_CTE},
normals AS (SELECT grid_lat, grid_lon, avg(temp_c) AS n FROM grids WHERE year BETWEEN {DEFAULT_BASELINE[0]} AND {DEFAULT_BASELINE[1]} GROUP BY 1, 2)
SELECT g.grid_lat, g.grid_lon, g.temp_c - n.n AS deviation
FROM grids g JOIN normals n USING (grid_lat, grid_lon) WHERE g.year = {DEFAULT_YEAR}
"""


def grid_year_over_year(spark: SparkSession, root: str) -> DataFrame:
    return ops.year_over_year(stored_grids(spark, root))


GRID_YEAR_OVER_YEAR_SQL = f"""
WITH {GRIDS_CTE}
SELECT g.year, g.grid_lat, g.grid_lon, g.temp_c - p.temp_c AS change
FROM grids g JOIN grids p ON p.year = g.year - 1 AND p.grid_lat = g.grid_lat AND p.grid_lon = g.grid_lon
"""


def node_warming_trend(spark: SparkSession, root: str) -> DataFrame:
    return ops.warming_trend(yearly_grid_table(spark, root))


NODE_WARMING_TREND_SQL = f"""
WITH {GRIDS_CTE}
SELECT grid_lat, grid_lon, regr_slope(temp_c, year) AS slope, CAST(count(*) AS INTEGER) AS years
FROM grids GROUP BY 1, 2 HAVING count(*) >= 2
"""


def global_mean_by_year(spark: SparkSession, root: str) -> DataFrame:
    return ops.area_weighted_means(yearly_grid_table(spark, root))


GLOBAL_MEAN_BY_YEAR_SQL = f"""
WITH {GRIDS_CTE}
SELECT year, sum(temp_c * cos(radians(grid_lat))) / sum(cos(radians(grid_lat))) AS temp_c FROM grids GROUP BY year
"""


def latitude_band_means(spark: SparkSession, root: str) -> DataFrame:
    return ops.latitude_bands(yearly_grid_table(spark, root))


LATITUDE_BAND_MEANS_SQL = f"""
WITH {GRIDS_CTE}
SELECT year, CAST(10 * floor(grid_lat / 10) AS INTEGER) AS band, avg(temp_c) AS temp_c, count(*) AS nodes
FROM grids GROUP BY 1, 2
"""


def extreme_grid_nodes(spark: SparkSession, root: str) -> DataFrame:
    return ops.extreme_nodes(stored_grids(spark, root))


EXTREME_GRID_NODES_SQL = f"""
WITH {GRIDS_CTE},
r AS (
  SELECT *, rank() OVER (PARTITION BY year ORDER BY temp_c DESC) AS wr,
            rank() OVER (PARTITION BY year ORDER BY temp_c ASC) AS cr
  FROM grids
)
SELECT year, 'warmest' AS kind, grid_lat, grid_lon, temp_c, CAST(wr AS INTEGER) AS rank FROM r WHERE wr <= 10
UNION ALL
SELECT year, 'coldest' AS kind, grid_lat, grid_lon, temp_c, CAST(cr AS INTEGER) AS rank FROM r WHERE cr <= 10
"""


def rolling_normals(spark: SparkSession, root: str, window_years: int = DEFAULT_WINDOW_YEARS) -> DataFrame:
    return ops.rolling_normals(stored_grids(spark, root), window_years)


ROLLING_NORMALS_SQL = f"""
WITH {GRIDS_CTE},
past AS (
  SELECT g.year, g.grid_lat, g.grid_lon, avg(p.temp_c) AS normal, CAST(count(*) AS INTEGER) AS years
  FROM grids g JOIN grids p ON p.grid_lat = g.grid_lat AND p.grid_lon = g.grid_lon
   AND p.year BETWEEN g.year - {DEFAULT_WINDOW_YEARS} AND g.year - 1
  GROUP BY 1, 2, 3
)
SELECT g.year, g.grid_lat, g.grid_lon, p.normal, g.temp_c - p.normal AS deviation, p.years
FROM grids g JOIN past p USING (year, grid_lat, grid_lon)
"""


def grid_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each year's grid value at sites that sit on whole-degree nodes."""
    sites = located_sites(spark, root).where((F.col("lat") == F.floor("lat")) & (F.col("lon") == F.floor("lon")))
    return ops.grid_lookup(sites, stored_grids(spark, root), ["site_id"])


GRID_LOOKUP_SQL = f"""
WITH {GRIDS_CTE},
pts AS (
  SELECT site_id, CAST(lat AS INTEGER) AS grid_lat,
         CASE WHEN CAST(lon AS INTEGER) = 180 THEN -180 ELSE CAST(lon AS INTEGER) END AS grid_lon
  FROM sites WHERE lat IS NOT NULL AND lon IS NOT NULL AND lat = floor(lat) AND lon = floor(lon)
),
years AS (SELECT DISTINCT year FROM grids)
SELECT y.year, p.site_id, g.temp_c
FROM pts p CROSS JOIN years y
LEFT JOIN grids g ON g.year = y.year AND g.grid_lat = p.grid_lat AND g.grid_lon = p.grid_lon
"""


def cell_corners(spark: SparkSession, root: str) -> DataFrame:
    """The four nodes around each located site and its offsets in that cell."""
    return corner_offsets(located_sites(spark, root), ["site_id"])


CELL_CORNERS_SQL = """
SELECT site_id, CAST(floor(lat) AS INTEGER) AS lat0, CAST(ceil(lat) AS INTEGER) AS lat1,
       CAST(floor(lon) AS INTEGER) AS lon0,
       CASE WHEN CAST(ceil(lon) AS INTEGER) = 180 THEN -180 ELSE CAST(ceil(lon) AS INTEGER) END AS lon1,
       lon - floor(lon) AS fx, ceil(lat) - lat AS fy
FROM sites WHERE lat IS NOT NULL AND lon IS NOT NULL
"""


def bilinear(spark: SparkSession, root: str) -> DataFrame:
    """Each year's grid interpolated bilinearly at every located site."""
    return ops.bilinear_at_points(located_sites(spark, root), stored_grids(spark, root), ["site_id"])


def _bilinear_sql(grid_cte: str, value: str, out: str) -> str:
    return f"""
WITH {grid_cte},
c AS (
  SELECT site_id, lat, lon, CAST(floor(lat) AS INTEGER) AS lat0, CAST(ceil(lat) AS INTEGER) AS lat1,
         CASE WHEN CAST(floor(lon) AS INTEGER) = 180 THEN -180 ELSE CAST(floor(lon) AS INTEGER) END AS lon0,
         CASE WHEN CAST(ceil(lon) AS INTEGER) = 180 THEN -180 ELSE CAST(ceil(lon) AS INTEGER) END AS lon1,
         lon - floor(lon) AS fx, ceil(lat) - lat AS fy
  FROM sites WHERE lat IS NOT NULL AND lon IS NOT NULL
),
years AS (SELECT DISTINCT year FROM g),
v AS (
  SELECT y.year, c.site_id, c.fx, c.fy, a.{value} AS d00, b.{value} AS d01, e.{value} AS d10, f.{value} AS d11
  FROM c CROSS JOIN years y
  LEFT JOIN g a ON a.year = y.year AND a.grid_lat = c.lat1 AND a.grid_lon = c.lon0
  LEFT JOIN g b ON b.year = y.year AND b.grid_lat = c.lat0 AND b.grid_lon = c.lon0
  LEFT JOIN g e ON e.year = y.year AND e.grid_lat = c.lat1 AND e.grid_lon = c.lon1
  LEFT JOIN g f ON f.year = y.year AND f.grid_lat = c.lat0 AND f.grid_lon = c.lon1
)
SELECT year, site_id,
       (d00 + fx * (d10 - d00)) + fy * ((d01 + fx * (d11 - d01)) - (d00 + fx * (d10 - d00))) AS {out}
FROM v
"""


BILINEAR_SQL = _bilinear_sql(f"{GRIDS_CTE}, g AS (SELECT * FROM grids)", "temp_c", "temp_c")


def site_deviations(
    spark: SparkSession, root: str, first: int = DEFAULT_BASELINE[0], last: int = DEFAULT_BASELINE[1]
) -> DataFrame:
    """Each site's deviation from the baseline normals in each year, read bilinearly."""
    dev = materialize(deviation_grids(spark, root, first, last))
    return ops.bilinear_at_points(located_sites(spark, root), dev, ["site_id"], value="deviation")


SITE_DEVIATIONS_SQL = _bilinear_sql(
    f"""{GRIDS_CTE},
normals AS (SELECT grid_lat, grid_lon, avg(temp_c) AS n FROM grids WHERE year BETWEEN {DEFAULT_BASELINE[0]} AND {DEFAULT_BASELINE[1]} GROUP BY 1, 2),
g AS (SELECT x.year, x.grid_lat, x.grid_lon, x.temp_c - n.n AS deviation FROM grids x JOIN normals n USING (grid_lat, grid_lon))""",
    "deviation",
    "deviation",
)

