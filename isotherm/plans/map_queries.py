"""Queries that color values and render tiles and world images.

Tiles are drawn whole, each from one array of node values per (layer,) year;
pixel queries unfold the finished tiles into one row per pixel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.color import DEVIATION_SCALE, IMAGE_ALPHA, TEMPERATURE_SCALE, TILE_ALPHA, ramp, scale_array
from isotherm.operators import grids as grid_ops
from isotherm.operators import tiles as tile_ops
from isotherm.operators.colors import bracket_values, palette_scales, ramp_values
from isotherm.operators.common import checked_small, materialize
from isotherm.operators.interpolate import idw
from isotherm.operators.layers import layer_years
from isotherm.operators.observations import yearly_location_means
from isotherm.operators.rasters import with_png
from isotherm.plans.grid_queries import DEFAULT_BASELINE, deviation_grids, stored_grids, yearly_grid_table
from isotherm.plans.interpolation_queries import yearly_samples
from isotherm.plans.reading_queries import DEFAULT_YEAR
from isotherm.plans.sql import JOINED_READINGS_CTE
from isotherm.sources.tables import read_readings, read_stations, read_table

TILE_ROW_KEYS = ["year", "zoom", "x", "y"]
# Tasks that a year's 85 tiles are dealt to when each of their pixels is interpolated.
TILES_DEALT = 64


def location_values(spark: SparkSession, root: str) -> DataFrame:
    means = yearly_location_means(read_readings(spark, root), read_stations(spark, root))
    return means.select("year", "lat", "lon", F.col("temp_c").alias("value"))


def color_brackets(spark: SparkSession, root: str) -> DataFrame:
    """For each location mean and palette, the stop at or below and the stop above."""
    b = bracket_values(location_values(spark, root), read_table(spark, root, "palettes"))
    return b.select("year", "lat", "lon", "palette", "lo_stop", "hi_stop")


COLOR_BRACKETS_SQL = f"""
WITH {JOINED_READINGS_CTE},
v AS (SELECT year, lat, lon, favg(temp_c) AS value FROM joined GROUP BY 1, 2, 3),
p AS (SELECT DISTINCT palette FROM palettes)
SELECT v.year, v.lat, v.lon, p.palette,
  (SELECT s.stop_no FROM palettes s WHERE s.palette = p.palette AND s.threshold <= v.value
   ORDER BY s.threshold DESC, s.stop_no LIMIT 1) AS lo_stop,
  (SELECT s.stop_no FROM palettes s WHERE s.palette = p.palette AND s.threshold > v.value
   ORDER BY s.threshold, s.stop_no LIMIT 1) AS hi_stop
FROM v CROSS JOIN p
"""


def color_ramp(spark: SparkSession, root: str) -> DataFrame:
    """Each location mean colored with every palette."""
    r = ramp_values(location_values(spark, root), read_table(spark, root, "palettes"))
    return r.select("year", "lat", "lon", "palette", "red", "green", "blue")


COLOR_RAMP_SQL = f"""
WITH {JOINED_READINGS_CTE},
v AS (SELECT year, lat, lon, favg(temp_c) AS value FROM joined GROUP BY 1, 2, 3),
p AS (SELECT DISTINCT palette FROM palettes),
b AS (
  SELECT v.*, p.palette,
    (SELECT (s.threshold, s.red, s.green, s.blue) FROM palettes s WHERE s.palette = p.palette AND s.threshold <= v.value
     ORDER BY s.threshold DESC, s.stop_no LIMIT 1) AS lo,
    (SELECT (s.threshold, s.red, s.green, s.blue) FROM palettes s WHERE s.palette = p.palette AND s.threshold > v.value
     ORDER BY s.threshold, s.stop_no LIMIT 1) AS hi
  FROM v CROSS JOIN p
)
SELECT year, lat, lon, palette,
  CAST(CASE WHEN lo IS NULL THEN hi[2] WHEN hi IS NULL THEN lo[2]
       ELSE floor((value - lo[1]) / (hi[1] - lo[1]) * (hi[2] - lo[2]) + lo[2] + 0.5e0) END AS INTEGER) AS red,
  CAST(CASE WHEN lo IS NULL THEN hi[3] WHEN hi IS NULL THEN lo[3]
       ELSE floor((value - lo[1]) / (hi[1] - lo[1]) * (hi[3] - lo[3]) + lo[3] + 0.5e0) END AS INTEGER) AS green,
  CAST(CASE WHEN lo IS NULL THEN hi[4] WHEN hi IS NULL THEN lo[4]
       ELSE floor((value - lo[1]) / (hi[1] - lo[1]) * (hi[4] - lo[4]) + lo[4] + 0.5e0) END AS INTEGER) AS blue
FROM b
"""


def requested_tiles(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "tile_requests").select("zoom", "x", "y").distinct()


def tile_location(spark: SparkSession, root: str) -> DataFrame:
    """North-west corner of every distinct requested tile."""
    return tile_ops.with_tile_location(requested_tiles(spark, root))


TILE_LOCATION_SQL = """
SELECT DISTINCT zoom, x, y,
       degrees(atan(sinh(pi() * (1e0 - 2e0 * y / pow(2e0, zoom))))) AS lat,
       x / pow(2e0, zoom) * 360e0 - 180e0 AS lon
FROM tile_requests
"""


def tile_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Pixel corner locations of every distinct requested pyramid tile."""
    tiles = requested_tiles(spark, root).where(tile_ops.is_pyramid_tile())
    return tile_ops.tile_pixel_locations(tiles)


def years_with_samples(spark: SparkSession, root: str) -> DataFrame:
    return yearly_samples(spark, root).select("year").distinct()


def tile_pyramid(spark: SparkSession, root: str) -> DataFrame:
    """All 85 tiles of zoom 0..3 for every year with station data."""
    return tile_ops.tile_pyramid(years_with_samples(spark, root))


TILE_PYRAMID_SQL = f"""
WITH {JOINED_READINGS_CTE},
y AS (SELECT DISTINCT year FROM joined),
z AS (SELECT zoom FROM range(4) r(zoom))
SELECT y.year, CAST(z.zoom AS INTEGER) AS zoom, CAST(a.x AS INTEGER) AS x, CAST(b.y AS INTEGER) AS y
FROM y, z, range(8) a(x), range(8) b(y)
WHERE a.x < pow(2, z.zoom) AND b.y < pow(2, z.zoom)
"""


def grid_rasters(grids: DataFrame, value: str, scale, tiles: DataFrame | None = None) -> DataFrame:
    """The pyramid tiles (or the given ones) of every year's grid, drawn on one scale."""
    arrays = materialize(grid_ops.grid_arrays(grids, value))
    t = tiles if tiles is not None else tile_ops.tile_pyramid(arrays.select("year"))
    return tile_ops.tile_rasters(t, arrays, scale=scale)


def grid_tile(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, zoom: int = 0, x: int = 0, y: int = 0) -> DataFrame:
    """One tile of one year, resampled bilinearly from the grid and colored."""
    if not (0 <= zoom <= 19 and 0 <= x < 2**zoom and 0 <= y < 2**zoom):
        raise ValueError("tile outside the pyramid")
    samples = yearly_samples(spark, root).where(F.col("year") == year)
    grids = grid_ops.make_grids(samples)
    tile = spark.createDataFrame([(year, zoom, x, y)], "year int, zoom int, x int, y int")
    pixels = tile_ops.raster_pixels(grid_rasters(grids, "temp_c", TEMPERATURE_SCALE, tile))
    return pixels.select("px", "py", "red", "green", "blue", "alpha")


def temperature_rasters(spark: SparkSession, root: str) -> DataFrame:
    """Every temperature tile, zoom 0..3, all years, as packed colors."""
    return grid_rasters(yearly_grid_table(spark, root), "temp_c", TEMPERATURE_SCALE)


def temperature_tile_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Every pixel of every temperature tile, zoom 0..3, all years."""
    return tile_ops.raster_pixels(temperature_rasters(spark, root))


def deviation_tile_pixels(
    spark: SparkSession, root: str, first: int = DEFAULT_BASELINE[0], last: int = DEFAULT_BASELINE[1]
) -> DataFrame:
    """Every pixel of every deviation tile for the given baseline."""
    return tile_ops.raster_pixels(grid_rasters(deviation_grids(spark, root, first, last), "deviation", DEVIATION_SCALE))


def assemble_raster(spark: SparkSession, root: str) -> DataFrame:
    """Each temperature tile as a row-major array of packed colors."""
    side = F.lit(tile_ops.TILE_SIZE)
    return temperature_rasters(spark, root).select(*TILE_ROW_KEYS, side.alias("width"), side.alias("height"), "argb")


def encode_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Each temperature tile as PNG bytes."""
    return with_png(temperature_rasters(spark, root))


def station_tiles(spark: SparkSession, root: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Tiles of one year colored from IDW at every pixel, without a grid."""
    samples = yearly_samples(spark, root).where(F.col("year") == year)
    years = samples.select("year").distinct()
    # One year's tiles come from one row, so they are dealt out before each becomes 65,536 pixels.
    tiles = tile_ops.tile_pyramid(years).select(*tile_ops.TILE_KEYS).repartition(TILES_DEALT, *tile_ops.TILE_KEYS)
    pixels = tile_ops.explode_pixels(tiles).select("zoom", "x", "y", "p", "px", "py", "lat", "lon")
    values = idw(pixels, samples, ["zoom", "x", "y", "p"], ["year"])
    located = values.select("zoom", "x", "y", (F.col("p") % 256).alias("px"), (F.col("p") / 256).cast("int").alias("py"), "value")
    c = ramp(F.col("value"), TEMPERATURE_SCALE)
    return located.select(
        "zoom", "x", "y", "px", "py", c["red"].alias("red"), c["green"].alias("green"), c["blue"].alias("blue"),
        F.lit(TILE_ALPHA).alias("alpha"),
    )


def world_pixels(grids: DataFrame, value: str, scale, alpha: int = IMAGE_ALPHA) -> DataFrame:
    """360 x 180 image pixels of each grid: px = lon + 180, py = 90 - lat."""
    c = ramp(F.col(value), scale)
    return grids.select(
        "year",
        (F.col("grid_lon") + 180).cast("int").alias("px"),
        (F.lit(90) - F.col("grid_lat")).cast("int").alias("py"),
        c["red"].alias("red"),
        c["green"].alias("green"),
        c["blue"].alias("blue"),
        F.lit(alpha).alias("alpha"),
    )


def world_temperature_image(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The 360 x 180 temperature image of each year; one PNG per year is written.

    The image pixel at (px, py) is the grid node (90 - py, px - 180): the
    IDW at each whole-degree point is exactly the grid.
    """
    from isotherm.plans.jobs import write_world_images

    pixels = materialize(world_pixels(stored_grids(spark, root), "temp_c", TEMPERATURE_SCALE))
    write_world_images(spark, pixels, "temperatures", output)
    return pixels


def world_deviation_image(
    spark: SparkSession, root: str, first: int = DEFAULT_BASELINE[0], last: int = DEFAULT_BASELINE[1], output: str | None = None
) -> DataFrame:
    """The 360 x 180 deviation image of each year; one PNG per year is written."""
    from isotherm.plans.jobs import write_world_images

    dev = deviation_grids(spark, root, first, last)
    pixels = materialize(world_pixels(dev, "deviation", DEVIATION_SCALE))
    write_world_images(spark, pixels, "deviations", output)
    return pixels


def layer_grid_arrays(spark: SparkSession, root: str, grids: DataFrame | None = None) -> DataFrame:
    """One grid array per configured (layer, year) that has a grid, with the layer's color scale.

    Absolute layers use the year's grid; deviation layers subtract normals
    over their own baseline.  Baselines are found from the layer table and
    the normals of all of them come from one aggregate over the grids.  Nodes
    become arrays once a year and once a baseline, and layers share these.
    """
    g = grids if grids is not None else stored_grids(spark, root)
    layers = read_table(spark, root, "layers")
    baselines = layers.where(F.col("kind") == "deviation").select("base_from", "base_to").distinct()
    in_base = g.join(F.broadcast(baselines), F.col("year").between(F.col("base_from"), F.col("base_to")))
    # The years of a node lie in different tasks, where sums of one value each would take more room than the values.
    normal = grid_ops.mean_grid(in_base.repartition("grid_lat", "grid_lon"), ["base_from", "base_to"])
    normals = grid_ops.grid_arrays(normal, keys=("base_from", "base_to")).withColumnRenamed("grid", "normal")
    normals, few = checked_small(normals.withColumn("kind", F.lit("deviation")), grid_ops.MAX_BROADCAST_GRIDS)
    shown = layer_years(layers).join(grid_ops.grid_arrays(g), "year")
    compared = shown.join(F.broadcast(normals) if few else normals, ["kind", "base_from", "base_to"], "left")
    apart = F.zip_with("grid", "normal", lambda value, usual: value - usual)
    value = F.when(F.col("kind") == "absolute", F.col("grid")).when(F.col("kind") == "deviation", apart)
    # A year that shares no node with its normals has no map.
    arrays = compared.select("layer", "palette", "year", value.alias("grid")).where(F.exists("grid", lambda v: v.isNotNull()))
    scales = palette_scales(read_table(spark, root, "palettes"))
    return arrays.join(scales, "palette", "left").select("layer", "year", "grid", F.coalesce("scale", scale_array([])).alias("scale"))


def layer_tile_pixels(spark: SparkSession, root: str) -> DataFrame:
    """Pixels of every tile of every configured layer and year, in the layer's own palette."""
    arrays = materialize(layer_grid_arrays(spark, root))
    keys = ["layer", "year"]
    return tile_ops.raster_pixels(tile_ops.tile_rasters(tile_ops.tile_pyramid(arrays.select(*keys)), arrays, keys), keys)

