"""Rendering: PNG round trips, rasters equal pixel rows, and tile files written whole."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from isotherm.functions.color import TEMPERATURE_SCALE, ramp
from isotherm.operators import grids as grid_ops
from isotherm.operators import tiles as tile_ops
from isotherm.operators.rasters import with_png
from isotherm.sources.png import decode_rgba, encode_argb, unpack_argb


def test_png_round_trip():
    rng = np.random.default_rng(7)
    argb = rng.integers(-(2**31), 2**31, size=64 * 32, dtype=np.int64).astype(np.int32)
    width, height, rgba = decode_rgba(encode_argb(argb, 64, 32))
    assert (width, height) == (64, 32)
    assert (rgba.reshape(-1, 4) == unpack_argb(argb)).all()


def small_grid(spark):
    """A made-up field on all 64,800 nodes: temperature falling with latitude, varying with longitude."""
    lattice = grid_ops.world_lattice(spark)
    return lattice.select(
        F.lit(2000).alias("year"),
        "grid_lat",
        "grid_lon",
        (F.lit(30.0) - F.abs(F.col("grid_lat")) * 0.8 + F.sin(F.radians(F.col("grid_lon"))) * 5).alias("temp_c"),
    )


def test_tiles_equal_colors_computed_per_point(spark):
    """Pixels, rasters and PNGs show what the column expressions give at each pixel's own location."""
    grid = small_grid(spark)
    tiles = spark.createDataFrame([(2000, 1, 1, 0), (2000, 0, 0, 0), (2000, 9, 300, 411)], "year int, zoom int, x int, y int")
    keys = ["zoom", "x", "y"]
    rasters = tile_ops.tile_rasters(tiles, grid_ops.grid_arrays(grid), scale=TEMPERATURE_SCALE).cache()
    points = grid_ops.bilinear_at_points(tile_ops.tile_pixel_locations(tiles), grid, [*keys, "px", "py"])
    c = ramp("temp_c", TEMPERATURE_SCALE)
    colors = [c[name].alias(name) for name in ("red", "green", "blue")]
    expected = points.select("year", *keys, "px", "py", *colors, F.lit(127).alias("alpha"))
    pixels = tile_ops.raster_pixels(rasters)
    assert pixels.count() == 3 * 65536
    assert pixels.exceptAll(expected).isEmpty() and expected.exceptAll(pixels).isEmpty()
    rows = pixels.toPandas()
    for r in with_png(rasters.withColumn("copy", F.col("argb"))).collect():
        own = rows[(rows.zoom == r.zoom) & (rows.x == r.x) & (rows.y == r.y)]
        image = np.zeros((256, 256, 4), dtype=np.uint8)
        image[own.py, own.px] = own[["red", "green", "blue", "alpha"]].to_numpy()
        assert (decode_rgba(bytes(r.png))[2] == image).all()
        assert (unpack_argb(np.array(r["copy"])).reshape(256, 256, 4) == image).all()


def test_missing_nodes_leave_clear_pixels(spark):
    """A grid without one node keeps all others in place."""
    whole, keys = small_grid(spark), ["py", "px", "red", "green", "blue"]
    tile = spark.createDataFrame([(2000, 0, 0, 0)], "year int, zoom int, x int, y int")

    def pixels(grid):
        rasters = tile_ops.tile_rasters(tile, grid_ops.grid_arrays(grid), scale=TEMPERATURE_SCALE)
        return {(r.py, r.px): (r.red, r.green, r.blue) for r in tile_ops.raster_pixels(rasters).select(*keys).collect()}

    full, gap = pixels(whole), pixels(whole.where("not (grid_lat = 0 and grid_lon = 0)"))
    changed = [at for at in full if full[at] != gap[at]]
    assert changed and all(gap[at] == (None, None, None) and abs(at[0] - 128) < 2 and abs(at[1] - 128) < 2 for at in changed)


def test_bilinear_exact_at_nodes(spark):
    grid = small_grid(spark)
    pts = spark.createDataFrame([(1, 10.0, 20.0), (2, -45.0, 179.0), (3, 90.0, -180.0)], "pid int, lat double, lon double")
    got = {r["pid"]: r["temp_c"] for r in grid_ops.bilinear_at_points(pts, grid, ["pid"]).collect()}
    exact = {r["pid"]: r["temp_c"] for r in grid_ops.grid_lookup(pts, grid, ["pid"]).collect()}
    for pid, value in exact.items():
        assert abs(got[pid] - value) < 1e-12


def test_deviation_from_itself_is_zero(spark):
    grid = small_grid(spark)
    dev = grid_ops.deviations(grid, grid_ops.normals(grid, 2000, 2000))
    assert dev.agg(F.max(F.abs("deviation"))).collect()[0][0] == 0.0


def test_rolling_normals_and_trend_laws(spark):
    base = small_grid(spark)
    years = spark.range(1990, 1995).select(F.col("id").cast("int").alias("y"))
    rising = base.crossJoin(years).select(
        F.col("y").alias("year"), "grid_lat", "grid_lon", (F.col("temp_c") + (F.col("y") - 1990) * 0.25).alias("temp_c")
    )
    slopes = grid_ops.warming_trend(rising).agg(F.min("slope"), F.max("slope")).collect()[0]
    assert abs(slopes[0] - 0.25) < 1e-9 and abs(slopes[1] - 0.25) < 1e-9
    rolled = grid_ops.rolling_normals(rising, 2).where(F.col("year") == 1994)
    assert rolled.agg(F.max(F.abs(F.col("deviation") - 0.375))).collect()[0][0] < 1e-9


def test_tile_files_written_whole(spark, tmp_path, data_dir):
    from isotherm.plans.jobs import refresh_year

    out = str(tmp_path / "out")
    grid = refresh_year(spark, f"{data_dir}/sf0.001", 2000, out)
    assert grid.count() == 64800
    folder = os.path.join(out, "target", "temperatures", "2000")
    files = [os.path.join(d, f) for d, _, fs in os.walk(folder) for f in fs]
    assert len([f for f in files if f.endswith(".png")]) == 85
    assert not [f for f in files if f.endswith(".tmp")]
    with open(os.path.join(folder, "0", "0-0.png"), "rb") as fh:
        w, h, _ = decode_rgba(fh.read())
    assert (w, h) == (256, 256)
    before = sorted(os.listdir(os.path.join(out, "grids")))
    refresh_year(spark, f"{data_dir}/sf0.001", 2000, out)
    assert sorted(os.listdir(os.path.join(out, "grids"))) == before


def test_pixels_of_one_year_are_dealt_to_many_tasks(spark, data_dir, monkeypatch):
    from isotherm.plans import map_queries

    met = []
    interpolate = map_queries.idw
    monkeypatch.setattr(map_queries, "idw", lambda pixels, *rest: met.append(pixels) or interpolate(pixels.limit(10), *rest))
    map_queries.station_tiles(spark, f"{data_dir}/sf0.001", 2000)
    filled = met[0].groupBy(F.spark_partition_id()).count().count()
    assert filled > 8
