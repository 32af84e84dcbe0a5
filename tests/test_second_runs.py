"""Jobs that run again, with the same, changed or missing input, and after a forced stop."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm.functions.parse import utc_date, utc_hour
from isotherm.operators import grids as grid_ops
from isotherm.operators import tiles as tile_ops
from isotherm.plans import jobs, map_queries
from isotherm.plans.grid_queries import grid_normals
from isotherm.plans.map_queries import layer_tile_pixels
from isotherm.sources.png import decode_rgba
from isotherm.sources.sinks import file_writer
from isotherm.sources.tables import LAYERS_SCHEMA, PALETTES_SCHEMA

TABLES = ["stations", "readings", "palettes", "layers"]


@pytest.fixture()
def small(spark, data_dir, tmp_path):
    """Tables of two years only, in a folder that the test may change."""
    def write(years, name="tables"):
        for t in TABLES:
            df = spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet")
            if t == "readings":
                df = df.where(F.col("year").isin(years))
            df.coalesce(1).write.mode("overwrite").parquet(f"{tmp_path}/{name}/{t}.parquet")
        return f"{tmp_path}/{name}"

    return write


def test_copies_do_not_add_up(spark, small, tmp_path):
    root, out = small([2000]), f"{tmp_path}/out"
    first = {tuple(r) for r in jobs.merge_deduplicated(spark, root, out).collect()}
    assert {tuple(r) for r in jobs.merge_deduplicated(spark, root, out).collect()} == first


def test_clean_redelivery_clears_the_quarantine(spark, small, tmp_path):
    root, out = small(list(range(1975, 2016))), f"{tmp_path}/out"
    jobs.load_readings(spark, root, out)
    assert spark.read.parquet(f"{out}/quarantine/readings").count() > 0
    clean = spark.read.parquet(f"{root}/readings.parquet").where("month in ('01', '03') and day < '29' and temp rlike '^[0-9.]+$'")
    clean.write.parquet(f"{tmp_path}/clean/readings.parquet")
    jobs.load_readings(spark, f"{tmp_path}/clean", out)
    assert spark.read.parquet(f"{out}/quarantine/readings").count() == 0


def test_refresh_of_a_year_that_is_gone(spark, small, tmp_path):
    out = f"{tmp_path}/out"
    assert jobs.refresh_year(spark, small([2000]), 2000, out).count() == 64800
    assert jobs.refresh_year(spark, small([1999], "gone"), 2000, out).count() == 0
    assert spark.read.parquet(f"{out}/grids").count() == 0 and spark.read.parquet(f"{out}/tiles").count() == 0
    assert jobs.refresh_year(spark, small([1999], "gone"), 2000, f"{tmp_path}/new").count() == 0


def test_tiles_follow_their_baseline_and_restart(spark, small, tmp_path, monkeypatch):
    root, out = small([1999, 2000]), f"{tmp_path}/out"
    monkeypatch.setattr(jobs, "YEARS_PER_COMMIT", 1)
    # A folder where a tile of the second year should go stops the job midway.
    block = tmp_path / "out/target/deviations/2000/0/0-0.png"
    (block / "in the way").mkdir(parents=True)
    with pytest.raises(Exception):
        jobs.deviation_tiles(spark, root, 1999, 1999, out)
    done = tmp_path / "out/target/deviations/1999/0/0-0.png"
    written, before = done.stat().st_mtime_ns, done.read_bytes()
    (block / "in the way").rmdir()
    block.rmdir()
    assert jobs.deviation_tiles(spark, root, 1999, 1999, out).count() == 170
    assert done.stat().st_mtime_ns == written
    assert jobs.deviation_tiles(spark, root, 2000, 2000, out).count() == 170
    assert done.read_bytes() != before
    assert jobs.deviation_tiles(spark, root, 1980, 1981, out).count() == 0


def test_many_grids_render_like_few(spark, monkeypatch):
    grids = spark.range(0, 5).select(F.col("id").cast("int").alias("year"), F.array_repeat(F.col("id") * 7.0 - 10, 64800).alias("grid"))
    tiles = grids.select("year", F.lit(0).alias("zoom"), F.lit(0).alias("x"), F.lit(0).alias("y"))
    scale = [(-10.0, 0, 0, 0), (10.0, 200, 100, 50)]

    def colors():
        pixels = tile_ops.raster_pixels(tile_ops.tile_rasters(tiles, grids, scale=scale))
        return sorted(tuple(r) for r in pixels.groupBy("year", "red", "green", "blue").count().collect())

    few = colors()
    monkeypatch.setattr(grid_ops, "MAX_BROADCAST_GRIDS", 2)
    assert colors() == few == [(0, 0, 0, 0, 65536), (1, 70, 35, 18, 65536), (2, 140, 70, 35, 65536), (3, 200, 100, 50, 65536), (4, 200, 100, 50, 65536)]


def test_a_grid_is_sent_once_to_each_call_for_its_tiles(spark, monkeypatch):
    """One grid with most tiles, two years with the same grid, a year listed twice, one without tiles and tiles without a grid."""
    monkeypatch.setattr(tile_ops, "TILES_PER_CALL", 2)
    value = {0: 10.0, 1: 20.0, 2: 30.0, 3: 30.0, 4: 40.0}
    rows = [(year, v, [(0.0, 0, 0, 0), (100.0, 100, 0, 0)]) for year, v in value.items()] + [(1, 20.0, [(0.0, 0, 0, 7)])]
    arrays = spark.createDataFrame(rows, "year int, v double, scale array<struct<threshold:double,red:int,green:int,blue:int>>")
    arrays = jobs.materialize(arrays.select("year", F.array_repeat("v", 64800).alias("grid"), "scale"))
    wanted = [(0, 4, x, 3) for x in range(11)] + [(0, 4, 3, 3), (1, 0, 0, 0), (2, 1, 1, 0), (3, 1, 1, 0), (3, 1, 0, 0), (9, 0, 0, 0), (None, 0, 0, 0)]
    rasters = tile_ops.tile_rasters(spark.createDataFrame(wanted, "year int, zoom int, x int, y int"), arrays)
    got = sorted((r.year, r.zoom, r.x, r.y, *r.colors) for r in rasters.select("year", "zoom", "x", "y", F.array_distinct("argb").alias("colors")).collect())
    color = lambda red, blue=0: (127 << 24) + (red << 16) + blue
    expected = [(*t, color(int(value[t[0]]))) for t in wanted if t[0] in value] + [(1, 0, 0, 0, color(0, 7))]
    assert got == sorted(expected)
    # No grid moves again once it has met its tiles.
    assert "RoundRobinPartitioning" not in rasters._jdf.queryExecution().executedPlan().toString()
    assert tile_ops.tile_rasters(spark.createDataFrame([(9, 0, 0, 0)], "year int, zoom int, x int, y int"), arrays).count() == 0


def test_files_go_where_their_address_says(tmp_path):
    file_writer(f"file://{tmp_path}/a")("b/c.png", b"x")
    assert (tmp_path / "a/b/c.png").read_bytes() == b"x"
    with pytest.raises(Exception):
        file_writer("nowhere://bucket/out")


def test_utc_days_and_hours_in_any_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.sql("select timestamp_micros(1451604600000000) t")  # 2015-12-31 23:30 UTC
    try:
        for name in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", name)
            row = df.select(utc_date(F.col("t")).cast("string").alias("d"), F.unix_micros(utc_hour(F.col("t"))).alias("h")).first()
            assert tuple(row) == ("2015-12-31", 1451602800000000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def two_layers(spark, root):
    """Keep one layer of each kind, the second with 1999 as its baseline."""
    layers = spark.createDataFrame(
        [("warm", "temperature", "absolute", 1999, 2000, None, None), ("apart", "deviation", "deviation", 1999, 2000, 1999, 1999)],
        spark.read.parquet(f"{root}/layers.parquet").schema,
    )
    palettes = [r[0] for r in spark.read.parquet(f"{root}/palettes.parquet").groupBy("palette").count().orderBy(F.desc("count")).limit(2).collect()]
    layers = layers.withColumn("palette", F.when(F.col("layer") == "warm", palettes[0]).otherwise(palettes[1]))
    layers.coalesce(1).write.mode("overwrite").parquet(f"{root}/layers.parquet")


def test_layers_share_the_arrays_of_their_years(spark, tmp_path):
    """Made-up grids of few nodes: layers with an unused, an empty and no baseline, and a year that shares no node with its normals."""
    root = f"{tmp_path}/tables"
    layers = [("plain", "p", "absolute", 1999, 2003, 1999, 2000), ("apart", "q", "deviation", 1998, 2003, 1999, 2000), ("later", "p", "deviation", 2000, 2001, 2000, 2001),
              ("lost", "p", "deviation", 1999, 2001, None, None), ("early", "p", "deviation", 1999, 2001, 1900, 1950), ("other", "p", "other", 1999, 2001, 1999, 2000)]
    spark.createDataFrame(layers, LAYERS_SCHEMA).write.parquet(f"{root}/layers.parquet")
    spark.createDataFrame([("p", 1, 0.0, 1, 2, 3)], PALETTES_SCHEMA).write.parquet(f"{root}/palettes.parquet")
    nodes = {(1999, 90, -180): 1.0, (1999, 90, -179): 2.5, (2000, 90, -180): 4.0, (2001, 90, -179): 7.0, (2001, -89, 179): 9.0, (2002, 0, 0): 3.0}
    arrays = map_queries.layer_grid_arrays(spark, root, spark.createDataFrame([(*k, v) for k, v in nodes.items()], "year int, grid_lat int, grid_lon int, temp_c double"))
    got = {(r.layer, r.year): ({i: v for i, v in enumerate(r.grid) if v is not None}, len(r.grid), len(r.scale)) for r in arrays.collect()}
    first, second, last, middle = 0, 1, 64799, 90 * 360 + 180
    assert got == {
        ("plain", 1999): ({first: 1.0, second: 2.5}, 64800, 1),
        ("plain", 2000): ({first: 4.0}, 64800, 1),
        ("plain", 2001): ({second: 7.0, last: 9.0}, 64800, 1),
        ("plain", 2002): ({middle: 3.0}, 64800, 1),
        ("apart", 1999): ({first: -1.5, second: 0.0}, 64800, 0),
        ("apart", 2000): ({first: 1.5}, 64800, 0),
        ("apart", 2001): ({second: 4.5}, 64800, 0),
        ("later", 2000): ({first: 0.0}, 64800, 1),
        ("later", 2001): ({second: 0.0, last: 0.0}, 64800, 1),
    }
    # Nodes are dealt out by year, not once for each layer.
    assert "hashpartitioning(layer" not in arrays._jdf.queryExecution().executedPlan().toString()


def test_only_tiles_that_look_different_are_republished(spark, small, tmp_path):
    root, old, out = small([1999, 2000]), small([1999, 2000], "old"), f"{tmp_path}/out"
    published = dt.datetime(2000, 9, 1, tzinfo=dt.timezone.utc)
    readings = spark.read.parquet(f"{root}/readings.parquet")
    readings.where(F.col("loaded_at") < F.lit(published)).coalesce(1).write.mode("overwrite").parquet(f"{old}/readings.parquet")
    two_layers(spark, root)
    two_layers(spark, old)
    got = jobs.republish_tiles(spark, root, published, out)
    keys, colors = ["layer", "year", "zoom", "x", "y"], F.struct("red", "green", "blue")
    after, before = (layer_tile_pixels(spark, r).where("zoom < 2").select(*keys, "px", "py", colors.alias(n)) for r, n in ((root, "a"), (old, "b")))
    differ = after.join(before, [*keys, "px", "py"], "left").where("b is null or a <> b").groupBy(*keys).count()
    expected = {tuple(r) for r in differ.collect()}
    assert expected and {tuple(r) for r in got.where("zoom < 2").select(*keys, "changed_pixels").collect()} == expected
    assert sum(len([f for f in files if f.endswith(".png")]) for _, _, files in os.walk(f"{out}/target")) == got.count()
    assert jobs.republish_tiles(spark, root, dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc), f"{tmp_path}/none").count() == 0


def test_requested_tiles_below_the_pyramid(spark, small, tmp_path):
    """Made-up requests: a retry, another spelling, a year out of bounds, and some that name no tile."""
    root, out = small([1999, 2000]), f"{tmp_path}/out"
    two_layers(spark, root)
    asked = [(1, "warm", 2000, 4, 3, 5), (1, "warm", 2000, 4, 3, 5), (2, " WARM", 2012, 4, 3, 5), (3, "apart", 1999, 19, 70000, 9), (4, "warm", None, 4, 3, 5),
             (5, "warm", 2000, 3, 3, 5), (6, "warm", 2000, 4, 16, 5), (7, "other", 2000, 4, 3, 5), (8, "warm", 2000, 20, 3, 5), (9, None, 2000, 4, 3, 5)]
    rows = [(i, dt.datetime(2016, 1, 1), "c", *rest) for i, *rest in asked]
    spark.createDataFrame(rows, "request_id long, requested_at timestamp, client string, layer string, year int, zoom int, x int, y int").write.parquet(f"{root}/tile_requests.parquet")
    got = {(r.layer, r.year, r.zoom, r.x, r.y): r for r in jobs.render_requested_tiles(spark, root, out).collect()}
    assert {k: r.requests for k, r in got.items()} == {("warm", 2000, 4, 3, 5): 2, ("apart", 1999, 19, 70000, 9): 1}
    for r in got.values():
        with open(f"{out}/{r.path}", "rb") as file:
            image = decode_rgba(file.read())[2].reshape(-1, 4)
        assert np.allclose(image.mean(axis=0)[:3], [r.red, r.green, r.blue])


def test_grids_follow_changed_readings(spark, small, tmp_path):
    """After a delivery that changes one year and lacks another, both are up to date and the third is left alone."""
    out = f"{tmp_path}/out"
    root = small([1998, 1999, 2000])
    before = {(r.year, r.grid_lat, r.grid_lon): r.temp_c for r in jobs.write_yearly_grids(spark, root, out).collect()}
    jobs.temperature_tiles(spark, root, out)
    kept = {f: os.stat(f"{out}/grids/year=1998/{f}").st_mtime_ns for f in os.listdir(f"{out}/grids/year=1998")}
    tile = tmp_path / "out/target/temperatures/1998/0/0-0.png"
    written = tile.stat().st_mtime_ns
    later = small([1998, 1999], "later")
    warmer = F.when((F.col("year") == 1999) & F.col("temp").rlike("^[0-9.]+$"), (F.col("temp").cast("double") + 18).cast("string")).otherwise(F.col("temp"))
    spark.read.parquet(f"{root}/readings.parquet").where("year < 2000").withColumn("temp", warmer).coalesce(1).write.mode("overwrite").parquet(f"{later}/readings.parquet")
    tiles = jobs.temperature_tiles(spark, later, out)
    after = {(r.year, r.grid_lat, r.grid_lon): r.temp_c for r in spark.read.parquet(f"{out}/grids").collect()}
    assert {k[0] for k in after} == {1998, 1999} and all(after[k] == before[k] for k in after if k[0] == 1998)
    assert all(after[k] > before[k] + 5 for k in after if k[0] == 1999)
    assert {f: os.stat(f"{out}/grids/year=1998/{f}").st_mtime_ns for f in os.listdir(f"{out}/grids/year=1998")} == kept
    assert tile.stat().st_mtime_ns == written and {r.year for r in tiles.select("year").distinct().collect()} == {1998, 1999}
    gone = decode_rgba((tmp_path / "out/target/temperatures/2000/3/5-2.png").read_bytes())
    assert gone[:2] == (256, 256) and not gone[2].any()


def test_other_file_splits_leave_finished_tiles_alone(spark, small, tmp_path):
    """A restart with readings in other files, and another number of tasks, gives equal bits."""
    years, out = list(range(1975, 1990)), f"{tmp_path}/out"
    root, split = small(years), small(years, "split")
    spark.read.parquet(f"{root}/readings.parquet").orderBy(F.rand(3)).repartition(7).write.mode("overwrite").parquet(f"{split}/readings.parquet")
    jobs.deviation_tiles(spark, root, 1975, 1989, out)
    files = sorted(os.path.join(d, f) for d, _, fs in os.walk(f"{out}/target") for f in fs if f.endswith(".png"))
    times = [os.stat(f).st_mtime_ns for f in files]
    tasks = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "5")
        assert jobs.deviation_tiles(spark, split, 1975, 1989, out).count() == len(files) == 15 * 85
        again = grid_normals(spark, split).exceptAll(spark.read.parquet(f"{out}/normals/1975-1989"))
        assert again.isEmpty()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
    assert [os.stat(f).st_mtime_ns for f in files] == times


def test_file_lists_are_kept_by_version(spark, small, tmp_path):
    out = f"{tmp_path}/out"
    assert jobs.write_tiles(spark, small([1999, 2000]), out).count() == 170
    assert jobs.write_tiles(spark, small([2000], "later"), out).count() == 85
    lists = spark.read.parquet(f"{out}/tile_files")
    assert {tuple(r) for r in lists.groupBy("version", "year").count().collect()} == {(1, 1999, 85), (1, 2000, 85), (2, 2000, 85)}
