"""Streaming jobs end equal to their batch queries, also across a restart."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from isotherm.plans.grid_queries import yearly_grids
from isotherm.plans.reading_queries import yearly_location_means
from isotherm.plans.sql import date_sql
from isotherm.streaming import stream_grid_refresh, stream_late_readings, stream_station_last_seen, stream_tile_request_counts, stream_yearly_means
from tests.conftest import duck


def split_readings(spark, root, folder):
    """The readings table split in two files by load time, as two deliveries."""
    readings = spark.read.parquet(f"{root}/readings.parquet")
    median = readings.select(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).collect()[0][0]
    first = readings.where(F.unix_micros("loaded_at") <= median)
    second = readings.where(F.unix_micros("loaded_at") > median)
    os.makedirs(folder, exist_ok=True)
    first.coalesce(1).write.parquet(f"{folder}/part1")
    second.coalesce(1).write.parquet(f"{folder}/part2")
    return f"{folder}/part1", f"{folder}/part2"


def test_stream_means_survive_restart(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.001"
    part1, part2 = split_readings(spark, root, str(tmp_path / "parts"))
    source = str(tmp_path / "source")
    os.makedirs(source)
    os.rename(os.path.join(part1, [f for f in os.listdir(part1) if f.endswith(".parquet")][0]), os.path.join(source, "a.parquet"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream_yearly_means(spark, root, source=source, output=out, checkpoint=ckpt)
    os.rename(os.path.join(part2, [f for f in os.listdir(part2) if f.endswith(".parquet")][0]), os.path.join(source, "b.parquet"))
    got = stream_yearly_means(spark, root, source=source, output=out, checkpoint=ckpt).toPandas()
    expected = yearly_location_means(spark, root).toPandas()
    key = ["year", "lat", "lon"]
    merged = got.merge(expected, on=key, suffixes=("_s", "_b"))
    assert len(merged) == len(got) == len(expected)
    assert (merged.readings_s == merged.readings_b).all()
    assert ((merged.temp_c_s - merged.temp_c_b).abs() < 1e-9).all()


def test_stream_side_outputs(spark, data_dir, tmp_path):
    import datetime as dt

    root = f"{data_dir}/sf0.001"
    late = stream_late_readings(spark, root, dt.timedelta(days=60), output=str(tmp_path / "o1"))
    days = f"date_diff('second', {date_sql('year', 'month', 'day')}::TIMESTAMP, loaded_at::TIMESTAMP) // 86400"
    expected = duck(root).execute(f"SELECT {days} AS d, count(*) FROM readings WHERE d >= 60 GROUP BY 1 ORDER BY 1").fetchall()
    assert expected and [tuple(r) for r in late.groupBy("delay_days").count().orderBy("delay_days").collect()] == expected
    seen = stream_station_last_seen(spark, root, output=str(tmp_path / "o2"))
    total = seen.agg(F.sum("rows")).collect()[0][0]
    assert total == spark.read.parquet(f"{root}/readings.parquet").count()


def deliver(df, folder, name):
    """Add ``df`` as one more file to a stream's source folder."""
    os.makedirs(folder, exist_ok=True)
    df.toPandas().to_parquet(f"{folder}/{name}.parquet", coerce_timestamps="us", index=False)


def test_grids_of_other_years_stay_as_they_are(spark, data_dir, tmp_path):
    """Three deliveries; the last two bring readings of 2000 only."""
    root, source, out = f"{data_dir}/sf0.001", str(tmp_path / "source"), str(tmp_path / "out")
    readings = spark.read.parquet(f"{root}/readings.parquet").where("year in (1999, 2000)")
    parts = [readings.where("year = 1999 or month < '05'"), readings.where("year = 2000 and month between '05' and '08'"), readings.where("year = 2000 and month > '08'")]
    files = []
    for i, part in enumerate(parts):
        deliver(part, source, f"part{i}")
        got = stream_grid_refresh(spark, root, source=source, output=out, checkpoint=f"{out}/progress")
        files.append({y: sorted(os.listdir(f"{out}/stream_grids/year={y}")) for y in (1999, 2000)})
    assert files[0][1999] == files[1][1999] == files[2][1999]
    assert all(len([x for x in names if x.endswith(".parquet")]) == 1 for f in files for names in f.values())
    assert len({tuple(f[2000]) for f in files}) == 3
    expected = yearly_grids(spark, root).where("year in (1999, 2000)").withColumnRenamed("temp_c", "expected")
    both = got.join(expected, ["year", "grid_lat", "grid_lon"])
    assert both.count() == got.count() == 2 * 64800 and both.where("abs(temp_c - expected) > 1e-9").isEmpty()


def test_late_and_repeated_requests_count_once(spark, data_dir, tmp_path):
    """The oldest requests arrive last, and the first delivery comes twice."""
    root, source, out = f"{data_dir}/sf0.001", str(tmp_path / "source"), str(tmp_path / "out")
    requests = spark.read.parquet(f"{root}/tile_requests.parquet")
    for i, part in enumerate(["month(requested_at) > 6", "month(requested_at) > 6", "month(requested_at) <= 6"]):
        deliver(requests.where(part), source, f"part{i}")
        got = stream_tile_request_counts(spark, root, source=source, output=out, checkpoint=f"{out}/progress")
    sql = "SELECT epoch_us(date_trunc('hour', requested_at)), lower(trim(layer)), count(DISTINCT request_id) FROM tile_requests GROUP BY 1, 2"
    rows = got.select(F.unix_micros("window_start"), "layer_id", "requests").collect()
    assert sorted(map(str, map(tuple, rows))) == sorted(map(str, duck(root).execute(sql).fetchall()))


def test_many_small_files_make_one_batch(spark, data_dir, tmp_path):
    root, source, out = f"{data_dir}/sf0.001", str(tmp_path / "source"), str(tmp_path / "out")
    readings = spark.read.parquet(f"{root}/readings.parquet")
    readings.repartition(12).write.parquet(source)
    seen = stream_station_last_seen(spark, root, source=source, output=out)
    assert os.path.isdir(f"{out}/station_last_seen/batch=0") and not os.path.isdir(f"{out}/station_last_seen/batch=1")
    assert seen.agg(F.sum("rows")).first()[0] == readings.count()
