"""IDW, snapping and the hand-made station and reading files."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm.operators import interpolate
from isotherm.operators.interpolate import distances_to_locations, idw, nearest_locations, snap_samples
from isotherm.operators.observations import yearly_location_means
from isotherm.plans import jobs
from isotherm.plans.jobs import grids_from_csv
from isotherm.sources.tables import read_readings_csv, read_stations_csv


def predict(spark, samples, target, power):
    s = spark.createDataFrame([(2000, lat, lon, v) for (lat, lon), v in samples], "year int, lat double, lon double, value double")
    t = spark.createDataFrame([(1, target[0], target[1])], "tid int, lat double, lon double")
    return idw(t, s, ["tid"], ["year"], power=power).collect()[0]["value"]


def test_idw_reference_value_power_two_and_six(spark):
    samples = [((10.0, 5.0), 12.0), ((1.0, 2.0), -50.0)]
    assert predict(spark, samples, (1.0, 1.0), 2.0) == pytest.approx(-49.366370222076824, rel=1e-9)
    assert predict(spark, samples, (1.0, 1.0), 6.0) == pytest.approx(-49.99993174937369, rel=1e-9)


def test_idw_midpoint_and_snap_to_least_location(spark):
    assert predict(spark, [((0.0, -1.0), 10.0), ((0.0, 1.0), 20.0)], (0.0, 0.0), 6.0) == pytest.approx(15.0)
    # Both samples lie within 1 km; the one with the least (lat, lon) wins, not the nearest.
    assert predict(spark, [((0.0, 0.008), 1.0), ((0.0, 0.001), 2.0)], (0.0, 0.0), 6.0) == 2.0


def test_idw_stays_in_sample_range_and_constant_field(spark):
    pts = [((float(la), float(lo)), float(v)) for la, lo, v in [(10, 10, 3), (-20, 40, 9), (45, -100, -4), (0, 170, 1)]]
    for target in [(0.0, 0.0), (60.0, 60.0), (-89.0, 179.0)]:
        v = predict(spark, pts, target, 6.0)
        assert -4.0 <= v <= 9.0
    const = [(p, 7.5) for p, _ in pts]
    assert predict(spark, const, (33.0, -33.0), 6.0) == pytest.approx(7.5, rel=1e-12)


# Made-up station list and readings of one year, with missing ids, missing
# coordinates, a half-matching key and an unknown station.
STATIONS_CSV = """100001,,+10.000,+005.000
100002,00002,+01.000,+002.000
,00003,+01.000,+002.000
100004,,,
100005,,+20.000,
100006,,+00.000,+000.000
"""

READINGS_CSV = """100001,,01,01,32.0
100001,,02,29,68.0
100002,00002,06,01,50.0
100002,00002,06,02,50.0
,00003,06,01,104.0
100002,,06,03,77.0
100004,,03,01,41.0
100005,,03,01,41.0
100006,,12,31,-40.0
999000,,01,01,32.0
"""


def test_hand_made_files(spark, tmp_path):
    (tmp_path / "stations.csv").write_text(STATIONS_CSV)
    (tmp_path / "2000.csv").write_text(READINGS_CSV)
    stations = read_stations_csv(spark, str(tmp_path / "stations.csv"))
    readings = read_readings_csv(spark, str(tmp_path / "2000.csv"))
    got = {
        (r["lat"], r["lon"]): (r["temp_c"], r["readings"])
        for r in yearly_location_means(readings, stations).collect()
    }
    assert set(got) == {(10.0, 5.0), (1.0, 2.0), (0.0, 0.0)}
    assert got[(10.0, 5.0)] == (pytest.approx(10.0), 2)
    assert got[(1.0, 2.0)] == (pytest.approx(20.0), 3)
    assert got[(0.0, 0.0)] == (pytest.approx(-40.0), 1)


def test_nearest_and_close_locations_equal_plain_search(spark):
    """Random places, and awkward ones: poles, both sides of longitude 180, off the map, repeated, 600 m apart."""
    rng = np.random.default_rng(3)
    spots = [(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (10.0, 20.0), (10.0, 20.01), (48.0, -179.999)]
    spots += [(float(a), float(b)) for a, b in zip(rng.uniform(-60, 75, 300), rng.uniform(-180, 180, 300))]
    sites = [(89.999, 170.0), (-89.995, -100.0), (0.0, -180.0), (0.001, -179.995), (95.5, 200.0), (10.0, 20.005), (10.0, 20.005), (48.0, 179.998)]
    sites += [(float(a), float(b)) for a, b in zip(rng.uniform(-90, 90, 200), rng.uniform(-180, 180, 200))]
    targets = spark.createDataFrame([(i, *p) for i, p in enumerate(sites)], "site int, lat double, lon double")
    places = spark.createDataFrame([(2000, *p, float(i)) for i, p in enumerate(spots)], "year int, lat double, lon double, value double")

    phi, lam = np.radians(np.array(sites)).T
    phi2, lam2 = np.radians(np.array(spots)).T
    dots = np.outer(np.sin(phi), np.sin(phi2)) + np.outer(np.cos(phi), np.cos(phi2)) * np.cos(lam[:, None] - lam2)
    meters = 6_378_100 * np.arccos(np.clip(dots, -1, 1))

    got = {r.site: r for r in nearest_locations(targets, places, ["site"]).collect()}
    assert len(got) == len(sites)
    for i, row in got.items():
        assert abs(row.meters - meters[i].min()) < 0.5
        assert meters[i, spots.index((row.lat, row.lon))] < meters[i].min() + 0.5
    close = {r.site: (r.lat, r.lon, r.value) for r in snap_samples(targets, places, ["site"]).collect()}
    expected = {i: min((*spots[j], float(j)) for j in np.flatnonzero(row < 1000)) for i, row in enumerate(meters) if (row < 1000).any()}
    assert close == expected and len(expected) >= 6
    assert nearest_locations(targets, places.limit(0), ["site"]).count() == 0


def test_raw_files_become_grids(spark, tmp_path):
    """Made-up deliveries: a missing half of a key, an impossible date, a marker that is no number."""
    (tmp_path / "stations.csv").write_text("010010,,+10.0,+020.0\n010020,00001,-30.0,-040.0\n010030,,,\n")
    (tmp_path / "1999.csv").write_text("010010,,01,05,50.0\n010010,,01,06,68.0\n010010,,02,30,99.0\n010020,00001,07,01,*\n")
    (tmp_path / "2000.csv").write_text("")
    out = f"{tmp_path}/out"
    grids = grids_from_csv(spark, f"{tmp_path}/stations.csv", [f"{tmp_path}/1999.csv", f"{tmp_path}/2000.csv"], out)
    assert [tuple(r) for r in grids.groupBy("year", F.round("temp_c", 9)).count().collect()] == [(1999, 15.0, 64800)]
    assert [(r.lat, r.lon, r.year) for r in spark.read.parquet(f"{out}/means").collect()] == [(10.0, 20.0, 1999)]
    assert sorted(r.temp for r in spark.read.parquet(f"{out}/quarantine/readings").collect()) == ["*", "99.0"]


def test_raw_files_are_read_twice_and_replace_their_years(spark, tmp_path, monkeypatch):
    """Made-up deliveries: the second has only bad rows for 1999, an unlisted station for 2000 and an empty file for 2001."""
    rows = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            rows.add(len(batch))
            yield batch

    def read(session, paths):
        delivered = read_readings_csv(session, paths)
        return delivered.mapInPandas(counted, delivered.schema)

    monkeypatch.setattr(jobs, "read_readings_csv", read)
    (tmp_path / "stations.csv").write_text("010010,,10.0,20.0\n010010,,10.0,20.0\n,,-30.0,-40.0\n")
    files, out = [f"{tmp_path}/{year}.csv" for year in (1999, 2000, 2001)], f"{tmp_path}/out"

    def deliver(*texts):
        for file, text in zip(files, texts):
            with open(file, "w") as f:
                f.write(text)
        grids = grids_from_csv(spark, f"{tmp_path}/stations.csv", files, out)
        tables = [spark.read.parquet(f"{out}/{name}") for name in ("means", "quarantine/readings", "grids")]
        means = sorted((r.year, r.lat, round(r.temp_c, 9), r.readings) for r in tables[0].collect())
        bad = sorted((r.year, r.temp or "") for r in tables[1].collect())
        years = [sorted(r.year for r in t.select("year").distinct().collect()) for t in (grids, tables[2])]
        return means, bad, years

    line = "010010,,01,05,50.0\n"
    first = deliver(2 * line + ",,01,05,68.0\n" + 2 * "010010,,02,30,1.0\n", line, line + "010010,,01,05,\n")
    assert first == ([(1999, -30.0, 20.0, 1), (1999, 10.0, 10.0, 4), (2000, 10.0, 10.0, 2), (2001, 10.0, 10.0, 2)], [(1999, "1.0"), (1999, "1.0"), (2001, "")], [[1999, 2000, 2001]] * 2)
    second = deliver("010010,,13,01,50.0\n", "990000,,01,05,50.0\n", "")
    assert second == ([(2001, 10.0, 10.0, 2)], [(1999, "50.0"), (2001, "")], [[], [2001]])
    assert rows.value == 2 * (8 + 2)


def test_blocks_of_samples_equal_a_broadcast(spark, monkeypatch):
    """With a broadcast limit of ten rows, pairs are made in many blocks and their sums added up."""
    rng = np.random.default_rng(8)
    draw = lambda n: [(i, 2000 + i % 3, float(a), float(b), float(v)) for i, (a, b, v) in enumerate(zip(rng.uniform(-90, 90, n), rng.uniform(-180, 180, n), rng.normal(10, 9, n)))]
    rows = draw(120)
    near = [(120, 2000, rows[0][2] + 0.001, rows[0][3], 5.0), (121, 2000, rows[0][2] + 0.002, rows[0][3], 6.0)]
    samples = spark.createDataFrame(rows + near, "i int, year int, lat double, lon double, value double")
    targets = spark.createDataFrame([r[:4] for r in draw(90)] + [(90, 2000, *rows[0][2:4])], "site int, year int, lat double, lon double")

    def results():
        free = idw(targets.drop("year"), samples, ["site"])
        matched = idw(targets, samples, ["site", "year"], match_cols=["year"], power=2.0)
        pairs = distances_to_locations(targets, samples, ["site"])
        return [sorted(map(tuple, df.collect())) for df in (free, matched, pairs)]

    expected = results()
    monkeypatch.setattr(interpolate, "TARGET_BLOCK_ROWS", 9)
    monkeypatch.setattr(interpolate, "SAMPLE_BLOCK_ROWS", 13)
    spark.conf.set("isotherm.broadcast.maxRows", "10")
    try:
        got = results()
    finally:
        spark.conf.unset("isotherm.broadcast.maxRows")
    assert [len(x) for x in got] == [3 * 91, 91, 91 * 122]
    for a, b in zip(got, expected):
        assert np.allclose(np.array(a, float), np.array(b, float), rtol=1e-12)


def test_pairs_of_places_are_no_rows(spark):
    """Ten years at the same places: distances are found in tasks, and no join makes a row for each pair."""
    samples = spark.range(400).selectExpr("cast(2000 + id % 10 as int) as year", "cast(id div 10 as double) as lat", "7.0D as lon", "cast(id as double) as value")
    values = idw(spark.range(3).selectExpr("id as site", "id + 0.25D as lat", "7.0D as lon"), samples, ["site"])
    assert "NestedLoopJoin" not in values._jdf.queryExecution().toString()
    lat = np.arange(40.0)
    for r in values.collect():
        w = np.abs(lat - r.site - 0.25) ** -6
        assert r.value == pytest.approx((w * (lat * 10 + r.year - 2000)).sum() / w.sum(), rel=1e-9)
    assert values.count() == 30


def test_targets_of_one_partition_are_searched_in_many(spark, monkeypatch):
    parts = []
    store = interpolate.materialize
    monkeypatch.setattr(interpolate, "materialize", lambda df: parts.append(df.rdd.getNumPartitions()) or store(df))
    targets = spark.range(0, 900, 1, 1).selectExpr("id as site", "id % 80 + 0.5D as lat", "id / 10D as lon")
    places = spark.range(50).selectExpr("cast(id as double) as lat", "cast(id as double) as lon")
    monkeypatch.setattr(interpolate, "TARGET_BLOCK_ROWS", 50)
    assert nearest_locations(targets, places, ["site"]).count() == 900
    assert parts[1] == 18
