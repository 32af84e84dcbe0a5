"""Estimates, colors and images against plain Python over the small tables."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm.plans import custom_queries, grid_queries, interpolation_queries, map_queries, request_queries, sketch_queries
from isotherm.plans.sql import JOINED_READINGS_CTE, SAMPLES_CTE
from tests.conftest import duck

# Degrees Celsius with red, green and blue.
SCALE = [(-60, 0, 0, 0), (-50, 33, 0, 107), (-27, 255, 0, 255), (-15, 0, 0, 255), (0, 0, 255, 255), (12, 255, 255, 0), (32, 255, 0, 0), (60, 255, 255, 255)]
LAYER = "lower(trim(layer))"


@pytest.fixture()
def root(data_dir):
    return f"{data_dir}/sf0.001"


def assert_colors(rows, values):
    """Colors equal those of ``values``, but for a step where a channel lies on a half."""
    threshold, *channels = np.array(SCALE, dtype=float).T
    expected = np.floor(np.stack([np.interp(values, threshold, c) for c in channels], axis=1) + 0.5)
    off = np.abs(np.array([(r.red, r.green, r.blue) for r in rows]) - expected)
    assert len(rows) and off.max() <= 1 and off.mean() < 0.001


def test_distinct_counts_are_close(spark, root):
    con = duck(root)
    stations = dict(con.execute("SELECT year, count(DISTINCT (coalesce(stn, '-1'), coalesce(wban, '-1'))) FROM readings GROUP BY 1").fetchall())
    got = {r.year: r.stations for r in sketch_queries.approx_reporting_stations(spark, root).collect()}
    assert got.keys() == stations.keys() and all(abs(got[y] - n) <= 0.05 * n for y, n in stations.items())
    clients = {(d, l): n for d, l, n in con.execute(f"SELECT requested_at::DATE, {LAYER}, count(DISTINCT client) FROM tile_requests GROUP BY 1, 2").fetchall()}
    got = {(r.day, r.layer_id): r.clients for r in request_queries.approx_unique_clients(spark, root).collect()}
    assert got.keys() == clients.keys() and all(abs(got[k] - n) <= 0.05 * n for k, n in clients.items())


def test_popular_tiles(spark, root):
    sql = f"""WITH r AS (SELECT DISTINCT request_id, {LAYER} AS l, zoom, x, y FROM tile_requests WHERE layer IS NOT NULL),
    tiles AS (SELECT l, zoom, x, y, count(*) AS n FROM r GROUP BY ALL)
    SELECT * FROM tiles QUALIFY n >= 0.01 * sum(n) OVER (PARTITION BY l)"""
    assert {tuple(r) for r in request_queries.approx_popular_tiles(spark, root).collect()} == set(duck(root).execute(sql).fetchall())


def test_quantiles_have_about_their_rank(spark, root):
    values = duck(root).execute(f"WITH {JOINED_READINGS_CTE} SELECT year, temp_c FROM joined").df()
    for r in sketch_queries.approx_temperature_quantiles(spark, root).collect():
        of_year = np.sort(values.temp_c[values.year == r.year].to_numpy())
        for share, q in ((0.05, r.q05), (0.5, r.q50), (0.95, r.q95)):
            low, high = np.searchsorted(of_year, q - 1e-9), np.searchsorted(of_year, q + 1e-9)
            assert low < high and low - 1 - 0.01 * len(of_year) <= share * len(of_year) <= high + 1 + 0.01 * len(of_year)


def test_layers_of_requests(spark, root):
    con = duck(root)
    stops: dict = {}
    for palette, *stop in con.execute("SELECT palette, threshold, red, green, blue FROM palettes ORDER BY palette, threshold, stop_no").fetchall():
        stops.setdefault(palette, []).append(tuple(stop))
    layers = {l: (kind, low, high, stops.get(p, [])) for l, p, kind, low, high in con.execute("SELECT layer, palette, kind, min_year, max_year FROM layers").fetchall()}
    expected = [(i, l, *layers.get(l, (None,) * 4)) for i, l in con.execute(f"SELECT request_id, {LAYER} FROM tile_requests").fetchall()]
    got = [(*r[:5], None if r.scale is None else [tuple(s) for s in r.scale]) for r in request_queries.attach_layer(spark, root).collect()]
    assert sorted(map(str, got)) == sorted(map(str, expected))


def test_colors_at_sites(spark, root):
    values = interpolation_queries.idw_predict(spark, root)
    rows = interpolation_queries.color_at_points(spark, root).join(values, ["year", "site_id"]).collect()
    assert_colors(rows, [r.temp_c for r in rows])


def test_images_show_the_grid(spark, root, tmp_path):
    """With one pixel a degree, both images show every node's own color."""
    grid = {(r.grid_lon + 180, 90 - r.grid_lat): r.temp_c for r in grid_queries.make_grid(spark, root, 2000).collect()}
    world = map_queries.world_temperature_image(spark, root, str(tmp_path)).where("year = 2000").collect()
    custom = custom_queries.render_custom(spark, root, 2000, 360, 180).collect()
    for rows in (world, custom):
        assert len(rows) == 64800
        assert_colors(rows, [grid[r.px, r.py] for r in rows])


def test_tiles_without_a_grid(spark, root):
    samples = duck(root).execute(f"WITH {SAMPLES_CTE} SELECT lat, lon, value FROM samples WHERE year = 2000 ORDER BY lat, lon").fetchall()

    def value(r) -> float:
        n = 2 ** (r.zoom + 8)
        lon, lat = (256 * r.x + r.px) / n * 2 * math.pi - math.pi, math.atan(math.sinh(math.pi * (1 - 2 * (256 * r.y + r.py) / n)))
        above = below = 0.0
        for s_lat, s_lon, v in samples:
            a, b = math.radians(s_lat), math.radians(s_lon)
            d = 6378100 * math.acos(max(-1, min(1, math.sin(a) * math.sin(lat) + math.cos(a) * math.cos(lat) * math.cos(b - lon))))
            if d < 1000:
                return v
            above, below = above + v / d**6, below + 1 / d**6
        return above / below

    tiles = map_queries.station_tiles(spark, root, 2000)
    rows = tiles.where("px % 51 = 7 and py % 51 = 3").collect()
    assert len(rows) == 85 * 25
    assert_colors(rows, [value(r) for r in rows])


def test_tile_callback_gets_the_years_samples(spark, root):
    tiles = custom_queries.map_tiles(spark, root)
    counts = duck(root).execute(f"WITH {SAMPLES_CTE} SELECT year, count(*) FROM samples GROUP BY 1").fetchall()
    for zoom in (0, 3):
        got = tiles.where(F.col("zoom") == zoom).groupBy("year").agg(F.sum("samples")).collect()
        assert {tuple(r) for r in got} == set(counts)


def test_layer_pixels(spark, root):
    """A few pixels of every layer and a few years, from the stored grids and palettes by plain Python."""
    con = duck(root)
    stops: dict = {}
    for palette, *stop in con.execute("SELECT palette, threshold, red, green, blue FROM palettes ORDER BY palette, threshold, stop_no").fetchall():
        kept = stops.setdefault(palette, [])
        if not kept or kept[-1][0] < stop[0]:
            kept.append(stop)
    grids: dict = {}
    for r in grid_queries.yearly_grids(spark, root).collect():
        grids.setdefault(r.year, np.empty((180, 360)))[90 - r.grid_lat, r.grid_lon + 180] = r.temp_c
    spots = [(0, 0, 0, 3, 200), (2, 3, 1, 255, 0), (3, 5, 6, 77, 130)]
    wanted = spark.createDataFrame(spots, "zoom int, x int, y int, px int, py int")
    rows = map_queries.layer_tile_pixels(spark, root).join(F.broadcast(wanted), wanted.columns, "left_semi").collect()
    got = {(r.layer, r.year, r.zoom, r.x, r.y, r.px, r.py): (r.red, r.green, r.blue) for r in rows}
    expected = {}
    for layer, palette, kind, first, last, low, high in con.execute("SELECT layer, palette, kind, min_year, max_year, base_from, base_to FROM layers").fetchall():
        base = [g for y, g in grids.items() if kind == "deviation" and low <= y <= high]
        for year in [y for y in grids if first <= y <= last and (base or kind == "absolute")]:
            field = grids[year] - (np.mean(base, axis=0) if base else 0)
            for zoom, x, y, px, py in spots:
                side = 2 ** (zoom + 8)
                lon = (256 * x + px) / side * 360 - 180
                lat = math.degrees(math.atan(math.sinh(math.pi * (1 - 2 * (256 * y + py) / side))))
                at = lambda a, b: field[90 - a, (b + 180) % 360]
                north, south, west, east = math.ceil(lat), math.floor(lat), math.floor(lon), math.ceil(lon)
                top, bottom = (at(a, west) + (lon - west) * (at(a, east) - at(a, west)) for a in (north, south))
                value = top + (north - lat) * (bottom - top)
                threshold, *channels = np.array(stops.get(palette, [[0, 0, 0, 0]]), float).T
                expected[layer, year, zoom, x, y, px, py] = [math.floor(np.interp(value, threshold, c) + 0.5) for c in channels]
    assert got.keys() == expected.keys() and {k[0] for k in got} >= {"surface_mean", "surface_anomaly", "retired_view"}
    off = np.abs(np.array([got[k] for k in expected]) - np.array(list(expected.values())))
    assert off.max() <= 1 and off.mean() < 0.01
