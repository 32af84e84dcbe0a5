"""Column functions against known values: distances, colors, tiles, bilinear, parsing."""

from __future__ import annotations


import pytest
import numpy as np
from pyspark.sql import functions as F

from isotherm.functions.color import TEMPERATURE_SCALE, pack_argb, ramp
from isotherm.functions.geo import bilinear, cell_corners, great_circle, tile_lat, tile_lon
from isotherm.functions.parse import calendar_date, parse_decimal, to_celsius


def one(spark, expr, schema="x int", row=(0,)):
    return spark.createDataFrame([row], schema).select(expr.alias("v")).collect()[0]["v"]


@pytest.mark.parametrize(
    "a, b, expected",
    [((1.0, 1.0), (1.0, 2.0), 111301.8901918003), ((1.0, 1.0), (10.0, 5.0), 1095342.573920593)],
)
def test_great_circle_reference_values(spark, a, b, expected):
    got = one(spark, great_circle(F.lit(a[0]), F.lit(a[1]), F.lit(b[0]), F.lit(b[1])))
    assert got == pytest.approx(expected, rel=1e-9)


def test_great_circle_same_point_and_null(spark):
    assert one(spark, great_circle(F.lit(8.0), F.lit(0.0), F.lit(8.0), F.lit(0.0))) == 0.0
    assert one(spark, great_circle(F.lit(None).cast("double"), F.lit(0.0), F.lit(8.0), F.lit(0.0))) is None


def colors(spark, stops, value):
    c = ramp(F.lit(float(value)), stops)
    row = spark.createDataFrame([(0,)], "x int").select(c["red"], c["green"], c["blue"]).collect()[0]
    return tuple(row)


def test_ramp_reference_cases(spark):
    assert colors(spark, [(0.0, 255, 0, 0), (1.977249004553591e-5, 0, 0, 255)], 0.0) == (255, 0, 0)
    assert colors(spark, [(-2147483648.0, 255, 0, 0), (0.0, 0, 0, 255)], -1610612736.0) == (191, 0, 64)


def test_ramp_temperature_scale_and_ends(spark):
    assert colors(spark, TEMPERATURE_SCALE, -70) == (0, 0, 0)
    assert colors(spark, TEMPERATURE_SCALE, 6) == (128, 255, 128)
    assert colors(spark, TEMPERATURE_SCALE, 22) == (255, 128, 0)
    assert colors(spark, TEMPERATURE_SCALE, 99) == (255, 255, 255)


def test_ramp_rounds_half_up_and_ignores_order(spark):
    assert colors(spark, [(2.0, 253, 0, 0), (0.0, 0, 0, 0)], 1.0) == (127, 0, 0)
    assert colors(spark, [], 1.0) == (0, 0, 0)
    reordered = list(reversed(TEMPERATURE_SCALE))
    for v in (-55, -3.3, 0, 17.5, 40):
        assert colors(spark, reordered, v) == colors(spark, TEMPERATURE_SCALE, v)


def test_ramp_equal_thresholds_first_wins(spark):
    assert colors(spark, [(0.0, 10, 0, 0), (0.0, 20, 0, 0)], 5.0) == (10, 0, 0)


def test_tile_location(spark):
    for (x, y, z), (lat, lon) in {
        (0, 0, 0): (85.0511287798066, -180.0),
        (1, 1, 1): (0.0, 0.0),
        (4, 2, 3): (66.51326044311186, 0.0),
    }.items():
        assert one(spark, tile_lat(F.lit(y), F.lit(z))) == pytest.approx(lat, abs=1e-12)
        assert one(spark, tile_lon(F.lit(x), F.lit(z))) == pytest.approx(lon, abs=1e-12)


@pytest.mark.parametrize(
    "fx, fy, d, expected",
    [
        (0.0, 0.0, (0, 0, 0, 0), 0.0),
        (0.1, 0.0, (0, 0, 0, -1.8777056010916598e-5), 0.0),
        (0.0, 0.1, (-1.52587890625e-5, 0, 0, 0), -1.373291015625e-5),
        (0.25, 0.5, (10, 20, 30, 40), 20.0),
    ],
)
def test_bilinear(spark, fx, fy, d, expected):
    got = one(spark, bilinear(F.lit(fx), F.lit(fy), *[F.lit(float(v)) for v in d]))
    assert got == pytest.approx(expected, abs=1e-15)


def test_cell_corners_wrap_east(spark):
    c = cell_corners(F.lit(0.0), F.lit(179.5))
    row = spark.createDataFrame([(0,)], "x int").select(*[c[k].alias(k) for k in ("lon0", "lon1", "fx")]).collect()[0]
    assert (row["lon0"], row["lon1"], row["fx"]) == (179, -180, 0.5)


def test_parsing(spark):
    values = ["+68.0", " 50.2", "77.0 ", "-0.0", "1e2", "*", "1d", "NaN", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_decimal("t")).collect()]
    assert got[:5] == [68.0, 50.2, 77.0, -0.0, 100.0]
    assert got[5:] == [None, None, None, None]
    assert one(spark, to_celsius(F.lit(212.0))) == 100.0


def test_calendar_date(spark):
    rows = [(2015, "02", "30"), (2016, "02", "29"), (2015, "04", "31"), (2015, "00", "01"), (2015, "13", "01"), (2015, "1", "7")]
    df = spark.createDataFrame(rows, "year int, month string, day string")
    got = [r[0] for r in df.select(calendar_date("year", "month", "day")).collect()]
    assert [d is None for d in got] == [True, False, True, True, True, False]


def test_pack_argb(spark):
    assert one(spark, pack_argb(F.lit(127), F.lit(255), F.lit(255), F.lit(255))) == 2**31 - 1
    assert one(spark, pack_argb(F.lit(255), F.lit(0), F.lit(0), F.lit(1))) == -(2**24) + 1


def test_pixel_colors_equal_column_ramp(spark):
    from isotherm.functions.color import DEVIATION_SCALE, normalize_scale
    from isotherm.functions.pixels import ramp_argb

    values = [-80.0, -60.0, -55.5, -27.0, -0.001, 0.0, 1e-9, 6.0, 11.999, 22.0, 59.99, 60.0, 99.0, float("nan")]
    values += [i / 7.0 - 70.0 for i in range(0, 1000, 3)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    doubled = [(1.0, 10, 20, 30), (0.0, 0, 0, 0), (1.0, 250, 250, 250)]
    for scale in (TEMPERATURE_SCALE, DEVIATION_SCALE, doubled, [(5.0, 1, 2, 3)], []):
        expected = ramp(F.col("v"), scale)
        rows = df.orderBy("i").select(expected["red"], expected["green"], expected["blue"]).collect()
        stops = np.array(normalize_scale(scale), dtype=float).reshape(-1, 4)
        argb = ramp_argb(np.array(values), stops[:, 0], [stops[:, i] for i in (1, 2, 3)], 127)
        assert [tuple(r) for r in rows] == [(c >> 16 & 255, c >> 8 & 255, c & 255) for c in argb.tolist()]
        assert {c >> 24 for c in argb.tolist()} == {127}


def test_a_date_parses_each_of_its_texts_once(spark):
    df = spark.createDataFrame([(2000, "02", "29")], "year int, month string, day string")
    dated = df.repartition(1).where(calendar_date("year", "month", "day").isNotNull())
    plan = dated._jdf.queryExecution().optimizedPlan().toString()
    assert [plan.count(f"RLIKE(trim({text}#") for text in ("month", "day")] == [1, 1]
