"""Rendering with caller-supplied functions.

``map_tiles`` hands each (year, tile) of the pyramid, with that year's data,
to a caller's pandas function; Spark groups the rows and runs the calls in
parallel.  ``render_custom`` builds an image of any size from two column
functions, pixel index to location and location to color, so the whole
image stays a Spark plan.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators.tiles import TILE_KEYS

# Pixels of an image that one row stands for until a task unfolds it.
PIXELS_PER_RANGE = 1 << 16


def map_tiles(
    data: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    max_zoom: int = 3,
) -> DataFrame:
    """Call ``fn`` once per (year, zoom, x, y) with that year's rows of ``data``.

    ``data`` must have a ``year`` column.  ``fn`` receives a pandas frame of
    the year's rows with the tile's year, zoom, x and y as columns and
    returns rows of ``schema``.  A year's rows travel to one task, which calls
    ``fn`` for all tiles, so ``data`` should be per-year summaries (such as
    location means), not raw readings.  Call order is not defined.
    """
    places = [(zoom, x, y) for zoom in range(max_zoom + 1) for x in range(2**zoom) for y in range(2**zoom)]

    def all_tiles(year: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([fn(year.assign(**dict(zip(TILE_KEYS, place)))) for place in places], ignore_index=True)

    return data.groupBy("year").applyInPandas(all_tiles, schema)


def render_custom(
    spark: SparkSession,
    width: int,
    height: int,
    locate: Callable[[Column, Column], tuple[Column, Column]],
    measure: Callable[[Column, Column], Column],
    paint: Callable[[Column], dict[str, Column]],
    alpha: int = 255,
    keys: DataFrame | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Pixels of a width x height image: [key columns,] px, py, red, green, blue, alpha.

    The caller's location-to-color function is given in two steps:
    ``measure(lat, lon)`` gives a value and ``paint(value)`` its red, green
    and blue columns, so the value is computed once per pixel.
    ``locate(px, py)`` returns (lat, lon).  ``measure`` may read columns of
    ``keys`` (for example a year and its grid array); each key row gets an
    image.  Rows travel as ranges of pixels, which the tasks unfold, so
    neither the image nor the keys are ever broadcast.
    """
    out_keys = [k for k in keys.columns if k != "grid"] if keys is not None else []
    size = width * height
    ranges = (spark.range(1).select() if keys is None else keys).withColumn("_first", F.explode(F.sequence(F.lit(0), F.lit(size - 1), F.lit(PIXELS_PER_RANGE))))
    ranges = ranges.repartition(partitions or int(spark.conf.get("spark.sql.shuffle.partitions")))
    last = F.least(F.col("_first") + (PIXELS_PER_RANGE - 1), F.lit(size - 1))
    pixels = ranges.withColumn("_at", F.explode(F.sequence("_first", last)))
    pixels = pixels.withColumns({"px": (F.col("_at") % width).cast("int"), "py": F.expr(f"cast(_at div {width} as int)")})
    lat, lon = locate(F.col("px"), F.col("py"))
    located = pixels.withColumns({"lat": lat, "lon": lon})
    valued = located.select(*out_keys, "px", "py", measure(F.col("lat"), F.col("lon")).alias("value"))
    c = paint(F.col("value"))
    return valued.select(
        *out_keys, "px", "py", c["red"].alias("red"), c["green"].alias("green"), c["blue"].alias("blue"), F.lit(alpha).alias("alpha")
    )
