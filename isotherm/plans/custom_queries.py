"""Queries built on caller-supplied functions: per-tile callbacks and custom images."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.color import TEMPERATURE_SCALE, ramp
from isotherm.operators import grids as grid_ops
from isotherm.operators.common import materialize
from isotherm.operators.render import map_tiles as run_per_tile
from isotherm.operators.render import render_custom as draw
from isotherm.plans.interpolation_queries import yearly_samples
from isotherm.plans.reading_queries import DEFAULT_YEAR

TILE_SUMMARY_SCHEMA = "year int, zoom int, x int, y int, samples bigint, mean_temp_c double"


def summarize_tile(pdf: pd.DataFrame) -> pd.DataFrame:
    """Per tile: how many of the year's samples fall inside it and their mean.

    A sample is inside tile (zoom, x, y) when its Web Mercator position lies
    in the tile's square; latitudes beyond the projection's edge are clipped.
    """
    zoom, x, y = int(pdf["zoom"].iloc[0]), int(pdf["x"].iloc[0]), int(pdf["y"].iloc[0])
    n = 2.0**zoom
    lat = np.clip(pdf["lat"].to_numpy(dtype=float), -85.05112878, 85.05112878)
    lon = pdf["lon"].to_numpy(dtype=float)
    tx = np.floor((lon + 180.0) / 360.0 * n)
    ty = np.floor((1.0 - np.arcsinh(np.tan(np.radians(lat))) / math.pi) / 2.0 * n)
    inside = (tx == x) & (ty == y)
    values = pdf["value"].to_numpy(dtype=float)[inside]
    return pd.DataFrame(
        {
            "year": [int(pdf["year"].iloc[0])],
            "zoom": [zoom],
            "x": [x],
            "y": [y],
            "samples": [int(inside.sum())],
            "mean_temp_c": [float(values.mean()) if values.size else None],
        }
    )


def map_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Call a per-tile function for every year and tile of zoom 0..3 with that year's samples."""
    return run_per_tile(yearly_samples(spark, root), summarize_tile, TILE_SUMMARY_SCHEMA)


def render_custom(spark: SparkSession, root: str, year: int = DEFAULT_YEAR, width: int = 720, height: int = 360) -> DataFrame:
    """A width x height equirectangular image of a year's grid, read bilinearly and colored.

    Pixel (px, py) sits at lat = 90 - 180 * py / height, lon = 360 * px / width - 180.
    """
    grids = grid_ops.make_grids(yearly_samples(spark, root).where(F.col("year") == year))
    arrays = materialize(grid_ops.grid_arrays(grids))

    def locate(px, py):
        return F.lit(90.0) - F.lit(180.0 / height) * py, F.lit(360.0 / width) * px - F.lit(180.0)

    def measure(lat, lon):
        return grid_ops.bilinear_from_array("grid", lat, lon)

    def paint(value):
        return ramp(value, TEMPERATURE_SCALE)

    return draw(spark, width, height, locate, measure, paint, alpha=255, keys=arrays)
