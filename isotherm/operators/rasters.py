"""PNG images from finished tiles, or from colored pixel rows that may be spread over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.functions.color import pack_argb
from isotherm.functions.geo import TILE_SIZE
from isotherm.sources.png import encode_argb


def _packed(pixels: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    p = F.col("py") * width + F.col("px")
    return pixels.select(
        *keys, p.alias("p"), pack_argb(F.col("alpha"), F.col("red"), F.col("green"), F.col("blue")).alias("argb")
    )


def _key_fields(df: DataFrame, keys: Sequence[str]) -> list[T.StructField]:
    return [df.schema[k] for k in keys]


def with_png(rasters: DataFrame, width: int = TILE_SIZE, height: int = TILE_SIZE) -> DataFrame:
    """Replace ``argb``, an image's packed colors, by ``png``, its RGBA PNG bytes; pixels without a color are clear."""

    @F.pandas_udf("binary")
    def encode(images: pd.Series) -> pd.Series:
        return images.map(lambda argb: encode_argb(np.nan_to_num(argb), width, height))

    return rasters.withColumn("png", encode("argb")).drop("argb")


def mean_color(argb: Column) -> Column:
    """The mean of each channel (red, green, blue) over an image's packed colors."""

    @F.pandas_udf("red double, green double, blue double")
    def means(images: pd.Series) -> pd.DataFrame:
        channels = [[np.mean(image.astype(np.int64) >> shift & 255) for shift in (16, 8, 0)] for image in images]
        return pd.DataFrame(channels, columns=["red", "green", "blue"])

    return means(argb)


def encode_grouped_pngs(pixels: DataFrame, keys: Sequence[str], width: int, height: int) -> DataFrame:
    """PNG bytes per image when pixel rows may be spread over tasks (groups them first)."""
    packed = _packed(pixels, keys, width)
    n = width * height
    key_list = list(keys)

    def encode(pdf: pd.DataFrame) -> pd.DataFrame:
        image = np.zeros(n, dtype=np.int64)
        image[pdf["p"].to_numpy()] = pdf["argb"].to_numpy(dtype=np.int64)
        row = {k: [pdf[k].iloc[0]] for k in key_list}
        row["png"] = [encode_argb(image, width, height)]
        return pd.DataFrame(row)

    schema = T.StructType(_key_fields(packed, keys) + [T.StructField("png", T.BinaryType())])
    return packed.groupBy(*keys).applyInPandas(encode, schema)
