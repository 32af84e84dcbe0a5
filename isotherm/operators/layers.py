"""Map layers: resolving viewer requests, addresses, captions and legends.

A layer names a palette, a kind (``absolute`` yearly temperatures or
``deviation`` from normals over a baseline) and the years it offers.  The
layer table is configuration (a handful of rows) and is broadcast after a
size check; request logs are the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.color import hex_color
from isotherm.functions.geo import pow2
from isotherm.operators.colors import effective_stops
from isotherm.operators.common import checked_small
from isotherm.operators.tiles import MAX_PYRAMID_ZOOM, is_pyramid_tile, tile_pyramid
from isotherm.sources.sinks import tile_path

MAX_LAYERS = 100_000
# The deepest zoom of the viewer.
DEEPEST_ZOOM = 19
URL_PATTERN_FORMAT = "target/%s/%d/{z}/{x}-{y}.png"


def layer_id(c: Column) -> Column:
    """A requested layer as sent, with white space trimmed and lower-cased; null stays null."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def _layers_side(layers: DataFrame) -> DataFrame:
    stored, small = checked_small(layers, MAX_LAYERS)
    return F.broadcast(stored) if small else stored


def caption(layer: Column, year: Column) -> Column:
    """The layer id with its first character upper-cased, then the year in parentheses."""
    first = F.upper(F.substring(layer, 1, 1))
    rest = F.substring(layer, 2, 1 << 30)
    return F.format_string("%s%s (%d)", first, rest, year)


def clamp_year(year: Column, lo: Column, hi: Column) -> Column:
    """The year moved into [lo, hi]; null stays null."""
    return F.when(year.isNull(), F.lit(None).cast("int")).when(year < lo, lo).when(year > hi, hi).otherwise(year)


def sorted_scales(palettes: DataFrame) -> DataFrame:
    """Per palette, its stops as an array of (threshold, red, green, blue) by threshold, then stop_no."""
    entry = F.struct(
        F.col("threshold"), F.col("stop_no"), F.col("red"), F.col("green"), F.col("blue")
    )
    return (
        palettes.groupBy("palette")
        .agg(F.array_sort(F.collect_list(entry)).alias("stops"))
        .select(
            "palette",
            F.transform(
                "stops",
                lambda s: F.struct(
                    s["threshold"].alias("threshold"), s["red"].alias("red"), s["green"].alias("green"), s["blue"].alias("blue")
                ),
            ).alias("scale"),
        )
    )


def attach_layer(requests: DataFrame, layers: DataFrame, palettes: DataFrame) -> DataFrame:
    """Each request with its layer's kind, year bounds and sorted color scale (nulls when unknown)."""
    scales = sorted_scales(palettes)
    lay = layers.join(scales, "palette", "left").select(
        F.col("layer").alias("layer_id"),
        "kind",
        "min_year",
        "max_year",
        F.coalesce(F.col("scale"), F.array().cast("array<struct<threshold:double,red:int,green:int,blue:int>>")).alias("scale"),
    )
    req = requests.select("request_id", layer_id(F.col("layer")).alias("layer_id"))
    return req.join(_layers_side(lay), "layer_id", "left").select(
        "request_id", "layer_id", "kind", "min_year", "max_year", "scale"
    )


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: a retried request is logged twice with equal values."""
    return requests.dropDuplicates(["request_id"])


def clamp_years(requests: DataFrame, layers: DataFrame) -> DataFrame:
    """Distinct requests naming a known layer, with the year moved into the layer's bounds."""
    req = distinct_requests(requests).select("request_id", layer_id(F.col("layer")).alias("layer_id"), "year")
    lay = layers.select(F.col("layer").alias("layer_id"), "min_year", "max_year")
    return req.join(_layers_side(lay), "layer_id", "inner").select(
        "request_id", "layer_id", "year", clamp_year(F.col("year"), F.col("min_year"), F.col("max_year")).alias("year_shown")
    )


def resolve_requests(requests: DataFrame, layers: DataFrame) -> DataFrame:
    """Each distinct request resolved to a layer, a year in bounds, the tile URL and caption."""
    req = distinct_requests(requests).select(
        "request_id", layer_id(F.col("layer")).alias("layer_id"), "year", "zoom", "x", "y"
    )
    lay = layers.select(F.col("layer").alias("known_layer"), "min_year", "max_year")
    joined = req.join(_layers_side(lay), req["layer_id"] == lay["known_layer"], "left")
    resolved = F.col("known_layer").isNotNull() & F.col("year").isNotNull() & is_pyramid_tile()
    shown = clamp_year(F.col("year"), F.col("min_year"), F.col("max_year"))
    return joined.select(
        "request_id",
        "layer_id",
        F.when(resolved, shown).alias("year_shown"),
        F.when(resolved, tile_path(F.col("layer_id"), shown, F.col("zoom"), F.col("x"), F.col("y"))).alias("url"),
        F.when(resolved, caption(F.col("layer_id"), shown)).alias("caption"),
        F.coalesce(resolved, F.lit(False)).alias("resolved"),
    )


def layer_years(layers: DataFrame) -> DataFrame:
    """One row per layer and year it offers (min_year..max_year)."""
    return layers.select(
        "layer", "palette", "kind", "base_from", "base_to", F.explode(F.sequence("min_year", "max_year")).alias("year")
    )


def tile_urls(layers: DataFrame) -> DataFrame:
    """The URL pattern of each layer and year, and each pyramid tile's URL."""
    tiles = tile_pyramid(layer_years(layers).select("layer", "year"))
    return tiles.select(
        "layer",
        "year",
        "zoom",
        "x",
        "y",
        F.format_string(URL_PATTERN_FORMAT, F.col("layer"), F.col("year")).alias("pattern"),
        tile_path(F.col("layer"), F.col("year"), F.col("zoom"), F.col("x"), F.col("y")).alias("url"),
    )


def tile_captions(layers: DataFrame) -> DataFrame:
    return layer_years(layers).select("layer", "year", caption(F.col("layer"), F.col("year")).alias("caption"))


def layer_legend(layers: DataFrame, palettes: DataFrame) -> DataFrame:
    """Each layer's palette stops in threshold order (then stop_no), colors as hex."""
    w = Window.partitionBy("layer").orderBy("threshold", "stop_no")
    joined = layers.select("layer", "palette").join(palettes, "palette", "inner")
    return joined.select(
        "layer",
        F.row_number().over(w).cast("int").alias("position"),
        "threshold",
        hex_color(F.col("red"), F.col("green"), F.col("blue")).alias("hex"),
    )


def valid_requests(requests: DataFrame, layers: DataFrame) -> DataFrame:
    """Distinct requests that name a known layer, have a year and address a pyramid tile."""
    req = distinct_requests(requests).select(
        "request_id", layer_id(F.col("layer")).alias("layer_id"), "year", "zoom", "x", "y"
    )
    known = layers.select(F.col("layer").alias("layer_id"))
    return req.join(_layers_side(known), "layer_id", "left_semi").where(F.col("year").isNotNull() & is_pyramid_tile())


def deeper_tiles(requests: DataFrame, layers: DataFrame, above: int = MAX_PYRAMID_ZOOM, deepest: int = DEEPEST_ZOOM) -> DataFrame:
    """Tiles below the stored pyramid that viewers asked for: layer, year, zoom, x, y and the number of requests.

    The year is moved into the layer's bounds, as for stored tiles.
    """
    side = pow2(F.col("zoom")).cast("long")
    inside = F.col("zoom").between(above + 1, deepest) & F.col("x").between(0, side - 1) & F.col("y").between(0, side - 1)
    asked = requests.where(inside & F.col("year").isNotNull())
    asked = asked.select("request_id", layer_id(F.col("layer")).alias("layer"), "year", "zoom", "x", "y").distinct()
    shown = clamp_year(F.col("year"), F.col("min_year"), F.col("max_year"))
    known = asked.join(_layers_side(layers.select("layer", "min_year", "max_year")), "layer").withColumn("year", shown)
    return known.groupBy("layer", "year", "zoom", "x", "y").agg(F.count("*").alias("requests"))


def affected_layer_years(layers: DataFrame, years: DataFrame) -> DataFrame:
    """The layers' years (layer, year) whose maps depend on readings of any of ``years``, through their baseline too."""
    baseline = F.when(F.col("kind") == "deviation", F.sequence("base_from", "base_to"))
    used = F.array_union(F.array("year"), F.coalesce(baseline, F.array().cast("array<int>")))
    needed = layer_years(layers).select("layer", F.col("year").alias("shown"), F.explode(used).alias("year"))
    return needed.join(years.select("year"), "year").select("layer", F.col("shown").alias("year")).distinct()


def tile_popularity(requests: DataFrame, layers: DataFrame, k: int = 20) -> DataFrame:
    """Per layer, the tiles with at least the k-th largest request count, ties included.

    Counts are one row per (layer, tile); a layer has at most 85 pyramid
    tiles, so ranking within a layer is bounded.
    """
    counts = valid_requests(requests, layers).groupBy("layer_id", "zoom", "x", "y").agg(
        F.count(F.lit(1)).alias("requests")
    )
    w = Window.partitionBy("layer_id").orderBy(F.col("requests").desc())
    ranked = counts.withColumn("rank", F.rank().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("layer_id", "zoom", "x", "y", "requests", "rank")


__all__ = [
    "affected_layer_years",
    "attach_layer",
    "caption",
    "clamp_year",
    "clamp_years",
    "deeper_tiles",
    "effective_stops",
    "layer_id",
    "layer_legend",
    "layer_years",
    "resolve_requests",
    "tile_captions",
    "tile_popularity",
    "tile_urls",
    "valid_requests",
]
