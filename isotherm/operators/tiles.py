"""Web-map tiles: the pyramid, pixel locations, rendering and rasters.

Tile (x, y, zoom) covers a square of the Web Mercator plane; its pixel
(px, py) sits at the north-west corner of tile (256x + px, 256y + py,
zoom + 8).  A grid tile colors each pixel with the grid interpolated
bilinearly at that corner; a station tile runs the interpolation at every
pixel directly.

Rendering keeps a tile as one row until the last moment: all tiles of a grid
meet its array of 64,800 node values in one row, and are drawn one after the
other with NumPy.  Pixel rows are unfolded from the finished tile only where a
caller wants them, and no pixel row is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.functions.color import TILE_ALPHA, Stop, scale_array
from isotherm.functions.geo import TILE_PIXEL_ZOOM, TILE_SIZE, cell_corners, pow2, tile_lat, tile_lon
from isotherm.functions.pixels import ramp_argb, read_bilinear
from isotherm.operators.common import materialize

PIXELS_PER_TILE = TILE_SIZE * TILE_SIZE
MAX_PYRAMID_ZOOM = 3
TILE_KEYS = ["zoom", "x", "y"]
# Tiles of one grid that are drawn in one call, and those that leave it at once (256 KB each).
TILES_PER_CALL = 256
TILES_PER_BATCH = 16


def with_tile_location(df: DataFrame) -> DataFrame:
    """Add lat and lon of the north-west corner of tile (zoom, x, y)."""
    return df.withColumn("lat", tile_lat(F.col("y"), F.col("zoom"))).withColumn("lon", tile_lon(F.col("x"), F.col("zoom")))


def is_pyramid_tile(max_zoom: int = MAX_PYRAMID_ZOOM) -> Column:
    """True for zoom 0..max_zoom with x and y inside 0..2^zoom - 1."""
    side = pow2(F.col("zoom")).cast("long")
    return (
        F.col("zoom").between(0, max_zoom)
        & F.col("x").between(0, side - 1)
        & F.col("y").between(0, side - 1)
    )


def tile_pyramid(keys: DataFrame, max_zoom: int = MAX_PYRAMID_ZOOM) -> DataFrame:
    """Every tile of zoom 0..max_zoom for each row of ``keys`` (85 tiles for zoom 0..3).

    Tiles are generated with ``explode`` from each key row, so no join is needed.
    """
    with_zoom = keys.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(max_zoom))))
    side = pow2(F.col("zoom")).cast("int") - 1
    with_x = with_zoom.withColumn("x", F.explode(F.sequence(F.lit(0), side)))
    return with_x.withColumn("y", F.explode(F.sequence(F.lit(0), side)))


def pixel_location(p: Column, zoom: Column, x: Column, y: Column) -> tuple[Column, Column]:
    """(lat, lon) of pixel index p (px = p mod 256, py = p div 256) of tile (zoom, x, y)."""
    px = p % TILE_SIZE
    py = (p / TILE_SIZE).cast("int")
    gx = x.cast("long") * TILE_SIZE + px
    gy = y.cast("long") * TILE_SIZE + py
    z = zoom + TILE_PIXEL_ZOOM
    return tile_lat(gy, z), tile_lon(gx, z)


def explode_pixels(tiles: DataFrame) -> DataFrame:
    """One row per tile pixel: adds p, px, py, lat and lon."""
    exploded = tiles.withColumn("p", F.explode(F.sequence(F.lit(0), F.lit(PIXELS_PER_TILE - 1))))
    lat, lon = pixel_location(F.col("p"), F.col("zoom"), F.col("x"), F.col("y"))
    return exploded.select(
        *tiles.columns,
        "p",
        (F.col("p") % TILE_SIZE).alias("px"),
        (F.col("p") / TILE_SIZE).cast("int").alias("py"),
        lat.alias("lat"),
        lon.alias("lon"),
    )


def tile_pixel_locations(tiles: DataFrame) -> DataFrame:
    """zoom, x, y, px, py, lat, lon for every pixel of the given tiles."""
    return explode_pixels(tiles.select(*TILE_KEYS)).select(*TILE_KEYS, "px", "py", "lat", "lon")


def tile_rasters(
    tiles: DataFrame,
    arrays: DataFrame,
    keys: Sequence[str] = ("year",),
    scale: Iterable[Stop] | None = None,
    alpha: int = TILE_ALPHA,
) -> DataFrame:
    """``tiles``, each drawn from the grid array of its keys, with ``argb``, its packed colors row by row.

    ``tiles`` holds keys, zoom, x, y and whatever else should stay with them.
    ``arrays`` holds keys, ``grid`` and, unless one ``scale`` serves all, the
    sorted stops in ``scale``; it should be stored, as it is read more than
    once.  With an earlier grid in ``before``, null where there was none,
    ``changed`` counts the pixels that had another color then.
    """
    compared = ["before"] if "before" in arrays.columns else []
    if scale is not None:
        arrays = arrays.withColumn("scale", scale_array(scale))
    # Layers that show the same grid are drawn together, so that it is interpolated once for all of them.
    arrays = arrays.withColumn("_same", F.xxhash64("grid", *compared))
    names = tiles.columns
    wanted = tiles.join(arrays.select(*keys, "_same", "scale"), list(keys)).select(*names, "_same", "scale")
    # One short row a grid: the number of calls for its tiles, and the keys of the array that is sent to them.
    parts = F.ceil(F.count(F.lit(1)) / F.lit(TILES_PER_CALL)).cast("int")
    shares = materialize(wanted.groupBy("_same").agg(parts.alias("_parts"), F.min(F.struct(*keys)).alias("_sent")))
    tasks = max(int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions")), shares.agg(F.sum("_parts")).first()[0] or 1)
    call = ["_same", "_part"]
    dealt = wanted.join(F.broadcast(shares), "_same").withColumn("_part", F.pmod(F.xxhash64(*TILE_KEYS), F.col("_parts")).cast("int"))
    tile = F.struct(*TILE_KEYS, F.struct(*names).alias("tile"), "scale")
    calls = dealt.repartition(tasks, *call).groupBy(*call).agg(F.sort_array(F.collect_list(tile)).alias("tiles"))
    sent = arrays.join(F.broadcast(shares), "_same").where(F.struct(*keys) == F.col("_sent"))
    sent = sent.select("_same", "grid", *compared, F.explode(F.sequence(F.lit(0), F.col("_parts") - 1)).alias("_part"))
    fields = sent.repartition(tasks, *call).groupBy(*call).agg(*(F.first(c).alias(c) for c in ("grid", *compared)))
    schema = T.StructType([*(tiles.schema[c] for c in names), T.StructField("argb", T.ArrayType(T.IntegerType()))])
    if compared:
        schema = schema.add("changed", "long")

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                nodes = [batch.column(c)[i].values for c in ("grid", *compared)]
                tiles = batch.column("tiles")[i].values
                for low in range(0, len(tiles), TILES_PER_BATCH):
                    yield _drawn(tiles[low : low + TILES_PER_BATCH], nodes, alpha, schema.names)

    return calls.join(fields, call).select("grid", *compared, "tiles").mapInArrow(draw, schema)


def _drawn(tiles: pa.StructArray, nodes: list[pa.Array | None], alpha: int, names: list[str]) -> pa.RecordBatch:
    """A few tiles of one grid with their packed colors, null where a pixel lacks a node.

    With an earlier grid behind the present one, the pixels that had another
    color are counted.
    """
    colors, changed, place, values = [], [], None, []
    for tile in tiles:
        at, stops = tuple(tile[k].as_py() for k in TILE_KEYS), tile["scale"].values
        if at != place:
            place, values = at, [_values(n, *at) for n in nodes]
        thresholds, *channels = (f.to_numpy(zero_copy_only=False) for f in stops.flatten())
        now, *old = (None if v is None else np.where(v[1], 0, ramp_argb(v[0], thresholds, channels, alpha)) for v in values)
        colors.append(pa.array(now, mask=values[0][1] if values[0][1].any() else None))
        if old:
            changed.append(PIXELS_PER_TILE if old[0] is None else int((now != old[0]).sum()))
    sizes = pa.array(np.arange(len(colors) + 1, dtype=np.int32) * PIXELS_PER_TILE)
    columns = [*tiles.field("tile").flatten(), pa.ListArray.from_arrays(sizes, pa.concat_arrays(colors))]
    return pa.RecordBatch.from_arrays([*columns, *([pa.array(changed, pa.int64())] if changed else [])], names)


def _values(nodes: pa.Array | None, zoom: int, x: int, y: int) -> tuple[np.ndarray, np.ndarray] | None:
    """The grid at every pixel's corner of a tile, row by row, and where a node is missing for it."""
    if nodes is None:
        return None
    steps, side = np.arange(TILE_SIZE), 2.0 ** (zoom + TILE_PIXEL_ZOOM)
    lats = np.degrees(np.arctan(np.sinh(np.pi * (1.0 - 2.0 * (y * TILE_SIZE + steps) / side))))
    lons = (x * TILE_SIZE + steps) / side * 360.0 - 180.0
    values = read_bilinear(nodes.to_numpy(zero_copy_only=False), lats, lons).ravel()
    return values, np.isnan(values) if nodes.null_count else np.zeros(1, bool)


def raster_pixels(rasters: DataFrame, keys: Sequence[str] = ("year",), alpha: int = TILE_ALPHA) -> DataFrame:
    """One row per pixel of each raster: keys, zoom, x, y, px, py, red, green, blue, alpha."""
    p, c = F.col("p"), F.col("color")
    return rasters.select(*keys, *TILE_KEYS, F.posexplode("argb").alias("p", "color")).select(
        *keys,
        *TILE_KEYS,
        p.bitwiseAND(F.lit(TILE_SIZE - 1)).alias("px"),
        F.shiftright(p, TILE_SIZE.bit_length() - 1).alias("py"),
        F.shiftright(c, 16).bitwiseAND(F.lit(255)).alias("red"),
        F.shiftright(c, 8).bitwiseAND(F.lit(255)).alias("green"),
        c.bitwiseAND(F.lit(255)).alias("blue"),
        F.lit(alpha).alias("alpha"),
    )


def corner_offsets(points: DataFrame, point_keys: Sequence[str]) -> DataFrame:
    """lat0, lat1, lon0, lon1 (east corner wrapped to -180) and fx, fy for each point."""
    c = cell_corners(F.col("lat"), F.col("lon"))
    return points.select(
        *point_keys,
        c["lat0"].alias("lat0"),
        c["lat1"].alias("lat1"),
        c["lon0"].alias("lon0"),
        c["lon1"].alias("lon1"),
        c["fx"].alias("fx"),
        c["fy"].alias("fy"),
    )
