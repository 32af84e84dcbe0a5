"""Spherical geometry, grid cells and Web Mercator tile numbering as columns."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sphere radius used for all distances, in meters.
EARTH_RADIUS_M = 6378100.0
# Distance under which a sample's value replaces interpolation, in meters.
SNAP_DISTANCE_M = 1000.0
# Side of a map tile in pixels, and the zoom offset of its pixels (2^8 = 256).
TILE_SIZE = 256
TILE_PIXEL_ZOOM = 8
# Grid nodes: integer latitudes 90 down to -89 and longitudes -180 to 179.
GRID_WIDTH = 360
GRID_HEIGHT = 180
GRID_NODES = GRID_WIDTH * GRID_HEIGHT


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clamp_unit(c: Column) -> Column:
    """Clamp to [-1, 1] while keeping null as null.

    ``least``/``greatest`` skip nulls, which would turn a null argument into
    1 and so into a distance of 0; ``when`` propagates the null instead.
    """
    return F.when(c > 1.0, F.lit(1.0)).when(c < -1.0, F.lit(-1.0)).otherwise(c)


def central_angle_cosine(sin_lat1, cos_lat1, lon1, sin_lat2, cos_lat2, lon2) -> Column:
    """cos of the central angle from precomputed sines and cosines of latitude."""
    dlon = F.radians(_col(lon1) - _col(lon2))
    return _col(sin_lat1) * _col(sin_lat2) + _col(cos_lat1) * _col(cos_lat2) * F.cos(dlon)


def great_circle_from_trig(sin_lat1, cos_lat1, lon1, sin_lat2, cos_lat2, lon2, radius: float = EARTH_RADIUS_M) -> Column:
    """Great-circle distance when both sides carry sin/cos of their latitude.

    Pairs are the hot loop of interpolation; precomputing the latitude terms
    once per point leaves one cosine and one arc cosine per pair.
    """
    cosine = central_angle_cosine(sin_lat1, cos_lat1, lon1, sin_lat2, cos_lat2, lon2)
    return F.lit(radius) * F.acos(clamp_unit(cosine))


def great_circle(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_M) -> Column:
    """R * acos(sin p1 sin p2 + cos p1 cos p2 cos(l1 - l2)), argument clamped.

    Equal points give 0, never NaN; a null coordinate gives null.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    return great_circle_from_trig(F.sin(p1), F.cos(p1), lon1, F.sin(p2), F.cos(p2), lon2, radius)


def with_trig(df, lat: str = "lat", prefix: str = ""):
    """Add ``<prefix>sin_lat`` and ``<prefix>cos_lat`` for later distance work."""
    phi = F.radians(F.col(lat))
    return df.withColumn(f"{prefix}sin_lat", F.sin(phi)).withColumn(f"{prefix}cos_lat", F.cos(phi))


def pow2(exponent) -> Column:
    """2^exponent as a double; exact for every integer exponent in range."""
    return F.pow(F.lit(2.0), _col(exponent).cast("double"))


def _tiles_per_side(zoom) -> Column:
    return pow2(zoom)


def tile_lon(x, zoom) -> Column:
    """Longitude of a tile's west edge: x / 2^zoom * 360 - 180."""
    return _col(x).cast("double") / _tiles_per_side(zoom) * F.lit(360.0) - F.lit(180.0)


def tile_lat(y, zoom) -> Column:
    """Latitude of a tile's north edge: degrees(atan(sinh(pi * (1 - 2y / 2^zoom))))."""
    ratio = F.lit(2.0) * _col(y).cast("double") / _tiles_per_side(zoom)
    return F.degrees(F.atan(F.sinh(F.lit(math.pi) * (F.lit(1.0) - ratio))))


def node_lon(lon: Column) -> Column:
    """A node longitude of 180 is the same meridian as -180."""
    return F.when(lon == 180, F.lit(-180)).otherwise(lon)


def cell_corners(lat, lon) -> dict[str, Column]:
    """Corners and offsets of the grid cell around a point.

    lat0/lat1 are floor/ceil of the latitude, lon0/lon1 of the longitude with
    the east corner wrapped from 180 to -180; fx = lon - lon0, fy = lat1 - lat.
    """
    lat_c, lon_c = _col(lat), _col(lon)
    lat0 = F.floor(lat_c).cast("int")
    lat1 = F.ceil(lat_c).cast("int")
    lon0 = F.floor(lon_c).cast("int")
    lon1 = F.ceil(lon_c).cast("int")
    return {
        "lat0": lat0,
        "lat1": lat1,
        "lon0": lon0,
        "lon1": node_lon(lon1),
        "fx": lon_c - lon0,
        "fy": lat1 - lat_c,
    }


def bilinear(fx, fy, d00, d01, d10, d11) -> Column:
    """Bilinear blend in the unit square.

    d00 is the north-west corner, d01 south-west, d10 north-east and d11
    south-east; ``fx`` runs east and ``fy`` runs south.
    """
    top = _col(d00) + _col(fx) * (_col(d10) - _col(d00))
    bottom = _col(d01) + _col(fx) * (_col(d11) - _col(d01))
    return top + _col(fy) * (bottom - top)


def node_index(grid_lat, grid_lon) -> Column:
    """Row-major index of a grid node: 0 at (90, -180), 64,799 at (-89, 179).

    Null when the node is not on the grid (latitude outside -89..90 or
    longitude outside -180..179).
    """
    la, lo = _col(grid_lat), _col(grid_lon)
    inside = la.between(-89, 90) & lo.between(-180, 179)
    return F.when(inside, (F.lit(90) - la) * GRID_WIDTH + (lo + 180))


def node_lat_of(index) -> Column:
    return (F.lit(90) - (_col(index) / GRID_WIDTH).cast("int")).cast("int")


def node_lon_of(index) -> Column:
    return (_col(index) % GRID_WIDTH - 180).cast("int")
