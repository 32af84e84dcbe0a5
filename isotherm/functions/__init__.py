"""Column-to-column functions: parsing, geometry, tiles and colors."""

from isotherm.functions.color import (
    DEVIATION_SCALE,
    IMAGE_ALPHA,
    TEMPERATURE_SCALE,
    TILE_ALPHA,
    hex_color,
    normalize_scale,
    pack_argb,
    ramp,
    ramp_by_name,
)
from isotherm.functions.geo import (
    EARTH_RADIUS_M,
    GRID_NODES,
    SNAP_DISTANCE_M,
    TILE_SIZE,
    bilinear,
    cell_corners,
    great_circle,
    great_circle_from_trig,
    node_index,
    tile_lat,
    tile_lon,
)
from isotherm.functions.parse import (
    calendar_date,
    days_in_year,
    fill_id,
    parse_decimal,
    parse_int,
    to_celsius,
)

__all__ = [
    "DEVIATION_SCALE",
    "EARTH_RADIUS_M",
    "GRID_NODES",
    "IMAGE_ALPHA",
    "SNAP_DISTANCE_M",
    "TEMPERATURE_SCALE",
    "TILE_ALPHA",
    "TILE_SIZE",
    "bilinear",
    "calendar_date",
    "cell_corners",
    "days_in_year",
    "fill_id",
    "great_circle",
    "great_circle_from_trig",
    "hex_color",
    "node_index",
    "normalize_scale",
    "pack_argb",
    "parse_decimal",
    "parse_int",
    "ramp",
    "ramp_by_name",
    "tile_lat",
    "tile_lon",
    "to_celsius",
]
