"""Color scales as column expressions.

A scale is a list of stops (threshold, red, green, blue) in any order.  For a
value v the low stop is the one with the greatest threshold <= v and the high
stop the one with the least threshold > v; among stops with equal thresholds
the first listed wins.  Between two stops each channel blends linearly and
rounds half up; beyond the ends the end color applies; an empty scale gives
black.  A NaN value takes the top color, a null value gives null.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Stop = tuple[float, int, int, int]

# The temperature scale, degrees Celsius to (red, green, blue).
TEMPERATURE_SCALE: list[Stop] = [
    (-60.0, 0, 0, 0),
    (-50.0, 33, 0, 107),
    (-27.0, 255, 0, 255),
    (-15.0, 0, 0, 255),
    (0.0, 0, 255, 255),
    (12.0, 255, 255, 0),
    (32.0, 255, 0, 0),
    (60.0, 255, 255, 255),
]

# The deviation scale, degrees Celsius from normal to (red, green, blue).
DEVIATION_SCALE: list[Stop] = [
    (-7.0, 0, 0, 255),
    (-2.0, 0, 255, 255),
    (0.0, 255, 255, 255),
    (2.0, 255, 255, 0),
    (4.0, 255, 0, 0),
    (7.0, 0, 0, 0),
]

# Alpha of tile pixels and of world images.
TILE_ALPHA = 127
IMAGE_ALPHA = 255


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_scale(stops: Iterable[Stop]) -> list[Stop]:
    """Sort by threshold and keep the first stop of each threshold."""
    ordered = sorted(enumerate(stops), key=lambda item: (float(item[1][0]), item[0]))
    result: list[Stop] = []
    for _, (t, r, g, b) in ordered:
        if result and result[-1][0] == float(t):
            continue
        result.append((float(t), int(r), int(g), int(b)))
    return result


def blend_channel(value: Column, t_lo, c_lo, t_hi, c_hi) -> Column:
    """floor(a * (c_hi - c_lo) + c_lo + 0.5) with a = (v - t_lo) / (t_hi - t_lo)."""
    a = (value - _lit(t_lo)) / (_lit(t_hi) - _lit(t_lo))
    return F.floor(a * (_lit(c_hi) - _lit(c_lo)).cast("double") + _lit(c_lo) + F.lit(0.5)).cast("int")


def _lit(x) -> Column:
    if isinstance(x, Column):
        return x
    return F.lit(float(x)) if isinstance(x, float) else F.lit(x)


def _channel_expr(value: Column, scale: Sequence[Stop], channel: int) -> Column:
    """One channel of the ramp as a ``when`` chain over the sorted stops."""
    if not scale:
        return F.lit(0)
    expr = F.when(value < scale[0][0], F.lit(scale[0][channel]))
    for lo, hi in zip(scale, scale[1:]):
        expr = expr.when(value < hi[0], blend_channel(value, lo[0], lo[channel], hi[0], hi[channel]))
    return expr.otherwise(F.lit(scale[-1][channel]))


def ramp(value, stops: Iterable[Stop]) -> dict[str, Column]:
    """Red, green and blue columns for a value on a fixed scale."""
    v = _col(value)
    scale = normalize_scale(stops)
    return {
        name: F.when(v.isNotNull(), _channel_expr(v, scale, idx))
        for idx, name in ((1, "red"), (2, "green"), (3, "blue"))
    }


def ramp_by_name(value, name_col, scales: dict[str, Iterable[Stop]]) -> dict[str, Column]:
    """Ramp with a per-row scale chosen by name; unknown or empty scales give black."""
    v, name = _col(value), _col(name_col)
    normalized = {k: normalize_scale(s) for k, s in scales.items()}
    out = {}
    for idx, channel in ((1, "red"), (2, "green"), (3, "blue")):
        expr = None
        for key, scale in normalized.items():
            branch = _channel_expr(v, scale, idx)
            expr = F.when(name == key, branch) if expr is None else expr.when(name == key, branch)
        expr = F.lit(0) if expr is None else expr.otherwise(F.lit(0))
        out[channel] = F.when(v.isNotNull(), expr)
    return out


def scale_array(stops: Iterable[Stop]) -> Column:
    """A fixed scale as a constant array of its sorted stops."""
    fields = ("threshold", "red", "green", "blue")
    rows = [F.struct(*(F.lit(v).alias(name) for name, v in zip(fields, stop))) for stop in normalize_scale(stops)]
    return F.array(*rows).cast("array<struct<threshold:double,red:int,green:int,blue:int>>")


def pack_argb(alpha, red, green, blue) -> Column:
    """alpha * 2^24 + red * 2^16 + green * 2^8 + blue as a 32-bit int (two's complement).

    Built from int shifts and ORs only, so each channel is referenced once
    and an alpha of 128 or more wraps to a negative int instead of
    overflowing.
    """
    return (
        F.shiftleft(_lit(alpha).cast("int"), 24)
        .bitwiseOR(F.shiftleft(_col(red).cast("int"), 16))
        .bitwiseOR(F.shiftleft(_col(green).cast("int"), 8))
        .bitwiseOR(_col(blue).cast("int"))
    )


def hex_color(red, green, blue) -> Column:
    """'#rrggbb' in lower-case hex."""
    return F.format_string("#%02x%02x%02x", _col(red), _col(green), _col(blue))
