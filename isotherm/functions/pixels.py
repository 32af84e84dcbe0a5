"""Pixel blocks as NumPy arrays: bilinear reads of a node grid and color ramps.

Used inside Spark tasks to draw a whole tile at once.  Both functions compute
in the same order as the column expressions in ``geo`` and ``color``, so a
pixel gets the same color either way.
"""

from __future__ import annotations

import numpy as np


def read_bilinear(grid: np.ndarray, lats: np.ndarray, lons: np.ndarray) -> np.ndarray:
    """Values at every pair of a latitude and a longitude (rows: latitudes), from 180 x 360 nodes in row-major order."""
    nodes = grid.reshape(180, 360)
    north, south, west, east = np.ceil(lats), np.floor(lats), np.floor(lons), np.ceil(lons)

    left, right = ((lon + 180).astype(int) % 360 for lon in (west, east))
    fx, fy = (lons - west)[None, :], (north - lats)[:, None]

    def along(lat: np.ndarray) -> np.ndarray:
        rows = nodes.take((90 - lat).astype(int), axis=0)
        start = rows.take(left, axis=1)
        return start + fx * (rows.take(right, axis=1) - start)

    top, bottom = along(north), along(south)
    return top + fy * (bottom - top)


def ramp_argb(values: np.ndarray, thresholds: np.ndarray, channels: list[np.ndarray], alpha: int) -> np.ndarray:
    """Packed colors of values on a scale sorted by threshold; without stops, black."""
    if not len(thresholds):
        return np.full(values.shape, alpha << 24, dtype=np.int64).astype(np.int32)
    # What holds between two stops, by the number of stops at or below the value.
    low = np.maximum(np.arange(len(thresholds) + 1) - 1, 0)
    high = np.minimum(low + 1, len(thresholds) - 1)
    high[0] = 0
    place = np.searchsorted(thresholds, values, side="right")
    part = (values - thresholds[low].take(place)) / np.where(low < high, thresholds[high] - thresholds[low], 1.0).take(place)
    part[(low == high).take(place)] = 0.0
    packed = np.full(values.shape, alpha, dtype=np.uint32)
    for channel in channels:
        start, rise = channel[low].astype(float), (channel[high] - channel[low]).astype(float)
        packed = packed << np.uint32(8) | (part * rise.take(place) + start.take(place) + 0.5).astype(np.uint32)
    return packed.view(np.int32)
