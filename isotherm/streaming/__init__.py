"""Streaming jobs that keep means, grids and request counts current."""

from isotherm.streaming.readings_stream import (
    stream_grid_refresh,
    stream_late_readings,
    stream_station_last_seen,
    stream_tile_request_counts,
    stream_yearly_means,
)

__all__ = [
    "stream_grid_refresh",
    "stream_late_readings",
    "stream_station_last_seen",
    "stream_tile_request_counts",
    "stream_yearly_means",
]
