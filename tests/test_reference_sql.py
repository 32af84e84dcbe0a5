"""Each query against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from isotherm.plans import climate_jobs, grid_queries, interpolation_queries, map_queries, reading_queries, request_queries, station_queries
from tests.conftest import duck

CHEAP = {
    "scan_stations": (station_queries.scan_stations, station_queries.SCAN_STATIONS_SQL),
    "scan_readings": (reading_queries.scan_readings, reading_queries.SCAN_READINGS_SQL),
    "scan_years": (reading_queries.scan_years, reading_queries.SCAN_YEARS_SQL),
    "fill_station_keys": (reading_queries.fill_station_keys, reading_queries.FILL_STATION_KEYS_SQL),
    "reading_dates": (reading_queries.reading_dates, reading_queries.READING_DATES_SQL),
    "yearly_location_means": (reading_queries.yearly_location_means, reading_queries.YEARLY_LOCATION_MEANS_SQL),
    "station_coverage": (reading_queries.station_coverage, reading_queries.STATION_COVERAGE_SQL),
    "monthly_location_means": (reading_queries.monthly_location_means, reading_queries.MONTHLY_LOCATION_MEANS_SQL),
    "location_means_pooled": (reading_queries.location_means_pooled, reading_queries.LOCATION_MEANS_POOLED_SQL),
    "reading_quality_report": (reading_queries.reading_quality_report, reading_queries.READING_QUALITY_REPORT_SQL),
    "unmatched_readings": (reading_queries.unmatched_readings, reading_queries.UNMATCHED_READINGS_SQL),
    "station_day_counts": (reading_queries.station_day_counts, reading_queries.STATION_DAY_COUNTS_SQL),
    "hottest_readings": (reading_queries.hottest_readings, reading_queries.HOTTEST_READINGS_SQL),
    "deduplicate_readings": (reading_queries.deduplicate_readings, reading_queries.DEDUPLICATE_READINGS_SQL),
    "cast_fields": (reading_queries.cast_fields, reading_queries.CAST_FIELDS_SQL),
    "to_celsius": (reading_queries.to_celsius, reading_queries.TO_CELSIUS_SQL),
    "locate_temperatures": (reading_queries.locate_temperatures, reading_queries.LOCATE_TEMPERATURES_SQL),
    "duplicate_station_keys": (station_queries.duplicate_station_keys, station_queries.DUPLICATE_STATION_KEYS_SQL),
    "shared_locations": (station_queries.shared_locations, station_queries.SHARED_LOCATIONS_SQL),
    "located_stations": (station_queries.located_stations, station_queries.LOCATED_STATIONS_SQL),
    "station_density": (station_queries.station_density, station_queries.STATION_DENSITY_SQL),
    "great_circle": (interpolation_queries.great_circle, interpolation_queries.GREAT_CIRCLE_SQL),
    "station_distances": (interpolation_queries.station_distances, interpolation_queries.STATION_DISTANCES_SQL),
    "nearest_station": (interpolation_queries.nearest_station, interpolation_queries.NEAREST_STATION_SQL),
    "snap_to_station": (interpolation_queries.snap_to_station, interpolation_queries.SNAP_TO_STATION_SQL),
    "idw_predict": (interpolation_queries.idw_predict, interpolation_queries.IDW_PREDICT_SQL),
    "clean_daily_temperatures": (climate_jobs.clean_daily_temperatures, climate_jobs.CLEAN_DAILY_TEMPERATURES_SQL),
    "idw_power_scores": (climate_jobs.idw_power_scores, climate_jobs.IDW_POWER_SCORES_SQL),
    "idw_leave_one_out": (interpolation_queries.idw_leave_one_out, interpolation_queries.IDW_LEAVE_ONE_OUT_SQL),
    "cell_corners": (grid_queries.cell_corners, grid_queries.CELL_CORNERS_SQL),
    "color_brackets": (map_queries.color_brackets, map_queries.COLOR_BRACKETS_SQL),
    "color_ramp": (map_queries.color_ramp, map_queries.COLOR_RAMP_SQL),
    "tile_location": (map_queries.tile_location, map_queries.TILE_LOCATION_SQL),
    "tile_pyramid": (map_queries.tile_pyramid, map_queries.TILE_PYRAMID_SQL),
    "clamp_years": (request_queries.clamp_years, request_queries.CLAMP_YEARS_SQL),
    "tile_urls": (request_queries.tile_urls, request_queries.TILE_URLS_SQL),
    "tile_captions": (request_queries.tile_captions, request_queries.TILE_CAPTIONS_SQL),
    "resolve_tile_requests": (request_queries.resolve_tile_requests, request_queries.RESOLVE_TILE_REQUESTS_SQL),
    "tile_popularity": (request_queries.tile_popularity, request_queries.TILE_POPULARITY_SQL),
    "layer_legend": (request_queries.layer_legend, request_queries.LAYER_LEGEND_SQL),
}

GRIDS = {
    "make_grid": (grid_queries.make_grid, grid_queries.MAKE_GRID_SQL),
    "temperature_anomaly_index": (climate_jobs.temperature_anomaly_index, climate_jobs.TEMPERATURE_ANOMALY_INDEX_SQL),
    "grid_normals": (grid_queries.grid_normals, grid_queries.GRID_NORMALS_SQL),
    "grid_deviation": (grid_queries.grid_deviation, grid_queries.GRID_DEVIATION_SQL),
    "global_mean_by_year": (grid_queries.global_mean_by_year, grid_queries.GLOBAL_MEAN_BY_YEAR_SQL),
    "latitude_band_means": (grid_queries.latitude_band_means, grid_queries.LATITUDE_BAND_MEANS_SQL),
    "extreme_grid_nodes": (grid_queries.extreme_grid_nodes, grid_queries.EXTREME_GRID_NODES_SQL),
    "grid_lookup": (grid_queries.grid_lookup, grid_queries.GRID_LOOKUP_SQL),
    "bilinear": (grid_queries.bilinear, grid_queries.BILINEAR_SQL),
    "site_deviations": (grid_queries.site_deviations, grid_queries.SITE_DEVIATIONS_SQL),
    "node_warming_trend": (grid_queries.node_warming_trend, grid_queries.NODE_WARMING_TREND_SQL),
}


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime64"):
            s = pd.to_datetime(df[c])
            text = (s.dt.tz_localize(None) if s.dt.tz is not None else s).astype("datetime64[us]").astype(str)
            df[c] = text.astype(object).where(s.notna(), None)
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(v))
    return df


def assert_same(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert len(got) == len(expected)
    expected.columns = got.columns
    got, expected = _normalize(got), _normalize(expected)
    cols = list(got.columns)
    got = got.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)
    expected = expected.sort_values(cols, na_position="first", kind="mergesort").reset_index(drop=True)
    for c in cols:
        if got[c].dtype.kind == "f" or expected[c].dtype.kind == "f":
            a = pd.to_numeric(got[c]).to_numpy(float)
            b = pd.to_numeric(expected[c]).to_numpy(float)
            assert np.allclose(a, b, rtol=1e-7, atol=1e-7, equal_nan=True), c
        elif c in ("red", "green", "blue"):
            # A blend that lies on a half goes either way with the last digit of the mean.
            off = np.abs(got[c].to_numpy() - expected[c].to_numpy())
            assert off.max() <= 1 and (off > 0).mean() < 0.001, c
        else:
            a = got[c].astype(str).to_numpy()
            b = expected[c].astype(str).to_numpy()
            assert (a == b).all(), c


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CHEAP))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    root = f"{data_dir}/{folder}"
    fn, sql = CHEAP[name]
    assert_same(fn(spark, root).toPandas(), duck(root).execute(sql).df())


@pytest.mark.parametrize("name", sorted(GRIDS))
def test_grid_query_matches_reference_sql(spark, data_dir, name):
    root = f"{data_dir}/sf0.001"
    fn, sql = GRIDS[name]
    assert_same(fn(spark, root).toPandas(), duck(root).execute(sql).df())
