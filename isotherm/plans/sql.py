"""Reference SQL fragments shared by the query modules.

Each query module may carry a reference SQL constant stating, in DuckDB's
dialect over the raw tables (registered as views under their table names),
what the query returns.  Tests run both and compare.  The fragments below
are the common steps: parsed stations, typed readings and joined readings.
"""

from __future__ import annotations

# A decimal number as the library parses it (full match, after trimming).
DECIMAL_RE = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
INTEGER_RE = "[+-]?[0-9]+"


def parse_decimal_sql(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({expr}), '{DECIMAL_RE}') THEN TRY_CAST(trim({expr}) AS DOUBLE) END)"


def parse_int_sql(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({expr}), '{INTEGER_RE}') THEN TRY_CAST(trim({expr}) AS INTEGER) END)"


def date_sql(year: str, month: str, day: str) -> str:
    return (
        f"TRY_CAST(printf('%04d-%02d-%02d', {year}, {parse_int_sql(month)}, {parse_int_sql(day)}) AS DATE)"
    )


# Located stations with filled ids: stn, wban, lat, lon.
LOCATED_STATIONS_CTE = f"""
located AS (
  SELECT coalesce(stn, '-1') AS stn, coalesce(wban, '-1') AS wban,
         {parse_decimal_sql('lat')} AS lat, {parse_decimal_sql('lon')} AS lon
  FROM stations
  WHERE {parse_decimal_sql('lat')} IS NOT NULL AND {parse_decimal_sql('lon')} IS NOT NULL
)"""

# Typed readings: filled ids, year, date (null when impossible), temp_c (null when not a number).
TYPED_READINGS_CTE = f"""
typed AS (
  SELECT coalesce(stn, '-1') AS stn, coalesce(wban, '-1') AS wban, year,
         {date_sql('year', 'month', 'day')} AS date,
         ({parse_decimal_sql('temp')} - 32e0) * 5e0 / 9e0 AS temp_c,
         loaded_at
  FROM readings
)"""

# Valid readings joined to every located station row of their key.
JOINED_READINGS_CTE = f"""{LOCATED_STATIONS_CTE},
{TYPED_READINGS_CTE},
joined AS (
  SELECT t.stn, t.wban, t.year, t.date, l.lat, l.lon, t.temp_c
  FROM typed t JOIN located l ON t.stn = l.stn AND t.wban = l.wban
  WHERE t.date IS NOT NULL AND t.temp_c IS NOT NULL
)"""

# Yearly location means as samples: year, lat, lon, value.
SAMPLES_CTE = f"""{JOINED_READINGS_CTE},
samples AS (
  SELECT year, lat, lon, avg(temp_c) AS value FROM joined GROUP BY year, lat, lon
)"""


def distance_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """Great-circle meters with the cosine clamped to [-1, 1]."""
    c = (
        f"(sin(radians({lat1})) * sin(radians({lat2})) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * cos(radians({lon1} - {lon2})))"
    )
    return f"(6378100e0 * acos(CASE WHEN {c} > 1e0 THEN 1e0 WHEN {c} < -1e0 THEN -1e0 ELSE {c} END))"


def idw_sql(targets: str, target_cols: str, pair_filter: str = "TRUE") -> str:
    """IDW (power 6, 1 km snap) of ``samples`` at ``targets`` (with t_lat, t_lon), per year."""
    d = distance_sql("t.t_lat", "t.t_lon", "s.lat", "s.lon")
    return f"""
pairs AS (
  SELECT {target_cols}, s.year, s.lat, s.lon, s.value, {d} AS d
  FROM {targets} t, samples s
  WHERE {pair_filter}
),
snapped AS (
  SELECT {target_cols.replace('t.', '')}, year, arg_min(value, (lat, lon)) AS snap
  FROM pairs WHERE d < 1000 GROUP BY ALL
),
weighted AS (
  SELECT {target_cols.replace('t.', '')}, year,
         sum(CASE WHEN d >= 1000 THEN value / pow(d, 6) END) / sum(CASE WHEN d >= 1000 THEN 1e0 / pow(d, 6) END) AS w
  FROM pairs GROUP BY ALL
),
idw AS (
  SELECT w.*, coalesce(s.snap, w.w) AS value
  FROM weighted w LEFT JOIN snapped s USING ({target_cols.replace('t.', '')}, year)
)"""


# All 64,800 grid nodes and each year's grid from the samples.
GRID_NODES_CTE = """
nodes AS (
  SELECT CAST(90 - i // 360 AS INTEGER) AS grid_lat, CAST(i % 360 - 180 AS INTEGER) AS grid_lon,
         CAST(90 - i // 360 AS DOUBLE) AS t_lat, CAST(i % 360 - 180 AS DOUBLE) AS t_lon
  FROM range(64800) r(i)
)"""

GRIDS_CTE = f"""{SAMPLES_CTE},
{GRID_NODES_CTE},
{idw_sql('nodes', 't.grid_lat, t.grid_lon')},
grids AS (SELECT year, grid_lat, grid_lon, value AS temp_c FROM idw)"""
