"""Station list operators: keys, locations, duplicates and density.

A station is keyed by (stn, wban) compared as exact text; a missing half is
read as "-1" so that it matches only another missing half.  A station is
located when both coordinates parse as decimal numbers; (0, 0) is a real
location and out-of-range values are kept as delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.parse import fill_id, parse_decimal


def with_parsed_coordinates(stations: DataFrame) -> DataFrame:
    """Add ``lat_deg`` and ``lon_deg``: the coordinates as numbers, or null."""
    return stations.withColumn("lat_deg", parse_decimal("lat")).withColumn("lon_deg", parse_decimal("lon"))


def located_stations(stations: DataFrame) -> DataFrame:
    """Stations whose lat and lon both parse; ids as delivered, nulls kept."""
    parsed = with_parsed_coordinates(stations)
    return parsed.where(F.col("lat_deg").isNotNull() & F.col("lon_deg").isNotNull()).select(
        "stn", "wban", F.col("lat_deg").alias("lat"), F.col("lon_deg").alias("lon")
    )


def fill_station_ids(df: DataFrame) -> DataFrame:
    """Replace missing stn and wban by "-1" (other columns unchanged)."""
    return df.withColumn("stn", fill_id("stn")).withColumn("wban", fill_id("wban"))


def clean_stations(stations: DataFrame) -> DataFrame:
    """The station table used for joins: filled ids and parsed coordinates.

    Repeated rows and keys stay: each copy multiplies the readings it matches.
    """
    return fill_station_ids(located_stations(stations))


def station_quarantine(stations: DataFrame) -> DataFrame:
    """Station rows left out of the clean table, with the reason."""
    parsed = with_parsed_coordinates(stations)
    reason = (
        F.when(F.col("lat").isNull() | F.col("lon").isNull(), F.lit("missing coordinate"))
        .when(F.col("lat_deg").isNull() | F.col("lon_deg").isNull(), F.lit("coordinate not a number"))
    )
    return parsed.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "stn", "wban", "lat", "lon", "reason"
    )


def station_locations(stations: DataFrame) -> DataFrame:
    """Distinct (lat, lon) of located stations."""
    return located_stations(stations).select("lat", "lon").distinct()


def station_location_counts(stations: DataFrame) -> DataFrame:
    """Distinct located locations with the number of distinct station keys there."""
    return (
        clean_stations(stations)
        .groupBy("lat", "lon")
        .agg(F.count_distinct("stn", "wban").alias("stations"))
    )


def duplicate_station_keys(stations: DataFrame) -> DataFrame:
    """Keys on more than one station row, with their distinct locations and exact copies."""
    parsed = with_parsed_coordinates(stations).select(
        fill_id("stn").alias("key_stn"),
        fill_id("wban").alias("key_wban"),
        "stn",
        "wban",
        "lat",
        "lon",
        "lat_deg",
        "lon_deg",
    )
    located = F.when(F.col("lat_deg").isNotNull() & F.col("lon_deg").isNotNull(), F.struct("lat_deg", "lon_deg"))
    # Null-safe distinct rows over the four delivered text columns.
    raw_row = F.struct(
        F.coalesce(F.col("stn"), F.lit("\u0000")),
        F.col("stn").isNull(),
        F.coalesce(F.col("wban"), F.lit("\u0000")),
        F.col("wban").isNull(),
        F.coalesce(F.col("lat"), F.lit("\u0000")),
        F.col("lat").isNull(),
        F.coalesce(F.col("lon"), F.lit("\u0000")),
        F.col("lon").isNull(),
    )
    grouped = parsed.groupBy("key_stn", "key_wban").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(located).alias("locations"),
        F.count_distinct(raw_row).alias("distinct_rows"),
    )
    return grouped.where(F.col("rows") > 1).select(
        F.col("key_stn").alias("stn"),
        F.col("key_wban").alias("wban"),
        "rows",
        "locations",
        (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"),
    )


def shared_locations(stations: DataFrame) -> DataFrame:
    """Locations held by at least two distinct station keys."""
    return station_location_counts(stations).where(F.col("stations") >= 2).select("lat", "lon", "stations")


def station_density(stations: DataFrame) -> DataFrame:
    """Distinct located station keys per one-degree cell (floor of lat and lon)."""
    return (
        clean_stations(stations)
        .select(
            F.floor("lat").cast("int").alias("cell_lat"),
            F.floor("lon").cast("int").alias("cell_lon"),
            "stn",
            "wban",
        )
        .groupBy("cell_lat", "cell_lon")
        .agg(F.count_distinct("stn", "wban").alias("stations"))
    )
