"""Reading operators: typing, dating, validation, quality and de-duplication.

Readings arrive as text.  A reading is valid when its month and day form a
real date in its year and its temperature parses as a decimal number; the
missing-value marker 9999.9 is a number and is kept as a value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.parse import (
    MISSING_TEMPERATURE_MARKER,
    calendar_date,
    days_in_year,
    fill_id,
    parse_decimal,
    parse_int,
    to_celsius,
)
from isotherm.operators.stations import clean_stations

REASON_BAD_DATE = "impossible date"
REASON_BAD_TEMP = "temperature not a number"


def fill_station_keys(readings: DataFrame) -> DataFrame:
    """Missing stn or wban replaced by "-1"; everything else unchanged."""
    return readings.withColumn("stn", fill_id("stn")).withColumn("wban", fill_id("wban"))


def cast_fields(readings: DataFrame) -> DataFrame:
    """month, day as ints and temp_f as a double, each null when unparsable; ok when all parse."""
    typed = readings.select(
        "stn",
        "wban",
        "year",
        parse_int("month").alias("month"),
        parse_int("day").alias("day"),
        parse_decimal("temp").alias("temp_f"),
    )
    ok = F.col("month").isNotNull() & F.col("day").isNotNull() & F.col("temp_f").isNotNull()
    return typed.withColumn("ok", ok)


def reading_dates(readings: DataFrame) -> DataFrame:
    """The calendar date of each reading, null when no such day exists."""
    return readings.select(
        "stn", "wban", "year", "month", "day", calendar_date("year", "month", "day").alias("date")
    )


def with_celsius(readings: DataFrame) -> DataFrame:
    """temp_c from the Fahrenheit text; null when temp is not a number."""
    return readings.select(
        "stn", "wban", "year", "month", "day", "temp", to_celsius(parse_decimal("temp")).alias("temp_c")
    )


def typed_readings(readings: DataFrame) -> DataFrame:
    """Filled keys plus date, temp_c and the reason a row is invalid (null when valid)."""
    date = calendar_date("year", "month", "day")
    temp_f = parse_decimal("temp")
    reason = F.when(date.isNull(), F.lit(REASON_BAD_DATE)).when(temp_f.isNull(), F.lit(REASON_BAD_TEMP))
    return readings.select(
        fill_id("stn").alias("stn"),
        fill_id("wban").alias("wban"),
        "year",
        "month",
        "day",
        "temp",
        "loaded_at",
        date.alias("date"),
        to_celsius(temp_f).alias("temp_c"),
        reason.alias("reason"),
    )


def valid_observations(readings: DataFrame) -> DataFrame:
    """Valid readings as dated Celsius observations keyed by filled station ids."""
    return (
        typed_readings(readings)
        .where(F.col("reason").isNull())
        .select("stn", "wban", "year", "date", "temp_c", "loaded_at")
    )


def reading_quarantine(readings: DataFrame) -> DataFrame:
    """Readings that fail validation, as delivered, with their reason."""
    return (
        typed_readings(readings)
        .where(F.col("reason").isNotNull())
        .select("stn", "wban", "year", "month", "day", "temp", "loaded_at", "reason")
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """One row per (filled key, year, month text, day text); the latest load wins.

    Ties on loaded_at go to the greatest temp text.  ``copies`` counts the
    key's input rows.  The winner is chosen by one hash aggregate over a
    struct ordered by (loaded_at, temp), so a hot station only grows its
    own partial aggregates and no group is ever collected.
    """
    keyed = readings.select(
        fill_id("stn").alias("stn"),
        fill_id("wban").alias("wban"),
        "year",
        "month",
        "day",
        "temp",
        "loaded_at",
    )
    best = F.max(F.struct(F.col("loaded_at"), F.col("temp").isNotNull().alias("has_temp"), F.col("temp")))
    return (
        keyed.groupBy("stn", "wban", "year", "month", "day")
        .agg(best.alias("best"), F.count(F.lit(1)).alias("copies"))
        .select(
            "stn",
            "wban",
            "year",
            "month",
            "day",
            F.col("best.temp").alias("temp"),
            F.col("best.loaded_at").alias("loaded_at"),
            "copies",
        )
    )


def station_day_counts(readings: DataFrame) -> DataFrame:
    """Rows, distinct real days and missing days per (filled key, year)."""
    dated = readings.select(
        fill_id("stn").alias("stn"),
        fill_id("wban").alias("wban"),
        "year",
        calendar_date("year", "month", "day").alias("date"),
    )
    return (
        dated.groupBy("stn", "wban", "year")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("date").alias("days"))
        .withColumn("missing_days", (days_in_year("year") - F.col("days")).cast("long"))
    )


def _station_key_status(stations: DataFrame) -> DataFrame:
    """One row per filled station key: whether any row of it is located."""
    located = F.when(
        parse_decimal("lat").isNotNull() & parse_decimal("lon").isNotNull(), F.lit(1)
    ).otherwise(F.lit(0))
    return (
        stations.select(fill_id("stn").alias("stn"), fill_id("wban").alias("wban"), located.alias("located"))
        .groupBy("stn", "wban")
        .agg(F.max("located").alias("located"))
    )


def unmatched_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Readings whose key has no located station, counted per (key, year), with the reason.

    Readings are counted per key and year before they meet the station keys,
    so the join sees one row per key and year however many readings a hot
    station delivers.
    """
    counts = (
        readings.select(fill_id("stn").alias("stn"), fill_id("wban").alias("wban"), "year")
        .groupBy("stn", "wban", "year")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    status = _station_key_status(stations)
    joined = counts.join(status, ["stn", "wban"], "left")
    return joined.where(F.col("located").isNull() | (F.col("located") == 0)).select(
        "stn",
        "wban",
        "year",
        "rows",
        F.when(F.col("located").isNull(), F.lit("unknown")).otherwise(F.lit("unlocated")).alias("reason"),
    )


def unmatched_reading_rows(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """The unmatched readings themselves, as delivered, for a quarantine table."""
    status = _station_key_status(stations).where(F.col("located") == 1).select("stn", "wban")
    keyed = readings.withColumn("key_stn", fill_id("stn")).withColumn("key_wban", fill_id("wban"))
    return keyed.join(
        status.withColumnRenamed("stn", "key_stn").withColumnRenamed("wban", "key_wban"),
        ["key_stn", "key_wban"],
        "left_anti",
    ).drop("key_stn", "key_wban")


def reading_quality_report(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per year: rows, unmatched, undated, non-numeric, marker and repeated rows."""
    located_keys = (
        clean_stations(stations).select("stn", "wban").distinct().withColumn("matched", F.lit(1))
    )
    typed = readings.select(
        "stn",
        "wban",
        "year",
        "month",
        "day",
        "temp",
        "loaded_at",
        fill_id("stn").alias("key_stn"),
        fill_id("wban").alias("key_wban"),
        calendar_date("year", "month", "day").isNull().alias("bad_date"),
        parse_decimal("temp").alias("temp_f"),
    )
    # Exact repeats over all seven columns are counted per distinct row first,
    # so the per-year totals need no second pass over the raw rows.
    per_row = typed.groupBy(
        "stn", "wban", "year", "month", "day", "temp", "loaded_at", "key_stn", "key_wban", "bad_date", "temp_f"
    ).agg(F.count(F.lit(1)).alias("n"))
    joined = per_row.join(
        located_keys.withColumnRenamed("stn", "key_stn").withColumnRenamed("wban", "key_wban"),
        ["key_stn", "key_wban"],
        "left",
    )
    n = F.col("n")
    return joined.groupBy("year").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(F.col("matched").isNull(), n).otherwise(0)).alias("unmatched_rows"),
        F.sum(F.when(F.col("bad_date"), n).otherwise(0)).alias("bad_date_rows"),
        F.sum(F.when(F.col("temp_f").isNull(), n).otherwise(0)).alias("bad_temp_rows"),
        F.sum(F.when(F.col("temp_f") == MISSING_TEMPERATURE_MARKER, n).otherwise(0)).alias("marker_rows"),
        F.sum(n - 1).alias("repeated_rows"),
    ).select(
        "year",
        F.col("rows").cast("long"),
        F.col("unmatched_rows").cast("long"),
        F.col("bad_date_rows").cast("long"),
        F.col("bad_temp_rows").cast("long"),
        F.col("marker_rows").cast("long"),
        F.col("repeated_rows").cast("long"),
    )
