"""Located observations and their means.

Joined readings are valid readings matched to located stations on the
filled (stn, wban) key.  A key listed n times in the station list matches n
times, so copies weigh n times and stations sharing a location pool their
readings into one mean.

Means never need the individual joined rows: readings are first summed per
(station key, year[, month]) with map-side partial aggregation, and only
those partial sums meet the station table.  A station that delivers a third
of all rows therefore costs one partial sum per task instead of a skewed
join partition, and the join input shrinks from readings to station-years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.sums import merged_parts, sum_parts, total
from isotherm.operators.readings import valid_observations
from isotherm.operators.stations import clean_stations

# Partial-sum buckets used to find each year's top values without sorting a
# whole year in one task.
TOP_VALUE_BUCKETS = 64


def locate_temperatures(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Every valid reading joined to each located station row of its key.

    Output: stn, wban (filled), year, date, lat, lon, temp_c, loaded_at.  The
    station side is small next to readings; the planner broadcasts it when
    its estimated size allows and otherwise sort-merge joins with adaptive
    skew splitting.
    """
    obs = valid_observations(readings)
    located = clean_stations(stations)
    return obs.join(located, ["stn", "wban"], "inner").select(
        "stn", "wban", "year", "date", "lat", "lon", "temp_c", "loaded_at"
    )


def station_sums(readings: DataFrame, keys: tuple[str, ...] = ("year",)) -> DataFrame:
    """Valid readings summed per (filled station key, *keys): the parts of their total, and count."""
    obs = valid_observations(readings)
    extra = []
    if "month" in keys:
        obs = obs.withColumn("month", F.month("date"))
    for k in keys:
        extra.append(F.col(k))
    return obs.groupBy("stn", "wban", *extra).agg(*sum_parts("temp_c", "temp"), F.count(F.lit(1)).alias("readings"))


def located_sums(
    readings: DataFrame, stations: DataFrame, keys: tuple[str, ...] = ("year",), sums: DataFrame | None = None
) -> DataFrame:
    """Per-station partial sums attached to every located row of their key.

    A caller that has stored the ``station_sums`` of the readings gives them as ``sums``.
    """
    if sums is None:
        sums = station_sums(readings, keys)
    return sums.join(clean_stations(stations), ["stn", "wban"], "inner")


def location_means(
    readings: DataFrame, stations: DataFrame, keys: tuple[str, ...] = ("year",), sums: DataFrame | None = None
) -> DataFrame:
    """Mean Celsius temperature per (*keys, lat, lon) over joined readings.

    ``keys=("year",)`` gives yearly means, ``("year", "month")`` monthly
    means and ``()`` one mean per location over all years together.
    """
    joined = located_sums(readings, stations, keys, sums)
    merged = joined.groupBy(*keys, "lat", "lon").agg(*merged_parts("temp"), F.sum("readings").cast("long").alias("readings"))
    return merged.select(*keys, "lat", "lon", (total("temp") / F.col("readings")).alias("temp_c"), "readings")


def yearly_location_means(readings: DataFrame, stations: DataFrame, sums: DataFrame | None = None) -> DataFrame:
    """One row per (year, lat, lon): mean temp_c and the number of joined readings."""
    return location_means(readings, stations, ("year",), sums).select("year", "lat", "lon", "temp_c", "readings")


def monthly_location_means(readings: DataFrame, stations: DataFrame) -> DataFrame:
    return location_means(readings, stations, ("year", "month")).select(
        "year", F.col("month").cast("int").alias("month"), "lat", "lon", "temp_c", "readings"
    )


def pooled_location_means(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """One mean per location over all years, every joined reading counting."""
    return location_means(readings, stations, ()).select("lat", "lon", "temp_c", "readings")


def station_coverage(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Per year: distinct contributing station keys, distinct locations, joined readings."""
    joined = located_sums(readings, stations, ("year",))
    return joined.groupBy("year").agg(
        F.count_distinct("stn", "wban").alias("stations"),
        F.count_distinct("lat", "lon").alias("locations"),
        F.sum("readings").cast("long").alias("readings"),
    )


def samples(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Interpolation samples: (year, lat, lon, value) from the yearly means."""
    return yearly_location_means(readings, stations).select("year", "lat", "lon", F.col("temp_c").alias("value"))


def year_fingerprints(means: DataFrame) -> DataFrame:
    """(year, source): a number that changes with any of the year's ``means`` (year, lat, lon, temp_c).

    Means have equal bits however the readings are dealt to tasks, and the
    hashes are added exactly, so the same readings always give the same number.
    """
    drawn = F.xxhash64("lat", "lon", "temp_c")
    halves = [F.sum(F.shiftrightunsigned(drawn, by).bitwiseAND(F.lit(0x7FFFFFFF))) for by in (0, 31)]
    return means.groupBy("year").agg(F.xxhash64(F.count(F.lit(1)), *halves).alias("source"))


def top_value_thresholds(values: DataFrame, group: str, value: str, k: int, buckets: int = TOP_VALUE_BUCKETS) -> DataFrame:
    """Per group, the k-th largest value counting repeats (or the least value when fewer).

    Values are first counted per (group, value), then each group is split
    into hash buckets of distinct values; any value among the group's top k
    is among its bucket's top k, so a bucket keeps at most k distinct
    values.  Only those survivors, at most buckets x k per group, are ranked
    per group.  No task ever sorts a whole group.
    """
    counted = values.groupBy(group, value).agg(F.count(F.lit(1)).alias("n"))
    bucket = F.pmod(F.xxhash64(F.col(value)), F.lit(buckets))
    in_bucket = Window.partitionBy(group, "bucket").orderBy(F.col(value).desc())
    survivors = (
        counted.withColumn("bucket", bucket)
        .withColumn("above", F.sum("n").over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)))
        .where(F.coalesce(F.col("above"), F.lit(0)) < k)
        .select(group, value, "n")
    )
    in_group = Window.partitionBy(group).orderBy(F.col(value).desc())
    ranked = survivors.withColumn("above", F.sum("n").over(in_group.rowsBetween(Window.unboundedPreceding, -1)))
    return (
        ranked.where(F.coalesce(F.col("above"), F.lit(0)) < k)
        .groupBy(group)
        .agg(F.min(value).alias("threshold"))
    )


def hottest_readings(readings: DataFrame, stations: DataFrame, k: int = 10) -> DataFrame:
    """Per year, every joined reading at least as hot as the year's k-th hottest."""
    joined = locate_temperatures(readings, stations)
    thresholds = top_value_thresholds(joined.select("year", "temp_c"), "year", "temp_c", k)
    return joined.join(thresholds, "year").where(F.col("temp_c") >= F.col("threshold")).select(
        "year", "stn", "wban", "date", "lat", "lon", "temp_c"
    )
