"""Structured Streaming jobs over the reading and request logs.

Sources are Parquet folders read as streams, up to BATCH_BYTES of files at a
time, so a long log in many files takes few micro-batches; stations
and layers are static tables joined to each micro-batch.  Every query keeps
its progress and state in a checkpoint folder, so a stopped job restarts
where it left off without losing or double-counting rows.  Tables that users
read (means, last-seen keys, request counts) are kept as changes: each
micro-batch writes only the keys it changed into its own batch folder, which
makes a replayed batch idempotent, and readers take the newest row of a key.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.parse import calendar_date, fill_id, utc_date, utc_hour
from isotherm.operators import grids as grid_ops
from isotherm.operators import readings as reading_ops
from isotherm.operators.layers import layer_id
from isotherm.operators.stations import clean_stations
from isotherm.session import output_root
from isotherm.sources.sinks import read_if_exists, write_partitioned
from isotherm.sources.tables import READINGS_SCHEMA, TILE_REQUESTS_SCHEMA, read_stations, table_path

MICROS_PER_DAY = 86_400_000_000
# Every micro-batch commits all state and rewrites what it changed, so its files are counted by size.
BATCH_BYTES = 1 << 30


def stream_source(spark: SparkSession, root: str, name: str, schema, source: str | None = None) -> DataFrame:
    """A table read as a stream: ``source`` if given, else ``<root>/<name>.parquet``.

    A micro-batch takes files of up to BATCH_BYTES, or one larger file.  A single
    Parquet file is streamed from its parent folder with a file-name filter.
    """
    path = source or table_path(root, name)
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    local = path[len("file:"):] if path.startswith("file:") else path
    if os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _run(query) -> None:
    """Drain everything available, then stop."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def _paths(spark: SparkSession, name: str, output: str | None, checkpoint: str | None) -> tuple[str, str]:
    out = (output or output_root(spark)).rstrip("/")
    return f"{out}/{name}", (checkpoint or f"{out}/_checkpoints/{name}")


def _write_batch(rows: DataFrame, batch_id: int, table: str, *folders: str) -> None:
    """Add a micro-batch's rows to ``table``, in place of those that an earlier try of the batch left."""
    write_partitioned(rows.withColumn("batch", F.lit(batch_id)), table, [*folders, "batch"])


def _newest(spark: SparkSession, table: str, keys: list[str]) -> DataFrame | None:
    """The newest row of every key in a table of changes, or None where nothing is stored."""
    stored = read_if_exists(spark, table)
    if stored is None:
        return None
    values = F.struct(*(c for c in stored.columns if c not in (*keys, "batch")))
    return stored.groupBy(*keys).agg(F.max_by(values, "batch").alias("newest")).select(*keys, "newest.*")


def _changes_sink(table: str):
    """foreachBatch writer for an aggregate in update mode."""
    return lambda batch, batch_id: _write_batch(batch, batch_id, table)


def located_stream_sums(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Valid streamed readings joined to static located stations: year, lat, lon, temp_c."""
    valid = reading_ops.valid_observations(readings)
    return valid.join(clean_stations(stations), ["stn", "wban"], "inner").select(
        "year", "lat", "lon", "temp_c"
    )


def stream_yearly_means(
    spark: SparkSession, root: str, source: str | None = None, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Keep the yearly location means current while readings stream in.

    Late readings are never dropped: the state holds one sum and count per
    (year, location), which is bounded by the station list, not the log.
    Matched readings that fail validation are appended to a quarantine table
    by a second query on the same source.
    """
    table, ckpt = _paths(spark, "stream_means", output, checkpoint)
    readings = stream_source(spark, root, "readings", READINGS_SCHEMA, source)
    stations = read_stations(spark, root)
    sums = located_stream_sums(readings, stations).groupBy("year", "lat", "lon").agg(
        F.sum("temp_c").alias("temp_sum"), F.count(F.lit(1)).alias("readings")
    )
    q = sums.writeStream.outputMode("update").option("checkpointLocation", f"{ckpt}/means").foreachBatch(_changes_sink(table)).start()
    _run(q)
    keys = clean_stations(stations).select("stn", "wban").distinct()
    bad = reading_ops.typed_readings(stream_source(spark, root, "readings", READINGS_SCHEMA, source)).where(
        F.col("reason").isNotNull()
    )
    quarantine = bad.join(keys, ["stn", "wban"], "left_semi").select(
        "stn", "wban", "year", "month", "day", "temp", "loaded_at", "reason"
    )
    q2 = (
        quarantine.writeStream.format("parquet")
        .option("checkpointLocation", f"{ckpt}/quarantine")
        .option("path", f"{table}_quarantine")
        .start()
    )
    _run(q2)
    means = _newest(spark, table, ["year", "lat", "lon"])
    if means is None:
        return spark.createDataFrame([], "year int, lat double, lon double, temp_c double, readings bigint")
    return means.select(
        "year", "lat", "lon", (F.col("temp_sum") / F.col("readings")).alias("temp_c"), F.col("readings").cast("long")
    )


def stream_late_readings(
    spark: SparkSession,
    root: str,
    lateness: dt.timedelta = dt.timedelta(days=60),
    source: str | None = None,
    output: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Side output of the reading stream: rows loaded at least ``lateness`` after their day began."""
    table, ckpt = _paths(spark, "late_readings", output, checkpoint)
    readings = stream_source(spark, root, "readings", READINGS_SCHEMA, source)
    date = calendar_date("year", "month", "day")
    delay_micros = F.unix_micros(F.col("loaded_at")) - F.unix_date(F.col("date")).cast("long") * MICROS_PER_DAY
    limit = int(lateness.total_seconds() * 1_000_000)
    late = (
        readings.withColumn("date", date)
        .where(F.col("date").isNotNull())
        .withColumn("delay_micros", delay_micros)
        .where(F.col("delay_micros") >= F.lit(limit))
        .select(
            "stn", "wban", "year", "month", "day", "temp", "loaded_at",
            F.floor(F.col("delay_micros") / F.lit(MICROS_PER_DAY)).cast("int").alias("delay_days"),
        )
    )
    q = late.writeStream.format("parquet").option("checkpointLocation", ckpt).option("path", table).start()
    _run(q)
    stored = read_if_exists(spark, table)
    if stored is None:
        return spark.createDataFrame([], late.schema)
    return stored.select("stn", "wban", "year", "month", "day", "temp", "loaded_at", "delay_days")


def stream_station_last_seen(
    spark: SparkSession, root: str, source: str | None = None, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Latest real date, latest load time and row count per filled station key."""
    table, ckpt = _paths(spark, "station_last_seen", output, checkpoint)
    readings = stream_source(spark, root, "readings", READINGS_SCHEMA, source)
    keyed = readings.select(
        fill_id("stn").alias("stn"), fill_id("wban").alias("wban"), calendar_date("year", "month", "day").alias("date"), "loaded_at"
    )
    agg = keyed.groupBy("stn", "wban").agg(
        F.max("date").alias("last_date"), F.max("loaded_at").alias("last_loaded_at"), F.count(F.lit(1)).alias("rows")
    )
    q = agg.writeStream.outputMode("update").option("checkpointLocation", ckpt).foreachBatch(_changes_sink(table)).start()
    _run(q)
    latest = _newest(spark, table, ["stn", "wban"])
    if latest is None:
        return spark.createDataFrame([], "stn string, wban string, last_date date, last_loaded_at timestamp, rows bigint")
    return latest.select("stn", "wban", "last_date", "last_loaded_at", "rows")


def stream_tile_request_counts(
    spark: SparkSession, root: str, source: str | None = None, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Hourly distinct-request counts per layer id from the request log read as a stream.

    Every micro-batch stores its request ids by month and counts again the hours
    that it has requests of.  So a retry counts once and a late request still
    counts, however late it is.
    """
    table, ckpt = _paths(spark, "tile_request_counts", output, checkpoint)
    requests = stream_source(spark, root, "tile_requests", TILE_REQUESTS_SCHEMA, source)
    hour = utc_hour(F.col("requested_at")).alias("window_start")
    seen = requests.select("request_id", layer_id(F.col("layer")).alias("layer_id"), hour, F.trunc(utc_date(F.col("requested_at")), "month").alias("month"))

    def count_hours(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch.distinct(), batch_id, f"{table}_ids", "month")
        ids = read_if_exists(spark, f"{table}_ids")
        if ids is not None:
            hours = ids.where(F.col("batch") == batch_id).select("month", "window_start").distinct()
            counts = ids.join(hours, ["month", "window_start"], "left_semi").groupBy("window_start", "layer_id")
            _write_batch(counts.agg(F.count_distinct("request_id").alias("requests")), batch_id, table)

    q = seen.writeStream.option("checkpointLocation", ckpt).foreachBatch(count_hours).start()
    _run(q)
    latest = _newest(spark, table, ["window_start", "layer_id"])
    if latest is None:
        return spark.createDataFrame([], "window_start timestamp, layer_id string, requests bigint")
    return latest.select("window_start", "layer_id", "requests")


def stream_grid_refresh(
    spark: SparkSession, root: str, source: str | None = None, output: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Keep every year's grid current while readings stream in.

    Each micro-batch stores the location sums that it changed, then makes and
    replaces the grids of those years only.
    """
    table, ckpt = _paths(spark, "stream_grids", output, checkpoint)
    readings = stream_source(spark, root, "readings", READINGS_SCHEMA, source)
    sums = located_stream_sums(readings, read_stations(spark, root)).groupBy("year", "lat", "lon").agg(
        F.sum("temp_c").alias("temp_sum"), F.count(F.lit(1)).alias("readings")
    )

    def refresh(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, batch_id, f"{table}_means")
        current = _newest(spark, f"{table}_means", ["year", "lat", "lon"])
        if current is not None:
            years = spark.read.parquet(f"{table}_means").where(F.col("batch") == batch_id).select("year").distinct()
            samples = current.join(years, "year", "left_semi").select("year", "lat", "lon", (F.col("temp_sum") / F.col("readings")).alias("value"))
            write_partitioned(grid_ops.make_grids(samples), table, ["year"])

    q = sums.writeStream.outputMode("update").option("checkpointLocation", ckpt).foreachBatch(refresh).start()
    _run(q)
    stored = read_if_exists(spark, table)
    if stored is None:
        return spark.createDataFrame([], "year int, grid_lat int, grid_lon int, temp_c double")
    return stored.select("year", "grid_lat", "grid_lon", "temp_c")
