"""Readers for the input tables, with fixed schemas.

Stations and readings arrive as text, exactly as delivered: the schema is
declared at the scan so that nothing is inferred, trimmed or converted on
the way in.  Typing happens later, in the operators, where bad values can
be counted and quarantined instead of silently nulled by the reader.

Tables may be Parquet files or folders (``<root>/<name>.parquet``); the raw
delivery format, headerless CSV with one file per year, is read by
``read_stations_csv`` and ``read_readings_csv``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("stn", T.StringType()),
        T.StructField("wban", T.StringType()),
        T.StructField("lat", T.StringType()),
        T.StructField("lon", T.StringType()),
    ]
)

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("stn", T.StringType()),
        T.StructField("wban", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("temp", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Columns of one raw yearly CSV file, in file order (the year is in the file name).
READINGS_CSV_SCHEMA = T.StructType(
    [
        T.StructField("stn", T.StringType()),
        T.StructField("wban", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("temp", T.StringType()),
    ]
)

SITES_SCHEMA = T.StructType(
    [
        T.StructField("site_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

TILE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("client", T.StringType()),
        T.StructField("layer", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("zoom", T.IntegerType()),
        T.StructField("x", T.IntegerType()),
        T.StructField("y", T.IntegerType()),
    ]
)

PALETTES_SCHEMA = T.StructType(
    [
        T.StructField("palette", T.StringType()),
        T.StructField("stop_no", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("red", T.IntegerType()),
        T.StructField("green", T.IntegerType()),
        T.StructField("blue", T.IntegerType()),
    ]
)

LAYERS_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("palette", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("min_year", T.IntegerType()),
        T.StructField("max_year", T.IntegerType()),
        T.StructField("base_from", T.IntegerType()),
        T.StructField("base_to", T.IntegerType()),
    ]
)

SCHEMAS = {
    "stations": STATIONS_SCHEMA,
    "readings": READINGS_SCHEMA,
    "sites": SITES_SCHEMA,
    "tile_requests": TILE_REQUESTS_SCHEMA,
    "palettes": PALETTES_SCHEMA,
    "layers": LAYERS_SCHEMA,
}

# Years the raw delivery covers, one file per year.
FIRST_YEAR = 1975
LAST_YEAR = 2015


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_stations(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "stations")


def read_readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "readings")


def read_year(spark: SparkSession, root: str, year: int) -> DataFrame:
    """One year's readings; the filter reaches the Parquet scan."""
    return (
        read_readings(spark, root)
        .where(F.col("year") == F.lit(year))
        .select("stn", "wban", "year", "month", "day", "temp")
    )


def read_years(spark: SparkSession, root: str, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """All readings of years first..last in one scan."""
    return (
        read_readings(spark, root)
        .where(F.col("year").between(first, last))
        .select("stn", "wban", "year", "month", "day", "temp")
    )


def read_stations_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headerless station list: stn, wban, lat, lon, all as text.

    Empty fields become null; quoting follows standard CSV.
    """
    return spark.read.schema(STATIONS_SCHEMA).option("escape", '"').csv(path)


def read_readings_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Headerless yearly reading files (or folders of part files) named ``<year>.csv`` in one scan.

    The result has the columns of the readings table: the year comes from the
    file name, and the load time, which a delivery lacks, is null.
    """
    return (
        spark.read.schema(READINGS_CSV_SCHEMA)
        .option("escape", '"')
        .csv(paths)
        .select(
            "stn",
            "wban",
            F.regexp_extract(F.col("_metadata.file_path"), r"/([0-9]{4})[.]csv(/[^/]*)?$", 1).cast("int").alias("year"),
            "month",
            "day",
            "temp",
            F.lit(None).cast("timestamp").alias("loaded_at"),
        )
    )
