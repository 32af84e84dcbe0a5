"""Jobs that write tables and files: loading, quarantines, grids, tiles and refreshes.

Every job writes under an output folder (``output``, or the session's
``isotherm.output.dir``, or a new folder under the shared checkpoint
folder) and returns what it wrote, read back as a DataFrame.  Tables are
Parquet partitioned by year (and layer), written with dynamic partition
overwrite, so a rerun replaces only what it recomputes.  Long jobs are
resumable: they first read what is already stored and compute only the
rest.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.color import DEVIATION_SCALE, TEMPERATURE_SCALE, scale_array
from isotherm.operators import grids as grid_ops
from isotherm.operators import readings as reading_ops
from isotherm.operators import stations as station_ops
from isotherm.operators import tiles as tile_ops
from isotherm.operators.common import materialize
from isotherm.operators.layers import affected_layer_years, caption, deeper_tiles
from isotherm.operators.observations import locate_temperatures, station_sums, year_fingerprints, yearly_location_means
from isotherm.operators.rasters import encode_grouped_pngs, mean_color, with_png
from isotherm.plans.grid_queries import DEFAULT_BASELINE, deviation_grids
from isotherm.plans.map_queries import layer_grid_arrays
from isotherm.session import output_root
from isotherm.sources.png import encode_argb
from isotherm.sources.sinks import clear_years, read_if_exists, replace_years, tile_path, write_binary_files, write_partitioned
from isotherm.sources.tables import read_readings, read_readings_csv, read_stations, read_stations_csv, read_table

TILE_TABLE_KEYS = ["layer", "year", "zoom", "x", "y"]
TILE_TABLE_SCHEMA = "zoom int, x int, y int, path string, width int, height int, png binary, source long, layer string, year int"
TILES_PER_YEAR = sum(4**zoom for zoom in range(tile_ops.MAX_PYRAMID_ZOOM + 1))
# Layer years that are rendered and committed together.
YEARS_PER_COMMIT = 21
# When the maps were last published, unless the caller says otherwise.
LAST_PUBLISHED = dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)


def _out(spark: SparkSession, output: str | None) -> str:
    return (output or output_root(spark)).rstrip("/")


# --- loading -----------------------------------------------------------------


def load_stations(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write the clean station table and its quarantine; return the clean table."""
    out = _out(spark, output)
    raw = read_stations(spark, root)
    station_ops.clean_stations(raw).write.mode("overwrite").parquet(f"{out}/stations")
    station_ops.station_quarantine(raw).write.mode("overwrite").parquet(f"{out}/quarantine/stations")
    return spark.read.parquet(f"{out}/stations")


def load_readings(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write valid readings as observations partitioned by year, and quarantine the rest.

    Both tables are replaced per year, so rerunning never duplicates a year.
    """
    out = _out(spark, output)
    raw = read_readings(spark, root)
    replace_years(reading_ops.valid_observations(raw), f"{out}/observations", raw)
    replace_years(reading_ops.reading_quarantine(raw), f"{out}/quarantine/readings", raw)
    return spark.read.parquet(f"{out}/observations").select("stn", "wban", "year", "date", "temp_c", "loaded_at")


def locate_with_quarantine(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Joined readings; matched readings that fail validation go to a quarantine table."""
    out = _out(spark, output)
    readings, stations = read_readings(spark, root), read_stations(spark, root)
    keys = station_ops.clean_stations(stations).select("stn", "wban").distinct()
    bad = reading_ops.typed_readings(readings).where(F.col("reason").isNotNull())
    matched_bad = bad.join(keys, ["stn", "wban"], "left_semi")
    columns = ["stn", "wban", "year", "month", "day", "temp", "loaded_at", "reason"]
    replace_years(matched_bad.select(*columns), f"{out}/quarantine/located_readings", readings)
    return locate_temperatures(readings, stations).select("date", "lat", "lon", "temp_c")


def unmatched_with_quarantine(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The unmatched-readings report; the unmatched rows themselves are written as a quarantine table."""
    out = _out(spark, output)
    readings, stations = read_readings(spark, root), read_stations(spark, root)
    replace_years(reading_ops.unmatched_reading_rows(readings, stations), f"{out}/quarantine/unmatched", readings)
    return reading_ops.unmatched_readings(readings, stations)


def merge_deduplicated(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Upsert the de-duplicated readings into the stored table, one year partition at a time.

    Years in the new delivery are merged with what is stored for them (the
    latest load still wins); other years are untouched.  copies counts the
    rows of the latest delivery that has the key, so a repeated run changes
    nothing.
    """
    out = _out(spark, output)
    path = f"{out}/readings_deduplicated"
    incoming = reading_ops.deduplicate_readings(read_readings(spark, root))
    stored = read_if_exists(spark, path)
    if stored is not None:
        years = incoming.select("year").distinct()
        previous = stored.join(F.broadcast(years), "year", "left_semi")
        columns = ["stn", "wban", "year", "month", "day", "temp", "loaded_at", "copies"]
        expanded = previous.select(*columns, F.lit(0).alias("delivery")).unionByName(incoming.select(*columns, F.lit(1).alias("delivery")))
        best = F.max(F.struct(F.col("loaded_at"), F.col("temp").isNotNull().alias("has_temp"), F.col("temp")))
        incoming = (
            expanded.groupBy("stn", "wban", "year", "month", "day")
            .agg(best.alias("best"), F.max(F.struct("delivery", "copies"))["copies"].alias("copies"))
            .select("stn", "wban", "year", "month", "day", "best.temp", "best.loaded_at", "copies")
        )
        incoming = materialize(incoming)
    write_partitioned(incoming, path, ["year"])
    return spark.read.parquet(path).select("stn", "wban", "year", "month", "day", "temp", "loaded_at", "copies")


# --- grids -----------------------------------------------------------------


def _with_source(grids: DataFrame, means: DataFrame) -> DataFrame:
    """Grids with the fingerprint of the means that each year's was made from."""
    return grids.join(F.broadcast(year_fingerprints(means)), "year").select("year", "grid_lat", "grid_lon", "temp_c", "source")


def write_yearly_grids(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write every year's grid partitioned by year; a restart computes only what is missing or out of date.

    Beside each grid stands the fingerprint of the location means that it was
    made from.  A year is computed again when its means have changed since, and
    cleared when it has none any more.
    """
    out = _out(spark, output)
    path = f"{out}/grids"
    means = materialize(yearly_location_means(read_readings(spark, root), read_stations(spark, root)))
    pending, stored = means, read_if_exists(spark, path)
    if stored is not None and "source" in stored.columns:
        done = materialize(stored.select("year", "source").distinct())
        fresh = materialize(year_fingerprints(means).join(done, ["year", "source"], "left_anti").select("year"))
        pending = means.join(F.broadcast(fresh), "year", "left_semi")
        clear_years(stored, path, done.join(means.select("year").distinct(), "year", "left_anti"))
    grids = _with_source(grid_ops.make_grids(pending.select("year", "lat", "lon", F.col("temp_c").alias("value"))), means)
    write_partitioned(grids, path, ["year"])
    written = read_if_exists(spark, path)
    return (grids if written is None else written).select("year", "grid_lat", "grid_lon", "temp_c")


def grids_from_csv(spark: SparkSession, stations: str, readings: str | list[str], output: str | None = None) -> DataFrame:
    """From raw CSV deliveries to location means and grids, both written by year; returns the grids.

    ``stations`` is the station list and ``readings`` names the yearly files.
    Readings with an impossible date or no numeric temperature are set aside.
    The files are read twice, for the rejected rows and for the sums of the
    others.  Every row is in one of these, so both together name all years.
    """
    out = _out(spark, output)
    delivered = read_readings_csv(spark, readings)
    rejected = materialize(reading_ops.reading_quarantine(delivered))
    sums = materialize(station_sums(delivered))
    years = materialize(rejected.select("year").union(sums.select("year")).distinct())
    replace_years(rejected, f"{out}/quarantine/readings", years)
    means = materialize(yearly_location_means(delivered, read_stations_csv(spark, stations), sums))
    replace_years(means, f"{out}/means", years)
    grids = materialize(_with_source(grid_ops.make_grids(means.select("year", "lat", "lon", F.col("temp_c").alias("value"))), means))
    replace_years(grids, f"{out}/grids", years)
    return grids.select("year", "grid_lat", "grid_lon", "temp_c")


# --- tiles -----------------------------------------------------------------


def _write_tiles(spark: SparkSession, arrays: DataFrame, out: str, redo: bool = False) -> DataFrame:
    """Render the pyramid of each (layer, year) of ``arrays`` and return their rows of the tile table.

    A layer's year is done when all its tiles are stored and were made from
    the same grid and colors.  The others are rendered a few at a time; each
    group's files are in place before its part of the table is replaced, so a
    restart goes on with the first unfinished group.
    """
    arrays = materialize(arrays.withColumn("source", F.xxhash64("grid", "scale")))
    keys = arrays.select("layer", "year", "source")
    stored = read_if_exists(spark, f"{out}/tiles")
    if stored is not None and not redo:
        whole = stored.groupBy("layer", "year", "source").agg(F.countDistinct("zoom", "x", "y").alias("n")).where(F.col("n") == TILES_PER_YEAR)
        keys = keys.join(whole, ["layer", "year", "source"], "left_anti")
    pending = sorted((r["layer"], r["year"]) for r in keys.collect())  # configured layers times years
    for i in range(0, len(pending), YEARS_PER_COMMIT):
        some = spark.createDataFrame(pending[i : i + YEARS_PER_COMMIT], "layer string, year int")
        group = materialize(arrays.join(F.broadcast(some), ["layer", "year"], "left_semi"))
        rasters = tile_ops.tile_rasters(tile_ops.tile_pyramid(group.select("layer", "year")), group.drop("source"), ["layer", "year"])
        pngs = with_png(rasters).join(F.broadcast(group.select("layer", "year", "source")), ["layer", "year"])
        with_path = pngs.withColumn("path", tile_path(F.col("layer"), F.col("year"), F.col("zoom"), F.col("x"), F.col("y")))
        written = write_binary_files(with_path.withColumn("png_copy", F.col("png")), out, "path", "png_copy")
        side = F.lit(tile_ops.TILE_SIZE)
        table = written.select(*TILE_TABLE_KEYS, "path", side.alias("width"), side.alias("height"), "png", "source")
        write_partitioned(table, f"{out}/tiles", ["layer", "year"])
    if read_if_exists(spark, f"{out}/tiles") is None:
        return spark.createDataFrame([], TILE_TABLE_SCHEMA)
    table = spark.read.schema(TILE_TABLE_SCHEMA).parquet(f"{out}/tiles")
    return table.join(F.broadcast(arrays.select("layer", "year")), ["layer", "year"], "left_semi")


def _clear_tiles(spark: SparkSession, out: str, gone: DataFrame) -> None:
    """Put a clear image over every stored tile of the (layer, year) rows of ``gone``, and take them off the tile table.

    Files stay where viewers may still ask for them, but show nothing.
    """
    stored = read_if_exists(spark, f"{out}/tiles")
    if stored is None:
        return
    gone = materialize(stored.select("layer", "year").distinct().join(gone, ["layer", "year"], "left_semi"))
    clear = encode_argb(np.zeros(tile_ops.PIXELS_PER_TILE, np.int32), tile_ops.TILE_SIZE, tile_ops.TILE_SIZE)
    files = stored.join(F.broadcast(gone), ["layer", "year"], "left_semi").select("path", F.lit(clear).alias("png"))
    write_binary_files(files, out).write.format("noop").mode("overwrite").save()
    none = spark.createDataFrame([], TILE_TABLE_SCHEMA).drop("layer", "year")
    for r in gone.toLocalIterator():  # configured layers times years
        none.write.mode("overwrite").parquet(f"{out}/tiles/layer={r['layer']}/year={r['year']}")


def _clear_unlisted(spark: SparkSession, out: str, layers: DataFrame, arrays: DataFrame) -> None:
    """Clear the stored tiles of ``layers`` for years that ``arrays`` no longer has."""
    stored = read_if_exists(spark, f"{out}/tiles")
    if stored is not None:
        offered = stored.select("layer", "year").distinct().join(layers.select("layer").distinct(), "layer", "left_semi")
        _clear_tiles(spark, out, offered.join(arrays.select("layer", "year"), ["layer", "year"], "left_anti"))


def _render_layer_grids(spark: SparkSession, grids: DataFrame, value: str, layer: str, scale, out: str, redo: bool = False, whole: bool = True) -> DataFrame:
    """Render the pyramid of each grid as layer ``layer``; skip years whose tiles are up to date.

    With ``whole``, ``grids`` holds all years of the layer, and tiles of others are cleared.
    """
    arrays = materialize(grid_ops.grid_arrays(grids, value).withColumns({"layer": F.lit(layer), "scale": scale_array(scale)}))
    if whole:
        _clear_unlisted(spark, out, spark.createDataFrame([(layer,)], "layer string"), arrays)
    return _write_tiles(spark, arrays, out, redo).select(*TILE_TABLE_KEYS, "path", "width", "height")


def temperature_tiles(spark: SparkSession, root: str, output: str | None = None, redo: bool = False) -> DataFrame:
    """Render every year's temperature pyramid (zoom 0..3) to PNG files and the tile table."""
    out = _out(spark, output)
    grids = write_yearly_grids(spark, root, out)
    return _render_layer_grids(spark, grids, "temp_c", "temperatures", TEMPERATURE_SCALE, out, redo)


def deviation_tiles(
    spark: SparkSession, root: str, first: int = DEFAULT_BASELINE[0], last: int = DEFAULT_BASELINE[1], output: str | None = None
) -> DataFrame:
    """Render every year's deviation pyramid; normals and deviation grids are written as tables."""
    out = _out(spark, output)
    grids = write_yearly_grids(spark, root, out)
    normal = grid_ops.normals(grids, first, last)
    normal.write.mode("overwrite").parquet(f"{out}/normals/{first}-{last}")
    dev = deviation_grids(spark, root, first, last, grids=grids)
    dev = materialize(dev)
    replace_years(dev, f"{out}/deviations/{first}-{last}", grids)
    return _render_layer_grids(spark, dev, "deviation", "deviations", DEVIATION_SCALE, out)


def write_tiles(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write every temperature tile as a PNG file, over those of earlier runs; one row per file written.

    The list of files is kept as a new version in ``tile_files``: the files of
    its greatest version are those that show something.
    """
    out = _out(spark, output)
    tiles = temperature_tiles(spark, root, out, redo=True).select("year", "zoom", "x", "y", "path")
    earlier = read_if_exists(spark, f"{out}/tile_files")
    version = 1 if earlier is None else earlier.agg(F.max("version")).first()[0] + 1
    tiles.write.parquet(f"{out}/tile_files/version={version}")
    return spark.read.parquet(f"{out}/tile_files/version={version}")


def render_layers(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Render every configured layer and year to PNGs, the tile table and a manifest."""
    out = _out(spark, output)
    grids = write_yearly_grids(spark, root, out)
    arrays = materialize(layer_grid_arrays(spark, root, grids))
    _clear_unlisted(spark, out, read_table(spark, root, "layers"), arrays)
    manifest = _write_tiles(spark, arrays, out).select(
        *TILE_TABLE_KEYS, "path", caption(F.col("layer"), F.col("year")).alias("caption")
    )
    manifest.write.mode("overwrite").parquet(f"{out}/manifest")
    return spark.read.parquet(f"{out}/manifest")


def republish_tiles(spark: SparkSession, root: str, published: dt.datetime = LAST_PUBLISHED, output: str | None = None) -> DataFrame:
    """Rewrite the tiles of all layers that look different since ``published``, and leave all others alone.

    Only years with new valid readings, and deviations from normals over such
    years, are drawn: once from all readings and once from the older ones.
    """
    out = _out(spark, output)
    readings, stations = read_readings(spark, root), read_stations(spark, root)
    now = materialize(yearly_location_means(readings, stations))
    then = materialize(yearly_location_means(readings.where(F.col("loaded_at") < F.lit(published)), stations))
    older = then.groupBy("year").agg(F.sum("readings").alias("older"))
    grown = now.groupBy("year").agg(F.sum("readings").alias("n")).join(older, "year", "left").where("older is null or older < n")
    grown = materialize(grown.select("year"))

    def grids(means: DataFrame) -> DataFrame:
        return grid_ops.make_grids(means.select("year", "lat", "lon", F.col("temp_c").alias("value")))

    after = materialize(grids(now))
    before = after.join(grown, "year", "left_anti").unionByName(grids(then.join(grown, "year", "left_semi")))
    earlier = layer_grid_arrays(spark, root, materialize(before)).select("layer", "year", F.col("grid").alias("before"))
    affected = affected_layer_years(read_table(spark, root, "layers"), grown)
    arrays = layer_grid_arrays(spark, root, after).join(affected, ["layer", "year"], "left_semi")
    arrays = materialize(arrays.join(earlier, ["layer", "year"], "left"))

    tiles = tile_ops.tile_pyramid(arrays.select("layer", "year", F.col("before").isNull().alias("is_new")))
    changed = tile_ops.tile_rasters(tiles, arrays, ["layer", "year"]).where("changed > 0")
    path = tile_path(F.col("layer"), F.col("year"), F.col("zoom"), F.col("x"), F.col("y"))
    written = write_binary_files(with_png(changed).withColumn("path", path), out)
    written.select(*TILE_TABLE_KEYS, "is_new", F.col("changed").alias("changed_pixels")).write.mode("overwrite").parquet(f"{out}/republished")
    return spark.read.parquet(f"{out}/republished")


def render_requested_tiles(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Draw and write the tiles that viewers asked for below the stored pyramid, with their mean colors."""
    out = _out(spark, output)
    arrays = materialize(layer_grid_arrays(spark, root))
    tiles = materialize(deeper_tiles(read_table(spark, root, "tile_requests"), read_table(spark, root, "layers")))
    drawn = tile_ops.tile_rasters(tiles, arrays, ["layer", "year"]).withColumn("mean", mean_color(F.col("argb")))
    path = tile_path(F.col("layer"), F.col("year"), F.col("zoom"), F.col("x"), F.col("y"))
    written = write_binary_files(with_png(drawn).withColumn("path", path), out)
    written.select(*TILE_TABLE_KEYS, "requests", "path", "mean.*").write.mode("overwrite").parquet(f"{out}/requested")
    return spark.read.parquet(f"{out}/requested")


def refresh_year(spark: SparkSession, root: str, year: int = 2000, output: str | None = None) -> DataFrame:
    """Recompute one year's means, grid and tiles and replace them in the stored outputs.

    Only partition ``year`` of the means and grid tables and only that
    year's tile files and tile-table partition are rewritten; the readings
    scan is pruned to the year.  Rerunning gives the same stored state.  A
    year without readings is left empty in all tables, and clear images take the
    place of its old tiles.
    """
    out = _out(spark, output)
    readings = read_readings(spark, root).where(F.col("year") == year)
    means = yearly_location_means(readings, read_stations(spark, root))
    this = spark.createDataFrame([(year,)], "year int")
    means = materialize(means)
    replace_years(means, f"{out}/means", this)
    grid = materialize(_with_source(grid_ops.make_grids(means.select("year", "lat", "lon", F.col("temp_c").alias("value"))), means))
    replace_years(grid, f"{out}/grids", this)
    _render_layer_grids(spark, grid, "temp_c", "temperatures", TEMPERATURE_SCALE, out, redo=True, whole=False)
    if grid.isEmpty():
        _clear_tiles(spark, out, spark.createDataFrame([("temperatures", year)], "layer string, year int"))
    return grid.select("year", "grid_lat", "grid_lon", "temp_c")


# --- world images ----------------------------------------------------------


def write_world_images(spark: SparkSession, pixels: DataFrame, name: str, output: str | None = None) -> DataFrame:
    """Encode each year's 360 x 180 pixel rows as one PNG at target/world/<name>/<year>.png."""
    out = _out(spark, output)
    pngs = encode_grouped_pngs(pixels, ["year"], width=360, height=180)
    with_path = pngs.withColumn("path", F.format_string(f"target/world/{name}/%d.png", F.col("year")))
    written = write_binary_files(with_path.withColumn("png_copy", F.col("png")), out, "path", "png_copy")
    written.select("year", "path").write.mode("overwrite").parquet(f"{out}/world/{name}")
    return spark.read.parquet(f"{out}/world/{name}")


__all__ = [
    "deviation_tiles",
    "grids_from_csv",
    "load_readings",
    "load_stations",
    "locate_with_quarantine",
    "merge_deduplicated",
    "refresh_year",
    "render_layers",
    "render_requested_tiles",
    "republish_tiles",
    "temperature_tiles",
    "unmatched_with_quarantine",
    "write_tiles",
    "write_world_images",
    "write_yearly_grids",
]
