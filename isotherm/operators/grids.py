"""The one-degree temperature grid and everything derived from it.

A grid has one value per node: integer latitude -89..90 and longitude
-180..179, 64,800 nodes per year.  Nodes are numbered row-major from the
north-west corner (index = (90 - lat) * 360 + lon + 180), which is also the
pixel order of a 360 x 180 world image.

A year's grid is a fixed-size table (64,800 rows) whatever the volume of
readings, so per-year windows over nodes and per-year arrays of node values
are bounded by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions.geo import GRID_NODES, GRID_WIDTH, bilinear, cell_corners, node_index, node_lon
from isotherm.functions.sums import sum_parts, total
from isotherm.operators.common import checked_small
from isotherm.operators.interpolate import DEFAULT_POWER, idw

# Grid arrays (one per year and layer, about 0.5 MB each) that may be broadcast;
# their number is bounded by configured layers times years, not by data volume.
MAX_BROADCAST_GRIDS = 256

GRID_COLUMNS = ["year", "grid_lat", "grid_lon", "temp_c"]


def world_lattice(spark: SparkSession, partitions: int | None = None) -> DataFrame:
    """All 64,800 nodes: idx, grid_lat (90 down to -89) and grid_lon (-180 to 179)."""
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    idx = F.col("id").cast("int")
    return spark.range(0, GRID_NODES, 1, n).select(
        idx.alias("idx"),
        (F.lit(90) - F.floor(idx / GRID_WIDTH)).cast("int").alias("grid_lat"),
        (idx % GRID_WIDTH - 180).cast("int").alias("grid_lon"),
    )


def make_grids(samples: DataFrame, power: float = DEFAULT_POWER, partitions: int | None = None) -> DataFrame:
    """IDW of each year's samples at every node: year, grid_lat, grid_lon, temp_c.

    Years without samples give no rows.  Every year's nodes end up in one
    task, so tables stored by year get one file a year.
    """
    spark = samples.sparkSession
    nodes = world_lattice(spark, partitions).select(
        "idx", F.col("grid_lat").cast("double").alias("lat"), F.col("grid_lon").cast("double").alias("lon")
    )
    values = idw(nodes, samples, target_keys=["idx"], group_cols=["year"], power=power)
    return values.select(
        "year",
        (F.lit(90) - F.floor(F.col("idx") / GRID_WIDTH)).cast("int").alias("grid_lat"),
        (F.col("idx") % GRID_WIDTH - 180).cast("int").alias("grid_lon"),
        F.col("value").alias("temp_c"),
    ).repartition("year")


def normals(grids: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Per node, the unweighted mean of the yearly grids over first..last and how many years."""
    base = grids.where(F.col("year").between(first_year, last_year))
    return mean_grid(base, []).select("grid_lat", "grid_lon", "temp_c", "years")


def mean_grid(grids: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and node, the mean temp_c and the number of years; equal bits with any number of tasks."""
    sums = grids.groupBy(*keys, "grid_lat", "grid_lon").agg(*sum_parts("temp_c", "temp"), F.count(F.lit(1)).cast("int").alias("years"))
    return sums.withColumn("temp_c", total("temp") / F.col("years"))


def deviations(grids: DataFrame, normal_grid: DataFrame) -> DataFrame:
    """Each year's grid minus the normals, node by node: year, grid_lat, grid_lon, deviation.

    Normals are one row per node (at most 64,800), so they are broadcast.
    """
    n = normal_grid.select("grid_lat", "grid_lon", F.col("temp_c").alias("normal"))
    return grids.join(F.broadcast(n), ["grid_lat", "grid_lon"]).select(
        "year", "grid_lat", "grid_lon", (F.col("temp_c") - F.col("normal")).alias("deviation")
    )


def year_over_year(grids: DataFrame) -> DataFrame:
    """g(Y) - g(Y - 1) at every node where both years have grids."""
    prev = grids.select(
        (F.col("year") + 1).alias("year"), "grid_lat", "grid_lon", F.col("temp_c").alias("prev")
    )
    return grids.join(prev, ["year", "grid_lat", "grid_lon"]).select(
        "year", "grid_lat", "grid_lon", (F.col("temp_c") - F.col("prev")).alias("change")
    )


def warming_trend(grids: DataFrame) -> DataFrame:
    """Least-squares slope of temp_c against year per node, over nodes with two or more years.

    ``regr_slope`` keeps running co-moments, so it is a hash aggregate with
    map-side partial results and stays accurate for years near 2000.
    """
    per_node = grids.groupBy("grid_lat", "grid_lon").agg(
        F.regr_slope(F.col("temp_c"), F.col("year").cast("double")).alias("slope"),
        F.count(F.lit(1)).alias("n"),
    )
    return per_node.where(F.col("n") >= 2).select("grid_lat", "grid_lon", "slope", F.col("n").cast("int").alias("years"))


def area_weighted_means(grids: DataFrame) -> DataFrame:
    """Per year, sum(g * cos(lat)) / sum(cos(lat)) over the nodes."""
    w = F.cos(F.radians(F.col("grid_lat").cast("double")))
    return grids.groupBy("year").agg((F.sum(F.col("temp_c") * w) / F.sum(w)).alias("temp_c"))


def latitude_bands(grids: DataFrame, width: int = 10) -> DataFrame:
    """Per year and band (width * floor(lat / width)): mean grid value and node count."""
    band = (F.lit(width) * F.floor(F.col("grid_lat") / F.lit(width))).cast("int")
    return grids.groupBy("year", band.alias("band")).agg(
        F.avg("temp_c").alias("temp_c"), F.count(F.lit(1)).alias("nodes")
    )


def extreme_nodes(grids: DataFrame, k: int = 10) -> DataFrame:
    """Per year, nodes at least as warm as the k-th warmest and at most as cold as the k-th coldest.

    rank = 1 + the number of the year's nodes strictly warmer (or colder).
    A year holds exactly 64,800 nodes, so ranking within a year is bounded.
    """
    warm = Window.partitionBy("year").orderBy(F.col("temp_c").desc())
    cold = Window.partitionBy("year").orderBy(F.col("temp_c").asc())
    ranked = grids.select(
        "year",
        "grid_lat",
        "grid_lon",
        "temp_c",
        F.rank().over(warm).alias("warm_rank"),
        F.rank().over(cold).alias("cold_rank"),
    )
    # rank() counts strictly better rows plus one, the same for all tied rows,
    # so "at least the k-th largest value" is rank <= k.
    warmest = ranked.where(F.col("warm_rank") <= k).select(
        "year", F.lit("warmest").alias("kind"), "grid_lat", "grid_lon", "temp_c", F.col("warm_rank").alias("rank")
    )
    coldest = ranked.where(F.col("cold_rank") <= k).select(
        "year", F.lit("coldest").alias("kind"), "grid_lat", "grid_lon", "temp_c", F.col("cold_rank").alias("rank")
    )
    return warmest.unionByName(coldest).withColumn("rank", F.col("rank").cast("int"))


def rolling_normals(grids: DataFrame, window_years: int) -> DataFrame:
    """Per node and year Y, the mean of the grids of Y - N..Y - 1 and Y's deviation from it.

    Each year's grid is fanned out to the N following years and summed per
    (node, target year), which is a hash aggregate over N copies of the grid
    instead of a per-node window that would need every year of a node in one
    sorted group.
    """
    if window_years < 1:
        raise ValueError("the window must cover at least one year")
    offsets = F.sequence(F.lit(1), F.lit(window_years))
    fanned = grids.select(
        F.col("year").alias("source_year"), F.explode(offsets).alias("offset"), "grid_lat", "grid_lon", F.col("temp_c").alias("past")
    ).select((F.col("source_year") + F.col("offset")).alias("year"), "grid_lat", "grid_lon", "past")
    past = fanned.groupBy("year", "grid_lat", "grid_lon").agg(
        F.avg("past").alias("normal"), F.count(F.lit(1)).cast("int").alias("years")
    )
    return grids.join(past, ["year", "grid_lat", "grid_lon"]).select(
        "year", "grid_lat", "grid_lon", "normal", (F.col("temp_c") - F.col("normal")).alias("deviation"), "years"
    )


def grid_lookup(points: DataFrame, grids: DataFrame, point_keys: Sequence[str]) -> DataFrame:
    """Grid value of each year at points on whole-degree nodes (longitude 180 read as -180).

    Points: point_keys plus integer-valued lat and lon.  Nodes that do not
    exist give null.  Output: year, point_keys, temp_c.
    """
    years = grids.select("year").distinct()
    pts = points.select(
        *point_keys,
        F.col("lat").cast("int").alias("grid_lat"),
        node_lon(F.col("lon").cast("int")).alias("grid_lon"),
    )
    targets = per_year(pts, years)
    return targets.join(grids, ["year", "grid_lat", "grid_lon"], "left").select("year", *point_keys, "temp_c")


def per_year(points: DataFrame, years: DataFrame) -> DataFrame:
    """Points repeated for every year of ``years`` (one row per year).

    The year list is checked for size and broadcast; beyond the limit the
    points are salted over buckets and the years copied into each bucket.
    """
    stored, small = checked_small(years.select("year").distinct(), MAX_BROADCAST_GRIDS * 100)
    if small:
        return points.join(F.broadcast(stored), how="inner")
    buckets = 64
    salted = points.withColumn("salt", F.pmod(F.xxhash64(*points.columns), F.lit(buckets)))
    copies = stored.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted.join(copies, "salt").drop("salt")


def attach_grids(df: DataFrame, arrays: DataFrame, keys: Sequence[str] = ("year",)) -> DataFrame:
    """Join rows to their grid array on ``keys``.

    One array holds 64,800 doubles (about 0.5 MB); the number of arrays is
    checked before they are broadcast, and beyond the limit the join is a
    plain shuffle join on the keys.
    """
    stored, small = checked_small(arrays, MAX_BROADCAST_GRIDS)
    side = F.broadcast(stored) if small else stored
    return df.join(side, list(keys), "inner")


def grid_arrays(grids: DataFrame, value: str = "temp_c", keys: Sequence[str] = ("year",)) -> DataFrame:
    """Each grid as one array of 64,800 values in node order (index + 1 for ``element_at``).

    The array's size is fixed by the lattice and not by the data volume.
    Nodes that a grid lacks are null.
    """
    idx = node_index("grid_lat", "grid_lon")
    cells = F.col("cells")
    lacking = F.array_except(F.sequence(F.lit(0), F.lit(GRID_NODES - 1)), cells["idx"])
    filled = F.array_sort(F.concat(cells, F.transform(lacking, lambda i: F.struct(i.alias("idx"), F.lit(None).cast("double").alias("v")))))
    return (
        grids.select(*keys, idx.alias("idx"), F.col(value).cast("double").alias("v"))
        .where(F.col("idx").isNotNull())
        .groupBy(*keys)
        .agg(F.array_sort(F.collect_list(F.struct("idx", "v"))).alias("cells"))
        .select(*keys, F.when(F.size(cells) == GRID_NODES, cells["v"]).otherwise(filled["v"]).alias("grid"))
    )


def bilinear_from_array(grid_col: str, lat, lon) -> Column:
    """Bilinear value at (lat, lon) reading the four corner nodes from a node array.

    Corners outside the lattice give null.
    """
    c = cell_corners(lat, lon)
    lon0 = node_lon(c["lon0"])

    def at(la, lo):
        i = node_index(la, lo)
        return F.when(i.isNotNull(), F.element_at(F.col(grid_col), i + 1))

    return bilinear(
        c["fx"],
        c["fy"],
        at(c["lat1"], lon0),
        at(c["lat0"], lon0),
        at(c["lat1"], c["lon1"]),
        at(c["lat0"], c["lon1"]),
    )


def bilinear_at_points(points: DataFrame, grids: DataFrame, point_keys: Sequence[str], value: str = "temp_c") -> DataFrame:
    """Each year's grid interpolated bilinearly at every point: year, point_keys, value.

    Each year's grid becomes one array of node values, and points meet the
    arrays with an equi-join on nothing but the year, so the four corner
    reads are array lookups rather than four joins of all points.
    """
    arrays = grid_arrays(grids, value)
    pts = per_year(points.select(*point_keys, "lat", "lon"), grids.select("year"))
    joined = attach_grids(pts, arrays)
    return joined.select("year", *point_keys, bilinear_from_array("grid", F.col("lat"), F.col("lon")).alias(value))
