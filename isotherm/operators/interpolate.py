"""Inverse-distance weighting (IDW) of scattered samples onto target points.

For a target and the samples of one group (usually a year): if some sample
lies closer than the snap distance (1,000 m), the value of such a sample
with the least (lat, lon) is the answer; otherwise the answer is
sum(v * d^-p) / sum(d^-p) over all the group's samples, d being the
great-circle distance and p the power (default 6).

Plan shape.  Every target meets every place that has samples, but distances
and weights are the same in all groups, so they are computed once for a pair of
places and not once for each year.  Samples are kept as one row per place with
its values.  Both sides are cut into blocks of bounded size, and every block of
targets meets every block of places in a task of its own, where the weighted
sums of all groups come from one matrix product.  No pair is stored or
shuffled.  Where the samples fill several blocks, the sums of a target are
added up, so more data means more tasks, not larger ones.

The snap tie-break (least lat, then lon) uses a sequence number that places get
from a distributed sort.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.geo import EARTH_RADIUS_M, SNAP_DISTANCE_M, great_circle_from_trig
from isotherm.operators.common import checked_small, materialize

DEFAULT_POWER = 6.0
# Rows of each side that meet in one task when samples cannot be broadcast.
TARGET_BLOCK_ROWS = 20_000
SAMPLE_BLOCK_ROWS = 50_000
# Samples that meet a block of targets in one interpolation task; a place counts with all its groups.
INTERPOLATED_SAMPLES = 1_000_000
# Interpolation is cut into this many blocks of targets at least, of LEAST_TARGETS or more, to use all cores.
LEAST_BLOCKS, LEAST_TARGETS = 64, 500
# Rows and columns of the distance matrices that a task works on, small enough for a processor's cache.
MATRIX_TARGETS, MATRIX_PLACES = 256, 1024
# Above this cosine (9 km) a dot product is too coarse, and the distance formula is used as it is written.
CLOSE_COSINE = 1 - 1e-6
# How much wider search cells are than the distance they must cover, so that rounding never hides a neighbour.
CELL_MARGIN = 1.01


def sampled_places(samples: DataFrame, group_cols: Sequence[str] = ("year",)) -> DataFrame:
    """One row per place: s_lat, s_lon, samples (its groups and values) and seq, which follows (lat, lon).

    The sequence number comes from a range-partitioned sort followed by
    ``monotonically_increasing_id``, which increases with partition index and
    with row position, so it follows the sort order across the whole table.
    """
    own = F.collect_list(F.struct(*group_cols, F.col("value").cast("double").alias("value")))
    places = samples.where("value is not null").groupBy(F.col("lat").alias("s_lat"), F.col("lon").alias("s_lon")).agg(own.alias("samples"))
    return places.orderBy("s_lat", "s_lon").withColumn("seq", F.monotonically_increasing_id())


def _weights(d: np.ndarray, power: float, spare: np.ndarray) -> np.ndarray:
    """``d ** -power``, in the place of ``d``; ``spare`` has its shape and is overwritten."""
    if power == 6.0:
        np.multiply(d, d, out=d)
        np.multiply(d, d, out=spare)
        np.multiply(spare, d, out=spare)
        return np.divide(1.0, spare, out=d)
    if power == 2.0:
        np.multiply(d, d, out=d)
        return np.divide(1.0, d, out=d)
    return np.power(d, -float(power), out=d)


def _on_sphere(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    phi, lam = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(phi) * np.cos(lam), np.cos(phi) * np.sin(lam), np.sin(phi)], axis=1)


def _codes(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The distinct rows of ``table``, and for each row which of them it is."""
    names = table.column_names
    numbered = table.append_column("_row", pa.array(np.arange(len(table))))
    found = numbered.group_by(names, use_threads=False).aggregate([("_row", "list")])
    rows = found.column("_row_list").combine_chunks()
    code = np.empty(len(table), np.int64)
    code[rows.flatten().to_numpy()] = np.repeat(np.arange(len(found)), rows.value_lengths().to_numpy())
    return found.select(names), code


def _weighted_sums(
    keys: Sequence[str], groups: Sequence[str], power: float, snap_m: float, radius: float, exclude_same: bool
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For a block of targets and one of places: wv, ws, snap_value and snap_seq for every target and group."""

    def sums(targets: pa.Table, places: pa.Table) -> pa.Table:
        # In a fixed order the sums have equal bits, however rows have reached the task.
        targets, places = targets.sort_by([(k, "ascending") for k in keys]), places.sort_by("seq")
        own, target_of = _codes(targets.select(keys))
        t_lat, t_lon = (targets.column(c).to_numpy() for c in ("t_lat", "t_lon"))
        s_lat, s_lon, seq = (places.column(c).to_numpy() for c in ("s_lat", "s_lon", "seq"))
        lists = places.column("samples").combine_chunks()
        first = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
        place_of = np.repeat(np.arange(len(places)), np.diff(first))
        samples = pa.Table.from_struct_array(lists.flatten())
        kinds, group_of = _codes(samples.select(groups))
        values, n = samples.column("value").to_numpy(), len(kinds)

        at, spots = _on_sphere(t_lat, t_lon), _on_sphere(s_lat, s_lon).T
        close = min(CLOSE_COSINE, math.cos(min(math.pi, CELL_MARGIN * snap_m / radius)))
        wv, ws, snap_value = (np.zeros((len(own), n)) for _ in range(3))
        snap_seq = np.full((len(own), n), -1)
        # Memory for two matrices, used again for every pair of parts: asking for it anew costs more than the sums.
        memory = np.empty((2, MATRIX_TARGETS * MATRIX_PLACES))
        # From the last place to the first, so that the least place within the snap distance is the one that stays.
        for low in reversed(range(0, len(places), MATRIX_PLACES)):
            high = min(low + MATRIX_PLACES, len(places))
            part = slice(first[low], first[high])
            cell = (place_of[part] - low) * n + group_of[part]
            count = np.bincount(cell, minlength=(high - low) * n).reshape(-1, n).astype(float)
            value = np.bincount(cell, values[part], minlength=(high - low) * n).reshape(-1, n)
            endless = np.flatnonzero(~np.isfinite(value).all(axis=0))
            finite = np.where(np.isfinite(value), value, 0.0) if len(endless) else value
            both = np.concatenate([finite, count], axis=1)
            for top in range(0, len(at), MATRIX_TARGETS):
                rows = slice(top, top + MATRIX_TARGETS)
                shape = (len(at[rows]), high - low)
                d, spare = (m[: shape[0] * shape[1]].reshape(shape) for m in memory)
                np.matmul(at[rows], spots[:, low:high], out=d)
                # Most parts hold no close pair, and the maximum shows that faster than a search.
                t, s = np.nonzero(d > close) if not d.max() <= close else (np.empty(0, np.int64),) * 2
                lat, lat2, apart = np.radians(t_lat[top + t]), np.radians(s_lat[low + s]), np.radians(t_lon[top + t] - s_lon[low + s])
                d[t, s] = np.sin(lat) * np.sin(lat2) + np.cos(lat) * np.cos(lat2) * np.cos(apart)
                np.clip(d, -1.0, 1.0, out=d)
                np.multiply(np.arccos(d, out=d), radius, out=d)
                near = d[t, s] < snap_m
                same = (t_lat[top + t] == s_lat[low + s]) & (t_lon[top + t] == s_lon[low + s]) & exclude_same
                left_out = near | same
                d[t[left_out], s[left_out]] = np.inf
                w = _weights(d, power, spare)
                product = w @ both
                for g in endless:
                    odd = np.flatnonzero(~np.isfinite(value[:, g]))
                    product[:, g] += np.where(w[:, odd] > 0, value[odd, g], 0.0).sum(axis=1)
                np.add.at(wv, target_of[rows], product[:, :n])
                np.add.at(ws, target_of[rows], product[:, n:])
                snap = np.flatnonzero(near & ~same)
                snap = snap[np.argsort(-s[snap], kind="stable")]
                pair, g = np.nonzero(count[s[snap]])
                to, of = target_of[top + t[snap[pair]]], s[snap[pair]]
                snap_value[to, g], snap_seq[to, g] = value[of, g] / count[of, g], seq[low + of]

        t, g = np.nonzero((ws > 0) | (snap_seq >= 0))
        out = [*own.take(pa.array(t)).columns, *kinds.take(pa.array(g)).columns, pa.array(wv[t, g]), pa.array(ws[t, g])]
        none = snap_seq[t, g] < 0
        out += [pa.array(snap_value[t, g], mask=none), pa.array(snap_seq[t, g], mask=none)]
        return pa.Table.from_arrays(out, [*keys, *(f"of_{c}" for c in groups), "wv", "ws", "snap_value", "snap_seq"])

    return sums


def paired_in_blocks(targets: DataFrame, samples: DataFrame, match_cols: Sequence[str] = ()) -> DataFrame:
    """Every target with every sample that has equal ``match_cols``, a pair of blocks to a task.

    Blocks are drawn by hashing whole rows and hold about TARGET_BLOCK_ROWS and
    SAMPLE_BLOCK_ROWS.  Tasks are set by their number of pairs, as adaptive
    execution would merge them by their few bytes.
    """
    many_t = math.ceil(targets.count() / TARGET_BLOCK_ROWS) or 1
    many_s = math.ceil(samples.count() / SAMPLE_BLOCK_ROWS) or 1

    def block(df: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        dealt = df.withColumn(own, F.pmod(F.xxhash64(*df.columns), F.lit(count)).cast("int"))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))

    keys = ["t_block", "s_block", *match_cols]
    t = block(targets, "t_block", many_t, "s_block", many_s).repartition(many_t * many_s, *keys)
    s = block(samples, "s_block", many_s, "t_block", many_t).repartition(many_t * many_s, *keys)
    return t.join(s, keys).drop("t_block", "s_block")


def idw(
    targets: DataFrame,
    samples: DataFrame,
    target_keys: Sequence[str],
    group_cols: Sequence[str] = ("year",),
    match_cols: Sequence[str] = (),
    power: float = DEFAULT_POWER,
    snap_m: float = SNAP_DISTANCE_M,
    radius: float = EARTH_RADIUS_M,
    exclude_same_location: bool = False,
) -> DataFrame:
    """Interpolate ``samples`` (group_cols, lat, lon, value) at ``targets``.

    ``targets`` holds ``target_keys`` plus lat and lon, and also
    ``match_cols`` when a target only meets samples with equal values there
    (for example a target that already belongs to one year).  The result has
    one row per target and sample group: target_keys, the group columns and
    ``value``.  ``exclude_same_location`` leaves out the sample at the
    target's own coordinates (leave-one-out cross-checks).
    """
    if snap_m <= 0:
        raise ValueError("the snap distance must be positive, or a zero distance would divide by zero")
    keys = [*target_keys, *(c for c in match_cols if c not in target_keys)]
    t = targets.select(*keys, F.col("lat").cast("double").alias("t_lat"), F.col("lon").cast("double").alias("t_lon")).where("t_lat is not null and t_lon is not null")
    s = materialize(sampled_places(samples, group_cols))
    n_targets, n_samples = t.count(), s.agg(F.sum(F.size("samples"))).first()[0] or 0
    many_t = max(math.ceil(n_targets / TARGET_BLOCK_ROWS), min(LEAST_BLOCKS, math.ceil(n_targets / LEAST_TARGETS)), 1)
    many_s = math.ceil(n_samples / INTERPOLATED_SAMPLES) or 1

    def block(df: DataFrame, own: str, by: Sequence[str], count: int, other: str, copies: int) -> DataFrame:
        dealt = df.withColumn(own, F.pmod(F.xxhash64(*by), F.lit(count)).cast("int"))
        dealt = dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
        # More tasks than blocks, so that few tasks get two of them.
        return dealt.repartition(4 * many_t * many_s, "t_block", "s_block").groupBy("t_block", "s_block")

    left = block(t, "t_block", keys, many_t, "s_block", many_s)
    right = block(s, "s_block", ["s_lat", "s_lon"], many_s, "t_block", many_t)
    schema = t.select(*keys).schema
    for c in group_cols:
        schema = schema.add(f"of_{c}", samples.schema[c].dataType)
    for c, kind in (("wv", "double"), ("ws", "double"), ("snap_value", "double"), ("snap_seq", "long")):
        schema = schema.add(c, kind)
    sums = left.cogroup(right).applyInArrow(_weighted_sums(keys, group_cols, power, snap_m, radius, exclude_same_location), schema)
    for c in match_cols:
        sums = sums.where(F.col(c) == F.col(f"of_{c}"))
    if many_s > 1:
        merged = [F.min_by("snap_value", "snap_seq").alias("snap_value"), F.sum("wv").alias("wv"), F.sum("ws").alias("ws")]
        sums = sums.groupBy(*keys, *(f"of_{c}" for c in group_cols)).agg(*merged)
    value = F.coalesce("snap_value", F.col("wv") / F.col("ws"))
    out_groups = [F.col(f"of_{c}").alias(c) for c in group_cols if c not in target_keys]
    return sums.select(*target_keys, *out_groups, value.alias("value"))


def leave_one_out(samples: DataFrame, power: float = DEFAULT_POWER) -> DataFrame:
    """``samples`` (year, lat, lon, value) with predicted: the value interpolated from the year's other samples.

    A year's only sample cannot be predicted and gives no row.
    """
    places = samples.select("lat", "lon").distinct()
    predicted = idw(places, samples, ["lat", "lon"], power=power, exclude_same_location=True)
    return samples.join(predicted.withColumnRenamed("value", "predicted"), ["year", "lat", "lon"])


def _with_cells(points: DataFrame, width: float, prefix: str, around: bool = False) -> DataFrame:
    """Add ``cell``, the cube of space that holds a point of the unit sphere, or a row for each of the 27 cubes around it.

    Points whose straight distance is at most ``width`` lie in neighbouring
    cubes, at the poles and across longitude 180 too.
    """
    lon = F.radians(f"{prefix}_lon")
    place = [F.col(f"{prefix}_cos") * F.cos(lon), F.col(f"{prefix}_cos") * F.sin(lon), F.col(f"{prefix}_sin")]
    axes = {f"cell_{i}": F.floor(v / width) for i, v in enumerate(place)}
    if around:
        for name, at in axes.items():
            points = points.withColumn(name, F.explode(F.array(at - 1, at, at + 1)))
        axes = {name: F.col(name) for name in axes}
    return points.withColumn("cell", F.struct(*(at.alias(name) for name, at in axes.items()))).drop(*axes)


def _with_trig(points: DataFrame, prefix: str, *others: str) -> DataFrame:
    phi = F.radians("lat")
    return points.select(
        *others,
        F.col("lat").alias(f"{prefix}_lat"),
        F.col("lon").alias(f"{prefix}_lon"),
        F.sin(phi).alias(f"{prefix}_sin"),
        F.cos(phi).alias(f"{prefix}_cos"),
    )


def snap_samples(
    targets: DataFrame,
    samples: DataFrame,
    target_keys: Sequence[str],
    group_cols: Sequence[str] = ("year",),
    snap_m: float = SNAP_DISTANCE_M,
    radius: float = EARTH_RADIUS_M,
) -> DataFrame:
    """For each target and group, the sample closer than ``snap_m`` with the least (lat, lon).

    Output: target_keys, group columns, lat, lon and value of that sample;
    targets with no close sample give no row.  Only samples in cells next to
    a target are compared with it.
    """
    width = min(2.0, snap_m / radius * CELL_MARGIN)
    t = _with_cells(_with_trig(targets, "t", *target_keys), width, "t", around=True)
    s = _with_cells(_with_trig(samples, "s", *group_cols, "value"), width, "s")
    d = great_circle_from_trig("t_sin", "t_cos", "t_lon", "s_sin", "s_cos", "s_lon", radius)
    close = t.join(s, "cell").where(d < F.lit(float(snap_m)))
    first = F.min(F.struct(F.col("s_lat").alias("lat"), F.col("s_lon").alias("lon"), "value"))
    return close.groupBy(*target_keys, *group_cols).agg(first.alias("best")).select(*target_keys, *group_cols, "best.*")


def distances_to_locations(
    targets: DataFrame, locations: DataFrame, target_keys: Sequence[str], radius: float = EARTH_RADIUS_M
) -> DataFrame:
    """Every target paired with every location, with the distance in meters.

    This is the full pair table by definition; the location side is checked
    for size before it is broadcast, and paired in blocks otherwise.
    """
    stored, small = checked_small(locations.select("lat", "lon").distinct())
    phi = F.radians(F.col("lat"))
    t = targets.select(
        *target_keys,
        F.col("lat").alias("t_lat"),
        F.col("lon").alias("t_lon"),
        F.sin(phi).alias("t_sin"),
        F.cos(phi).alias("t_cos"),
    )
    s = stored.select(
        F.col("lat").alias("s_lat"),
        F.col("lon").alias("s_lon"),
        F.sin(F.radians("lat")).alias("s_sin"),
        F.cos(F.radians("lat")).alias("s_cos"),
    )
    pairs = t.join(F.broadcast(s), how="inner") if small else paired_in_blocks(t, s)
    d = great_circle_from_trig("t_sin", "t_cos", "t_lon", "s_sin", "s_cos", "s_lon", radius)
    return pairs.select(*target_keys, F.col("s_lat").alias("lat"), F.col("s_lon").alias("lon"), d.alias("meters"))


def nearest_locations(
    targets: DataFrame, locations: DataFrame, target_keys: Sequence[str], radius: float = EARTH_RADIUS_M
) -> DataFrame:
    """For each target, the nearest location (ties to the least lat, lon) and its distance.

    Targets are compared with the locations in the cells around them.  Those
    with none that is certainly the nearest search again in wider cells; the
    widest hold the whole sphere.
    """
    places = materialize(_with_trig(locations.select("lat", "lon").distinct(), "s"))
    # At first a cell is about as wide as locations lie apart.
    width = min(2.0, math.sqrt(4 * math.pi / max(places.count(), 1)))
    # Targets may come in one small file, and each of them meets many places, so they are dealt out first.
    blocks = max(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(targets.count() / TARGET_BLOCK_ROWS))
    spread = _with_trig(targets, "t", *target_keys).repartition(blocks)
    left = materialize(spread.withColumn("target", F.monotonically_increasing_id()))
    d = great_circle_from_trig("t_sin", "t_cos", "t_lon", "s_sin", "s_cos", "s_lon", radius)
    found = []
    while True:
        pairs = _with_cells(left, width, "t", around=True).join(_with_cells(places, width, "s"), "cell")
        best = pairs.groupBy("target", *target_keys).agg(F.min(F.struct(d.alias("meters"), "s_lat", "s_lon")).alias("best"))
        if width >= 2.0:
            found.append(best)
            break
        found.append(materialize(best.where(F.col("best.meters") * CELL_MARGIN <= width * radius)))
        left = materialize(left.join(found[-1].select("target"), "target", "left_anti"))
        if left.isEmpty():
            break
        width = min(2.0, width * 4)
    nearest = reduce(DataFrame.unionByName, found).groupBy(*target_keys).agg(F.min("best").alias("best"))
    return nearest.select(*target_keys, F.col("best.s_lat").alias("lat"), F.col("best.s_lon").alias("lon"), "best.meters")
