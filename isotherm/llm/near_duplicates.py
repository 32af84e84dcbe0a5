"""Near-duplicate texts by min-max hashing.

Every permutation of the shingles gives two signature values, its minimum and
its maximum, so a signature needs half the hash evaluations.  Bands of values
propose candidates, one bit of each value screens them, and the whole shingle
sets decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.components import connected_components
from isotherm.llm.storage import stored
from isotherm.llm.words import chunks, joined, scan, sequences

# 38 bands of 5 values: a link at similarity 0.8 shares no band with a chance of 3e-7.
BANDS, BAND_VALUES = 38, 5
PERMUTATIONS = BANDS * BAND_VALUES // 2
LEAST_PERCENT = 80
# Values each side of a link may differ in, in standard deviations, before the screen drops it.
SCREEN_DEVIATIONS = 6
# Buckets of up to so many members are compared pair by pair.
SMALL_BUCKET = 8
# Bits that stand for how a set differs from another.
MARKS = 512

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TERMS = _RANDOM.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64)
_BLOCK = 1024


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle fingerprints of each text; a text of fewer words is one shingle."""
    for low, high in chunks(texts):
        words = scan(texts.slice(low, high - low), lower=True)
        grams = sequences(words.key, size)
        for a, b in zip(words.first[:-1], words.first[1:]):
            if b - a >= size:
                yield np.unique(grams[a : b - size + 1])
            else:
                yield reduce(joined, (words.key[i : i + 1] for i in range(a, b))) if b > a else np.empty(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The least and the greatest value under each permutation, side by side."""
    low = np.full(PERMUTATIONS, np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(PERMUTATIONS, np.uint64)
    for at in range(0, len(shingles), _BLOCK):
        values = _FACTORS[:, None] * shingles[None, at : at + _BLOCK] + _TERMS[:, None]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    return np.concatenate([low, high])


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, key, bands, bits = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), size):
                n.append(len(shingles))
                if not len(shingles):
                    key.append(None), bands.append(None), bits.append(None)
                    continue
                mixed = joined(shingles, shingles)
                key.append(int((mixed.sum(dtype=np.uint64) ^ np.uint64(len(shingles))).view(np.int64)))
                values = signature(shingles)
                rows = values.reshape(BAND_VALUES, BANDS)
                bands.append(reduce(joined, rows, np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                odd = np.zeros(192, np.uint8)
                odd[: len(values)] = (joined(values, values) & np.uint64(1)).astype(np.uint8)
                bits.append(np.packbits(odd).view(np.int64))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array(n, pa.int64()), pa.array(key, pa.int64()), pa.array(bands, longs), pa.array(bits, longs)],
                ["doc_id", "text_key", "n_shingles", "set_key", "bands", "bits"],
            )

    return run


def _confirmed(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(shingle_sets(batch.column("a_text"), size), shingle_sets(batch.column("b_text"), size)):
                both = len(np.intersect1d(left, right, assume_unique=True))
                keep.append(100 * both >= percent * (len(left) + len(right) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _differences(size: int, percent: int):
    """How each set differs from the centre of its bucket, and whether the two are linked.

    Shingles that the centre lacks come first, then those that it has alone.
    Two linked sets, one of which is not linked to the centre, must agree in
    part of their differences, for else these would add up to more than a link
    allows.  By how much they must agree bounds how many of a set's first
    differences have to be compared: ``few`` with sets as far from the centre,
    all in ``tokens`` with sets linked to it.  ``marks`` has a bit for every
    difference, to bound how far two sets can agree.
    """
    share = (100 - percent) / (100 + percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, few, tokens, total, marks = [], [], [], [], []
            for own, centre in zip(shingle_sets(batch.column("a_text"), size), shingle_sets(batch.column("b_text"), size)):
                apart = np.concatenate([np.setdiff1d(own, centre, assume_unique=True), np.setdiff1d(centre, own, assume_unique=True)])
                both = (len(own) + len(centre) - len(apart)) // 2
                linked.append(100 * both >= percent * (both + len(apart)))
                few.append(len(apart) - math.floor((len(apart) + share * (len(centre) - len(own))) / 2 - 1e-6))
                beyond = max(1, math.ceil((len(apart) - share * (len(centre) + len(own))) / 2 - 1e-6))
                total.append((len(own), len(apart)))
                mark = np.zeros(MARKS, np.uint8)
                mark[(apart >> np.uint64(20)) % np.uint64(MARKS)] = 1
                marks.append(np.packbits(mark).view(np.int64))
                tokens.append(apart[: few[-1] if linked[-1] else max(few[-1], len(apart) - beyond + 1)].view(np.int64))
            sizes = np.array(total, np.int64).reshape(-1, 2)
            columns = [batch.column("a"), batch.column("b"), pa.array(linked, pa.bool_()), pa.array(few, pa.int32()), pa.array(sizes[:, 0]), pa.array(sizes[:, 1])]
            columns += [pa.array(x, pa.list_(pa.int64())) for x in (marks, tokens)]
            yield pa.RecordBatch.from_arrays(columns, ["a", "b", "linked", "few", "n", "apart", "marks", "tokens"])

    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 3, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, text_key, n_shingles, component_id, kept.

    ``docs`` has doc_id (bigint) and text.  Two documents are linked when
    their sets of lower-cased shingles of ``shingle_words`` words have a
    Jaccard similarity of ``percent`` or more; component_id is the least doc_id
    reachable over links, and the document that has it is kept.  Null and
    blank texts have no shingles and stand alone.  Rows that repeat both id
    and text are all kept or all dropped.  A row without an id takes part in
    links, and stands for itself when its component has no id at all.

    Equal sets are one class from the start, however many copies there are.
    Every set is first compared with the most central one of its buckets.
    Buckets that then lie in one component are done.  In the others small
    numbers of members are compared in pairs; of many members only those that
    differ from the bucket's centre in the same shingles.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"the signature finds links from {LEAST_PERCENT} percent on")
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    schema = "doc_id long, text_key long, n_shingles long, set_key long, bands array<long>, bits array<long>"
    signed = stored(docs.mapInArrow(_signatures(shingle_words), schema), "signatures")
    classes = signed.where("set_key is not null").groupBy("set_key").agg(
        F.min(F.struct("doc_id", "text_key")).alias("sample"), F.first("n_shingles").alias("n"), F.first("bands").alias("bands"), F.first("bits").alias("bits")
    )
    members = classes.select("set_key", "sample", "n", "bits", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = stored(members.join(shared.select("bucket"), "bucket"), "buckets")

    samples = members.groupBy("set_key").agg(F.first("sample").alias("sample")).select("set_key", "sample.*")
    texts = docs.join(samples, docs["doc_id"].eqNullSafe(samples["doc_id"]) & (docs["text_key"] == samples["text_key"]))
    texts = stored(texts.select("set_key", "text").dropDuplicates(["set_key"]), "texts")

    def beside(pairs: DataFrame) -> DataFrame:
        left = texts.select(F.col("set_key").alias("a"), F.col("text").alias("a_text"))
        right = texts.select(F.col("set_key").alias("b"), F.col("text").alias("b_text"))
        return pairs.join(left, "a").join(right, "b")

    def confirmed(pairs: DataFrame) -> DataFrame:
        return beside(pairs).mapInArrow(_confirmed(shingle_words, percent), "a long, b long")

    # The text that others were copied from shares more buckets, with more members, than its copies do.
    rank = members.join(shared, "bucket").groupBy("set_key").agg(F.sum("size").alias("rank"))
    members = members.join(rank, "set_key").select("bucket", F.struct("rank", F.col("set_key").alias("id"), "n", "bits").alias("m"))
    members = stored(members, "members")
    central = members.groupBy("bucket").agg(F.max("m").alias("p"))
    near = members.join(central, "bucket").where(_similar("m", "p", percent))
    first = near.groupBy(F.col("m.id").alias("a")).agg(F.max(F.struct("p.rank", "p.id"))["id"].alias("b"))
    links = stored(confirmed(first), "links")
    labels = connected_components(links)
    known = members.join(labels.select(F.col("node").alias("id"), "component"), F.col("m.id") == F.col("id"), "left")
    known = known.select("bucket", "m", F.coalesce("component", "m.id").alias("c"))
    split = known.groupBy("bucket").agg(F.count("*").alias("size"), F.min("c").alias("c0"), F.max("c").alias("c1"), F.max("m").alias("p")).where("c0 < c1")
    known = stored(known.join(split.select("bucket", "size", "p"), "bucket"), "split-buckets")

    small = known.where(F.col("size") <= SMALL_BUCKET).select("bucket", "m", "c")
    other = small.select("bucket", F.col("m").alias("p"), F.col("c").alias("pc"))
    pairs = small.join(other, "bucket").where("c <> pc and m.id < p.id").where(_similar("m", "p", percent))
    pairs = pairs.select(F.col("m.id").alias("a"), F.col("p.id").alias("b"))

    large = known.where((F.col("size") > SMALL_BUCKET) & (F.col("m.id") != F.col("p.id"))).select(F.col("m.id").alias("a"), F.col("p.id").alias("b"))
    apart = stored(beside(large.distinct()).mapInArrow(_differences(shingle_words, percent), "a long, b long, linked boolean, few int, n long, apart long, marks array<long>, tokens array<long>"), "differences")
    tokens = apart.select("a", "b", "linked", "few", F.struct("n", "apart", "marks").alias("s"), F.posexplode("tokens").alias("at", "token"))
    some = tokens.where("at < few").select(F.col("a").alias("x"), "b", "token", F.col("linked").alias("near"), F.col("s").alias("xs"))
    shares = (F.col("x") != F.col("a")) & (F.col("near") | ((F.col("at") < F.col("few")) & (F.col("x") < F.col("a")))) & _agreeing("s", "xs", percent)
    meets = tokens.where("not linked").join(some, ["b", "token"]).where(shares)
    pairs = pairs.unionByName(meets.select(F.least("a", "x").alias("a"), F.greatest("a", "x").alias("b"))).distinct()
    labels = connected_components(links.unionByName(apart.where("linked").select("a", "b")).unionByName(stored(confirmed(pairs), "links")))

    classed = signed.join(labels.withColumnRenamed("node", "set_key"), "set_key", "left")
    classed = classed.select("doc_id", "text_key", "n_shingles", F.coalesce("component", "set_key").alias("component"))
    least = classed.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("least"))
    out = classed.join(least, "component", "left").withColumn("component_id", F.coalesce("least", "doc_id"))
    return out.select("doc_id", "text_key", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def _similar(left: str, right: str, percent: int) -> Column:
    """Whether two sets may reach the similarity, by their sizes and the signature bits they share."""
    values, share = 2 * PERMUTATIONS, (1 + percent / 100) / 2
    most = values * (1 - share) + SCREEN_DEVIATIONS * (values * share * (1 - share)) ** 0.5
    differing = reduce(add, (F.bit_count(F.col(f"{left}.bits")[i].bitwiseXOR(F.col(f"{right}.bits")[i])) for i in range(3)))
    n, m = F.col(f"{left}.n"), F.col(f"{right}.n")
    return (F.col(f"{left}.id") != F.col(f"{right}.id")) & (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (differing <= most)


def _agreeing(left: str, right: str, percent: int) -> Column:
    """Whether two sets may differ from one centre alike enough to be linked; never false for linked sets.

    Each shared difference is a shared bit, or shares its bit with another
    difference of the same set.
    """
    shared, own = ([F.bit_count(x) for x in bits] for bits in (
        [F.col(f"{left}.marks")[i].bitwiseAND(F.col(f"{right}.marks")[i]) for i in range(MARKS // 64)],
        [F.col(f"{left}.marks")[i] for i in range(MARKS // 64)],
    ))
    share = (100 - percent) / (100 + percent)
    needed = (F.col(f"{left}.apart") + F.col(f"{right}.apart") - share * (F.col(f"{left}.n") + F.col(f"{right}.n"))) / 2 - 1e-6
    return reduce(add, shared) + F.col(f"{left}.apart") - reduce(add, own) >= needed
