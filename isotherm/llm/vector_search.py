"""Exact search for the vectors with the greatest inner products.

A vector-approximation file: next to the exact vectors lies a table that holds
one byte for each component, the cell it falls into.  A scan of the cells
bounds every score from both sides.  Only vectors that can still be among the
best by their upper bound are read exactly, the highest bounds first, until
nothing unread can enter the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.storage import stored
from isotherm.llm.vectors import matrix, usual_length

CELLS = 256
# Vectors whose cells are sent to all tasks at once; more take more rounds.
CHUNK_VECTORS = 1 << 19
_SCAN_ROWS, _SCAN_QUERIES = 4096, 512
# Whole numbers up to here are exact as doubles.
_EXACT = 2.0**53


def _whole(length: int, scale: float):
    """Vectors as whole numbers, floor(scale * component), 4 bytes each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = matrix(batch.column("embedding"), length)
            values = np.floor(values * scale)
            fits = (values**2).sum(axis=1) < min(_EXACT, 2.0**62)
            data = values[fits].astype("<i4")
            packed = pa.array([x.tobytes() for x in data], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id").take(pa.array(rows[fits])), packed], ["vec_id", "vector"])

    return run


def _numbers(column: pa.Array, length: int, kind: str = "<i4") -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), length)


def _ranges(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                x = _numbers(batch.column("vector"), length).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(range(length), pa.int32()), pa.array(x.min(axis=0)), pa.array(x.max(axis=0))], ["at", "low", "high"])

    return run


def _celled(low: np.ndarray, width: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = ((_numbers(batch.column("vector"), len(low)) - low) // width).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([c.tobytes() for c in cells], pa.binary())], [*batch.schema.names, "cells"])

    return run


class _Bounds:
    """Candidates of a batch of queries: query, id, lower and upper bound of the score."""

    def __init__(self, query: np.ndarray, ids: np.ndarray, lower: np.ndarray, upper: np.ndarray, queries: int, best: int):
        self.rows, self.queries, self.best = (query, ids, lower, upper), queries, best
        self._narrow()

    def add(self, *rows: np.ndarray) -> None:
        self.rows = tuple(np.concatenate(x) for x in zip(self.rows, rows))
        self._narrow()

    def _narrow(self) -> None:
        """Keep what fewer than ``best`` others surely beat; of equal scores the smaller id wins."""
        query, ids, lower, upper = self.rows
        order = np.lexsort((ids, -lower, query))
        first = np.searchsorted(query[order], np.arange(self.queries + 1))
        full = np.flatnonzero(np.diff(first) >= self.best)
        last = order[first[full] + self.best - 1]
        self.floor, self.floor_id = np.full(self.queries, -np.inf), np.full(self.queries, np.iinfo(np.int64).max)
        self.floor[full], self.floor_id[full] = lower[last], ids[last]
        keep = self.open(query, ids, upper)
        self.rows = tuple(x[keep] for x in self.rows)

    def open(self, query: np.ndarray, ids: np.ndarray, upper: np.ndarray) -> np.ndarray:
        return (upper > self.floor[query]) | ((upper == self.floor[query]) & (ids <= self.floor_id[query]))


def _scan(cells, low: np.ndarray, width: np.ndarray, best: int):
    """Update the candidates of each query by one chunk of cells; they come out by falling upper bound."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, codes = cells.value
        base = codes * width + low
        longest = np.sqrt((base.astype(float) ** 2).sum(axis=1).max()) if len(base) else 0
        for whole in batches:
            for begin in range(0, len(whole), _SCAN_QUERIES):
                batch = whole.slice(begin, _SCAN_QUERIES)
                query = _numbers(batch.column("vector"), len(low)).astype(float)
                # What the place within the cells can add to a score or take from it.
                more = (np.maximum(query, 0) * (width - 1)).sum(axis=1)
                less = (np.minimum(query, 0) * (width - 1)).sum(axis=1)
                small = np.sqrt((query**2).sum(axis=1).max()) * longest < 1 << 24
                kind = np.float32 if small else np.float64
                query = query.astype(kind)
                lists = [batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("ids", "lower", "upper")]
                owner = np.repeat(np.arange(len(batch)), batch.column("ids").value_lengths().to_numpy(zero_copy_only=False))
                found = _Bounds(owner, *lists, len(batch), best)
                for at in range(0, len(base), _SCAN_ROWS):
                    score = query @ base[at : at + _SCAN_ROWS].astype(kind).T
                    floor = found.floor - more
                    if score.shape[1] > best:
                        kth = np.partition(score, -best, axis=1)[:, -best] if np.isinf(floor).any() else floor
                        floor = np.maximum(floor, kth + less - more)
                    row, column = np.nonzero(score >= floor[:, None])
                    value = score[row, column].astype(float)
                    new = row, ids[at + column], value + less[row], value + more[row]
                    fits = found.open(new[0], new[1], new[3])
                    found.add(*(x[fits] for x in new))
                owner, own, lower, upper = found.rows
                order = np.lexsort((own, -upper, owner))
                edges = pa.array(np.searchsorted(owner[order], np.arange(len(batch) + 1)).astype(np.int32))
                columns = [pa.ListArray.from_arrays(edges, pa.array(x[order])) for x in (own, lower, upper)]
                yield pa.RecordBatch.from_arrays([batch.column("asker"), batch.column("vector"), *columns], batch.schema.names)

    return run


def _scored(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (_numbers(batch.column(c), length).astype(np.int64) for c in ("vector", "exact"))
            score = pa.array(np.einsum("ij,ij->i", a, b))
            yield pa.RecordBatch.from_arrays([batch.column("asker"), score, batch.column("same")], ["asker", "score", "same"])

    return run


def search(vectors: DataFrame, is_query, best: int = 20, scale: float = 64) -> DataFrame:
    """For each row that ``is_query`` marks, the ``best`` other rows by inner product.

    ``vectors`` has vec_id (bigint) and embedding (an array of numbers); other
    columns are ignored.  Components are turned into floor(``scale`` * x), so
    that scores are exact whole numbers.  Returns query_id, rank from 1, vec_id
    and score; of equal scores the smaller vec_id comes first.

    Vectors take no part when they are null, hold a null or a non-finite
    component, have another length than most, or are so long that scores would
    not be exact (a squared length of 2**53 or more after scaling).  Rows
    without vec_id take no part either; of rows that share one, the greatest
    vector counts.  Equal vectors are searched for, and found, once: a result
    can only hold the first ids of a group of copies, however large it is.
    """
    spark = vectors.sparkSession
    length, take = usual_length(vectors, "embedding"), best + 1  # one more, as a query may find itself
    rows = vectors.where("vec_id is not null and embedding is not null").select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    rows = stored(rows.mapInArrow(_whole(length, scale), "vec_id long, vector binary").groupBy("vec_id").agg(F.max("vector").alias("vector")), "whole-vectors")

    ranges = rows.select("vector").mapInArrow(_ranges(length), "at int, low long, high long").groupBy("at").agg(F.min("low").alias("low"), F.max("high").alias("high"))
    ends = np.array([(r["low"], r["high"]) for r in ranges.orderBy("at").collect()], np.int64).reshape(-1, 2)
    low, width = ends[:, 0], (ends[:, 1] - ends[:, 0]) // CELLS + 1

    first = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    groups = rows.withColumn("n", first).where(F.col("n") <= take).groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("same"))
    chunks = ceil(rows.count() / CHUNK_VECTORS)
    groups = groups.select(F.col("same")[0].alias("id"), "same", "vector", F.pmod(F.xxhash64("vector"), F.lit(max(1, chunks))).alias("chunk"))
    file = stored(groups.mapInArrow(_celled(low, width), "id long, same array<long>, vector binary, chunk long, cells binary"), "vector-file")

    queries = rows.where(is_query)
    asked = queries.groupBy("vector").agg(F.min("vec_id").alias("asker"))
    nothing = [F.array().cast("array<long>").alias("ids"), *(F.array().cast("array<double>").alias(c) for c in ("lower", "upper"))]
    found = stored(asked.select("asker", "vector", *nothing), "candidates")
    for chunk in range(chunks):
        part = file.where(F.col("chunk") == chunk).select("id", "cells").orderBy("id").toArrow()
        codes = _numbers(part.column("cells"), length, np.uint8)
        cells = spark.sparkContext.broadcast((part.column("id").to_numpy(), codes))
        found = stored(found.mapInArrow(_scan(cells, low, width, take), found.schema), "candidates")

    exact = file.select("id", "same", F.col("vector").alias("exact"))
    bounds = F.arrays_zip("ids", "upper")

    def read(candidates: DataFrame) -> DataFrame:
        near = candidates.select("asker", "vector", F.explode("ids").alias("id")).join(exact, "id")
        return near.select("asker", "vector", "exact", "same").mapInArrow(_scored(length), "asker long, score long, same array<long>")

    sure = stored(read(found.withColumn("ids", F.slice("ids", 1, take))), "scores")
    worst = sure.groupBy("asker").agg(F.min("score").alias("worst"))
    more = found.where(F.size("ids") > take).join(worst, "asker")
    unread = F.filter(F.slice(bounds, take + 1, F.greatest(F.size("ids"), F.lit(1))), lambda b: b["upper"] >= F.col("worst"))
    scores = sure.unionByName(read(more.withColumn("ids", F.transform(unread, lambda b: b["ids"]))))

    order = [F.desc("score"), "vec_id"]
    hits = scores.select("asker", "score", F.explode("same").alias("vec_id")).withColumn("n", F.row_number().over(Window.partitionBy("asker").orderBy(*order)))
    hits = stored(hits.where(F.col("n") <= take).drop("n"), "hits")
    askers = queries.join(asked, "vector").select(F.col("vec_id").alias("query_id"), "asker")
    own = askers.join(hits, "asker").where("vec_id <> query_id")
    ranked = own.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(*order)))
    return ranked.where(F.col("rank") <= best).select("query_id", "rank", "vec_id", "score")
