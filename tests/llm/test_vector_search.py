"""The search against all scores, computed plainly; all vectors are made up."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm.llm import vector_search

ODD = [None, [], [1.0], [math.nan] + [0.0] * 7, [math.inf] + [0.0] * 7, [None] + [1.0] * 7, [1e30] + [0.0] * 7, [0.0] * 8]


def plain(rows: list[tuple], best: int, scale: float) -> list[tuple]:
    usable = {i: [math.floor(scale * x) for x in v] for i, v in rows if v and len(v) == 8 and all(x is not None and math.isfinite(x) and abs(x) < 1e20 for x in v)}
    out = []
    for q, a in usable.items():
        if q % 5 == 0:
            scores = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in usable.items() if i != q)
            out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(scores[:best])]
    return sorted(out)


@pytest.mark.parametrize("scale,chunk", [(64, 1 << 19), (5000, 150), (2, 1 << 19)])
def test_search(spark, monkeypatch, scale, chunk):
    """Cells of one number and of many, in one chunk and in several, with many ties and copies."""
    monkeypatch.setattr(vector_search, "CHUNK_VECTORS", chunk)
    draw = np.random.default_rng(scale)
    rows = list(enumerate(ODD)) + [(i, draw.normal(size=8).tolist()) for i in range(10, 400)]
    rows += [(i, rows[20][1]) for i in range(400, 480)] + [(500, [0.0] * 8), (-5, rows[20][1])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + rows[:30]], "vec_id long, embedding array<double>, score string")
    got = vector_search.search(vectors, F.col("vec_id") % 5 == 0, 7, scale)
    assert sorted(map(tuple, got.collect())) == plain(rows, 7, scale)


def test_few_and_no_vectors(spark):
    rows = [(0, [1.0, 2.0]), (5, [0.5, 0.0]), (None, [9.0, 9.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = vector_search.search(vectors, F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, got.collect())) == [(0, 1, 5, 2048), (5, 1, 0, 2048)]
    assert vector_search.search(vectors.limit(0), F.lit(True)).count() == 0
