"""Symbols of repeated passages, and joins on keys that hold most rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from isotherm.llm.joins import join_counted
from isotherm.llm.substring_dedup import _LEVEL, _PLACE, ROUNDS, anchors, contexts, cut_repeats, parse
from isotherm.llm.words import scan
from tests.llm.plain import repeats

WINDOW = 35


def made_up_texts(seed: int, vocabulary: int) -> list[str]:
    """Random words with shared passages, runs of one word and repeated pairs, all made up for the test."""
    rng = np.random.default_rng(seed)
    word = lambda n: " ".join(f"w{i}" for i in rng.integers(0, vocabulary, n))
    shared = [word(60), "on " * 80, "to and " * 40, word(35)]
    return [" ".join((word(rng.integers(0, 50)), shared[rng.integers(4)], word(rng.integers(0, 50)))) for _ in range(60)] + ["", "a", shared[0], shared[0]]


@pytest.mark.parametrize("vocabulary", [2, 5, 5000])
def test_equal_windows_have_one_anchor(vocabulary):
    words = scan(pa.array(made_up_texts(vocabulary, vocabulary)))
    room, best, levels = anchors(words, WINDOW)
    at = np.flatnonzero(room)
    place, near = contexts(words, levels, best[at])
    seen = {}
    for w, p, n in zip(at.tolist(), place.tolist(), near.tolist()):
        assert 0 <= p - w < WINDOW
        assert seen.setdefault(tuple(words.key[w : w + WINDOW].tolist()), (p - w, n)) == (p - w, n)
    assert len(seen) < len(at)


def test_most_windows_hold_a_symbol_of_the_last_round():
    rng = np.random.default_rng(7)
    words = scan(pa.array([" ".join(f"w{i}" for i in rng.integers(0, 900, 5000))]))
    room, best, levels = anchors(words, WINDOW)
    assert len(levels) == ROUNDS + 1
    assert np.mean(best[room] >> _LEVEL == 0) > 0.95
    assert len(np.unique(best[room] & _PLACE)) < len(words.key) / 5


def test_symbols_cover_every_text_without_crossing():
    words = scan(pa.array(["a b a b a b", "a b", "c c c c c", ""]))
    for level in parse(words):
        assert set(words.first[:-1][np.diff(words.first) > 0]) <= set(level.start.tolist())


@pytest.mark.parametrize("vocabulary", [2, 5000])
def test_repeats_equal_a_plain_search(spark, vocabulary):
    rows = list(enumerate(made_up_texts(vocabulary + 1, vocabulary)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = cut_repeats(docs, WINDOW).select("doc_id", "n_words", "n_removed", "kept_sha256")
    assert sorted(map(tuple, found.collect())) == repeats(rows, WINDOW)


def test_common_keys_join_like_rare_ones(spark):
    rows = spark.range(5000).select(F.when(F.col("id") < 3000, 0).otherwise(F.col("id")).alias("k"), "id")
    keys = rows.groupBy("k").agg(F.count("*").alias("times")).where("k % 2 = 0").withColumn("name", F.concat(F.lit("n"), "k"))
    found = join_counted(rows, keys, ["k"], 5000)
    assert found.columns == ["k", "id", "name"]
    assert sorted(map(tuple, found.collect())) == sorted((k, i, f"n{k}") for i in range(5000) for k in [0 if i < 3000 else i] if k % 2 == 0)
