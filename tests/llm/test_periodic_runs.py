"""Periodic runs against a plain search of every lag; all texts are made up."""

from __future__ import annotations

import random

import plain
import pytest

from isotherm.llm import queries
from isotherm.llm.periodic_runs import collapse_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    out, n = [], len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            whole = words[i : j + q]
            if len(whole) >= max(6, 4 * q) and not any(whole[p:] == whole[:-p] for p in range(1, q)):
                out.append((i, len(whole), q))
            i = max(j, i + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


def made_up(count: int) -> list[tuple]:
    draw = random.Random(3)
    texts = [None, "", " \n\t", "a", "a " * 5, "a " * 6, "a b " * 4, "a b " * 3, "é x  é x\né x\té x", "w " * 70_000 + "end"]
    for _ in range(count):
        words = []
        for _ in range(draw.randint(1, 5)):
            part = [draw.choice("abcde") for _ in range(draw.randint(1, 9))]
            words += (part * draw.randint(1, 8))[: draw.randint(1, 60)]
        texts.append(draw.choice([" ", "\n", " \t "]).join(words))
    return [*enumerate(texts), (5, texts[5]), (5, "a")]


def test_runs_and_what_is_left(spark):
    rows = made_up(300)
    docs = spark.createDataFrame([(*r, "kept", 7) for r in rows], "doc_id long, text string, note string, runs int")
    got = collapse_runs(docs)
    assert got.columns == ["doc_id", "note", "n_words", "runs", "collapsed"]
    expected = []
    for doc, text in rows:
        words = plain.SPACED.findall(text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, len(words) - 1, 1)]
        gone = {i for start, length, q in runs for i in range(start + q, start + length)}
        expected.append((doc, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)))
    found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in got.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_the_run_with_most_periods(spark):
    text = "x y x y x y x y q a a a a a a z b b b b b b"
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")
    first, none = queries.periodic_run_digests(docs).orderBy("doc_id").collect()
    assert first[1:6] == (3, 9, 6, 1, 6000) and first.runs_sha256 == plain.sha("0,8,2\n9,6,1\n16,6,1\n")
    assert first.collapsed_sha256 == plain.sha("x y q a z b")
    assert none[1:] == (0, None, None, None, None, plain.sha(""), plain.sha(""))


def test_no_rows_and_few_periods(spark):
    assert collapse_runs(spark.createDataFrame([], "text string")).count() == 0
    with pytest.raises(ValueError):
        collapse_runs(spark.createDataFrame([], "text string"), times=3)
