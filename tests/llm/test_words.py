"""Fingerprints of words tell apart what differs in few letters."""

from __future__ import annotations

from itertools import product
from string import ascii_lowercase

import numpy as np
import plain
import pyarrow as pa

from isotherm.llm.decontamination import contamination
from isotherm.llm.substring_dedup import cut_repeats
from isotherm.llm.words import scan, spaced_texts

# Made-up words of 16 letters that differ in letters 8, 12 and 16.
ALIKE = [f"interna{a}ion{b}lly{c}" for a, b, c in product(ascii_lowercase, repeat=3)]


def test_words_that_differ_in_three_letters():
    assert len(np.unique(scan(pa.array([" ".join(ALIKE)])).key)) == len(ALIKE) == 26**3


def test_alike_words_are_no_repeat_and_no_hit(spark):
    rows = [(1, " ".join(ALIKE[:400])), (2, " ".join(ALIKE[5000:5400])), (3, " ".join(ALIKE[100:140]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = cut_repeats(docs).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(plain.repeats(rows, 35))
    items = spark.createDataFrame([(1, " ".join(ALIKE[5010:5050]))], "item_id long, text string")
    assert {r.doc_id: r.n_hit for r in contamination(docs, items).collect()} == {1: 0, 2: 40, 3: 0}


def test_kept_words_joined_by_one_space():
    texts = [" a  bb\nc ", None, "", "é\tf", " g"]
    words = scan(pa.array(texts))
    for keep in ([1, 1, 1, 1, 1, 1], [1, 0, 1, 0, 1, 0], [0, 0, 0, 0, 0, 1], [0] * 6):
        data, at = spaced_texts(words, np.array(keep, bool))
        got = [data[a:b].tobytes().decode() for a, b in zip(at[:-1], at[1:])]
        flat = iter(keep)
        assert got == [" ".join([w for w in (t or "").split() if next(flat)]) for t in texts]
