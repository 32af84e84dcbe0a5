"""Toxic documents, found by single words.

A few insults make a long text toxic, so evidence is summed over the words
that speak for it and never averaged over the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.quality_classifier import SCORE_STEP, fitted
from isotherm.llm.columns import set_aside
from isotherm.llm.words import ALPHANUMERIC, chunks, scan

MOST_WORDS = 1 << 14
# Twice the log likelihood ratio that a word must reach; chance brings about one of 20 million words there.
LEAST_EVIDENCE = 30.0


class ToxicWords(NamedTuple):
    """key: sorted fingerprints of words; weight: their evidence; slope and offset turn a text's sum into log odds."""

    key: np.ndarray
    weight: np.ndarray
    slope: float
    offset: float


def _distinct(text: np.ndarray, key: np.ndarray) -> np.ndarray:
    """The places of the first of each word in each text."""
    order = np.lexsort((key, text))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(text[order]) != 0) | (key[order][1:] != key[order][:-1])
    return order[new]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each word occurs."""
    for batch in batches:
        toxic = np.array(batch.column("toxic").to_pylist(), bool)
        for low, high in chunks(batch.column("text")):
            words = scan(batch.column("text").slice(low, high - low), ALPHANUMERIC, lower=True)
            at = _distinct(words.text_of, words.key)
            word, index = np.unique(words.key[at], return_inverse=True)
            bad = np.bincount(index, weights=toxic[low + words.text_of[at]], minlength=len(word)).astype(np.int64)
            total = np.bincount(index, minlength=len(word))
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(bad), pa.array(total - bad)], ["word", "bad", "other"])


def _summed(key: np.ndarray, weight: np.ndarray, column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [np.empty(0)]
            for low, high in chunks(batch.column("text")):
                words = scan(batch.column("text").slice(low, high - low), ALPHANUMERIC, lower=True)
                at = np.minimum(np.searchsorted(key, words.key), max(len(key) - 1, 0))
                hit = np.flatnonzero(key[at] == words.key) if len(key) else np.empty(0, np.int64)
                text = words.text_of[hit]
                once = _distinct(text, words.key[hit])
                sums.append(np.bincount(text[once], weights=weight[at[hit[once]]], minlength=high - low))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(sums))], [*batch.schema.names, column])

    return run


def train(labelled: DataFrame, most_words: int = MOST_WORDS) -> ToxicWords:
    """Learn from all rows (text, toxic: boolean) of ``labelled`` which words speak for a toxic text.

    Only the ``most_words`` with the strongest evidence and counts of scores reach the driver.  Rows without
    a label are left out.
    """
    labelled = labelled.select("text", "toxic").where("toxic is not null")
    texts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    bad, other = F.lit(float(texts.get(True, 0) + 1)), F.lit(float(texts.get(False, 0) + 1))
    words = labelled.mapInArrow(_counts, "word long, bad long, other long").groupBy("word").agg(F.sum("bad").alias("a"), F.sum("other").alias("b"))
    both = F.col("a") + F.col("b")

    def part(n: Column, expected: Column) -> Column:
        return F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)

    evidence = 2 * (part(F.col("a"), both * bad / (bad + other)) + part(F.col("b"), both * other / (bad + other)))
    words = words.withColumns({"evidence": evidence, "weight": F.log((F.col("a") + 0.5) / bad) - F.log((F.col("b") + 0.5) / other)})
    found = words.where((F.col("weight") > 0) & (F.col("evidence") >= LEAST_EVIDENCE)).orderBy(F.desc("evidence"), "word").limit(most_words).collect()
    key, weight = np.array([r["word"] for r in found], np.int64).view(np.uint64), np.array([r["weight"] for r in found], float)
    order = np.argsort(key)
    key, weight = key[order], weight[order]

    scores = labelled.mapInArrow(_summed(key, weight, "score"), "text string, toxic boolean, score double")
    steps = scores.groupBy("toxic", F.round(F.col("score") / SCORE_STEP).alias("step")).count().collect()
    slope, offset = fitted([(r["step"] * SCORE_STEP, r["toxic"], r["count"]) for r in steps])
    return ToxicWords(key, weight, slope, offset)


def judged(docs: DataFrame, model: ToxicWords) -> DataFrame:
    """``docs`` with p_toxic, how likely a text is toxic, and toxic: whether that is one half or more.

    Columns of these names are replaced.  Null and empty texts hold no toxic word.
    """
    docs, restore = set_aside(docs, ["text"], ["p_toxic", "toxic"])
    df = docs.mapInArrow(_summed(model.key, model.weight, "p_toxic"), docs.select("*", F.lit(0.0).alias("p_toxic")).schema)
    odds = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), F.col("p_toxic") * model.slope + model.offset))
    return restore(df.withColumn("p_toxic", 1 / (1 + F.exp(-odds))).withColumn("toxic", F.col("p_toxic") >= 0.5))
