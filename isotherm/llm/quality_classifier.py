"""Document quality from a text classifier and from where a document was found.

The classifier is naive Bayes over byte pairs and words said twice in a row.
Its evidence is combined with
how good the other documents of the same host and of the same part of that
host are.  Few documents say little about a site, so each level's rate is
shrunk toward the level above: part to host, host to all hosts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.columns import set_aside
from isotherm.llm.storage import stored
from isotherm.llm.words import chunks, scan, text_bytes

PAIRS = 1 << 16
# The start of a word that repeats the word before it counts as this event instead of as a byte pair.
AGAIN = PAIRS
# Scores are counted in steps of this size when the classifier is calibrated.
SCORE_STEP = 0.001
# How many documents a prior weighs as much as, at least and at most.
PRIOR_DOCUMENTS = (5.0, 1000.0)


class Classifier(NamedTuple):
    """weight: the evidence of each event; slope and offset turn its mean into log odds; prior: those of the labels."""

    weight: np.ndarray
    slope: float
    offset: float
    prior: float


def _events(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The events of all texts, one a byte, and where each text starts; a line feed stands before every text."""
    data, offsets = text_bytes(texts)
    data = np.insert(data, offsets[:-1], 10)
    events = data[:-1].astype(np.int32) * 256 + data[1:]
    words = scan(texts)
    text = words.text_of
    again = np.flatnonzero((words.key[1:] == words.key[:-1]) & (text[1:] == text[:-1])) + 1
    events[words.start[again] + text[again]] = AGAIN
    return events, offsets + np.arange(len(offsets))


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, AGAIN + 1), np.int64)
    for batch in batches:
        good = batch.column("good").to_pylist()
        for low, high in chunks(batch.column("text")):
            events, first = _events(batch.column("text").slice(low, high - low))
            for i in range(high - low):
                total[int(good[low + i])] += np.bincount(events[first[i] : max(first[i + 1] - 1, first[i])], minlength=AGAIN + 1)
    label, event = np.nonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(label == 1), pa.array(event.astype(np.int32)), pa.array(total[label, event])], ["good", "event", "n"])


def _scored(weight: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = [np.empty(0)]
            for low, high in chunks(batch.column("text")):
                events, first = _events(batch.column("text").slice(low, high - low))
                sums = np.concatenate([[0.0], np.cumsum(weight[events])])
                end = np.maximum(first[1:] - 1, first[:-1])
                score.append((sums[end] - sums[first[:-1]]) / np.maximum(end - first[:-1], 1))
            other = [c for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in other), pa.array(np.concatenate(score))], [*other, "score"])

    return run


def train(labelled: DataFrame) -> Classifier:
    """Fit the classifier to all rows (text, good: boolean) of ``labelled``.

    Only counts reach the driver: of events per label, and of scores in
    small steps.  Rows without a label are left out.
    """
    labelled = labelled.select("text", "good").where("good is not null")
    counts = np.ones((2, AGAIN + 1))
    for r in labelled.mapInArrow(_counts, "good boolean, event int, n long").groupBy("good", "event").agg(F.sum("n").alias("n")).collect():
        counts[int(r["good"]), r["event"]] += r["n"]
    share = np.log(counts / counts.sum(axis=1, keepdims=True))
    weight = share[1] - share[0]

    scores = labelled.mapInArrow(_scored(weight), "good boolean, score double")
    steps = scores.groupBy("good", F.round(F.col("score") / SCORE_STEP).alias("step")).count().collect()
    slope, offset = fitted([(r["step"] * SCORE_STEP, r["good"], r["count"]) for r in steps])
    good = sum(r["count"] for r in steps if r["good"]) + 1
    bad = sum(r["count"] for r in steps if not r["good"]) + 1
    return Classifier(weight, slope, offset, float(np.log(good / bad)))


def fitted(counts: list[tuple[float, bool, int]]) -> tuple[float, float]:
    """The slope and offset that turn scores into log odds, from (score, label, count)."""
    x, y, n = np.array(counts, float).reshape(-1, 3).T
    slope, offset = 0.0, 0.0
    for _ in range(50):  # Newton steps of a logistic regression with a light pull to zero
        p = 1 / (1 + np.exp(-np.clip(slope * x + offset, -30, 30)))
        gain = np.array([(n * (y - p) * x).sum() - 1e-3 * slope, (n * (y - p)).sum() - 1e-3 * offset])
        v = n * p * (1 - p)
        curve = np.array([[(v * x * x).sum() + 1e-3, (v * x).sum()], [(v * x).sum(), v.sum() + 1e-3]])
        slope, offset = np.clip(np.array([slope, offset]) + np.clip(np.linalg.solve(curve, gain), -20, 20), -1000, 1000)
    return float(slope), float(offset)


def classified(docs: DataFrame, model: Classifier, host: str = "source", part: str = "lang") -> DataFrame:
    """``docs`` without text, with p_text, p_host, p_part, p_good and kept.

    p_text is the classifier's own verdict; p_host and p_part are the shrunk
    rates of good ones among the other documents of the host and of its part;
    p_good combines them,
    and a document is kept from one half on.  Null hosts and parts are sites
    of their own.  Empty texts have no evidence and follow their site.  Columns
    of ``docs`` with the names of the new ones are replaced.
    """
    made = ["p_text", "p_host", "p_part", "p_good", "kept"]
    docs, restore = set_aside(docs, ["text", host, part], made)
    df = docs.mapInArrow(_scored(model.weight), docs.drop("text").schema.add("score", "double"))
    odds = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), F.col("score") * model.slope + model.offset))
    df = stored(df.withColumn("p_text", 1 / (1 + F.exp(-odds))), "scores")

    parts = df.groupBy(F.col(host).alias("_host"), F.col(part).alias("_part")).agg(F.count("*").alias("n"), F.sum("p_text").alias("good"), F.sum(F.col("p_text") ** 2).alias("squares"))
    parts = stored(parts, "sites")
    hosts = parts.groupBy("_host").agg(*(F.sum(c).alias(c) for c in ("n", "good", "squares")))
    total = hosts.agg(F.sum("n").alias("n"), F.sum("good").alias("good")).first()
    mean = (total["good"] or 0.0) / max(total["n"] or 0, 1)
    upper = hosts.select(F.col("_host").alias("_of"), F.col("n").alias("_host_n"), F.col("good").alias("_host_good"))
    sites = parts.join(upper, F.col("_host").eqNullSafe(F.col("_of"))).select("_host", "_part", F.col("n").alias("_n"), F.col("good").alias("_good"), "_host_n", "_host_good")

    df = df.join(sites, F.col(host).eqNullSafe(F.col("_host")) & F.col(part).eqNullSafe(F.col("_part")), "left")
    df = df.withColumn("p_host", _shrunk_without("_host_good", "_host_n", F.lit(mean), _weight(hosts)))
    df = df.withColumn("p_part", _shrunk_without("_good", "_n", F.col("p_host"), _weight(parts)))
    site = F.log(F.greatest(F.col("p_part"), F.lit(1e-6)) / F.greatest(1 - F.col("p_part"), F.lit(1e-6)))
    text = F.log(F.greatest(F.col("p_text"), F.lit(1e-12)) / F.greatest(1 - F.col("p_text"), F.lit(1e-12)))
    p_good = 1 / (1 + F.exp(-(text - model.prior + site)))
    return restore(df.withColumn("p_good", p_good).withColumn("kept", F.col("p_good") >= 0.5))


def _shrunk_without(good: str, n: str, above: Column, weight: float) -> Column:
    """A site's rate without the document itself, whose text already speaks for it; shrunk toward the rate ``above``."""
    return (F.greatest(F.col(good) - F.col("p_text"), F.lit(0.0)) + above * weight) / (F.col(n) - 1 + weight)


def _weight(sites: DataFrame) -> float:
    """The prior's weight in documents: the spread inside sites over the spread between them."""
    rate = F.col("good") / F.col("n")
    r = sites.agg(
        F.sum(F.col("squares") - F.col("good") * rate).alias("inside"), F.sum(F.col("n")).alias("n"), F.count("*").alias("k"),
        F.sum(F.col("n") * rate * rate).alias("a"), F.sum("good").alias("g"), F.sum(F.col("n") * F.col("n")).alias("nn"),
    ).first()
    low, high = PRIOR_DOCUMENTS
    if not r["k"] or r["k"] < 2 or r["n"] <= r["k"]:
        return high
    inside = r["inside"] / (r["n"] - r["k"])
    between = (r["a"] - r["g"] ** 2 / r["n"] - (r["k"] - 1) * inside) / (r["n"] - r["nn"] / r["n"])
    return min(max(inside / between, low), high) if between > 0 else high
