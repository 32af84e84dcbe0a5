"""Detection of word sequences that repeat themselves back to back.

A run of period q is a stretch in which words q apart are identical.  Whoever
is in a run of at least four periods occurs in it four times, so a word that
is rarer within its segment can only separate runs: the segment is split
there, and the parts, in which other words are now rare, are split again until
nothing changes.  Only what survives, mostly the runs themselves, is scanned
for the lags at which its words come back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from isotherm.llm.columns import set_aside
from isotherm.llm.words import chunks, scan, spaced_texts

RESULT = "n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _ranks(key: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dense numbers for equal keys, the order that sorts them, and where each group starts in it."""
    order = np.argsort(key, kind="stable")
    heads = np.flatnonzero(np.diff(key[order], prepend=key[order[:1]] - 1)) if len(key) else order
    rank = np.empty(len(key), np.int64)
    rank[order] = np.repeat(np.arange(len(heads)), np.diff(heads, append=len(key)))
    return rank, order, heads


def surviving(word: np.ndarray, text: np.ndarray, times: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words left by the splitting, and the segment of each; ``word`` holds dense numbers.

    Every word left occurs ``times`` times or more in its segment, which is a
    stretch of ``shortest`` neighbours or more.
    """
    at, segment = np.arange(len(word)), text
    places, segments, used = [at[:0]], [text[:0]], 0
    while len(at):
        segment = np.cumsum(np.diff(segment, prepend=segment[0]) != 0)
        rank, _, heads = _ranks(segment * (word.max() + 1) + word[at])
        count = np.diff(heads, append=len(at))
        rare = (count[rank] < times) | (np.bincount(segment)[segment] < shortest)
        split = np.zeros(segment[-1] + 1, bool)
        split[segment[rare]] = True
        stable = ~split[segment]
        places.append(at[stable])
        segments.append(segment[stable] + used)
        used += len(split)
        live = ~stable & ~rare
        at, segment = at[live], segment[live]
        if len(at):
            segment = np.cumsum((np.diff(at, prepend=at[0]) > 1) | (np.diff(segment, prepend=segment[0]) != 0))
    place, segment = np.concatenate(places), np.concatenate(segments)
    order = np.argsort(place)
    return place[order], np.cumsum(np.diff(segment[order], prepend=-1) != 0)


def runs_of(word: np.ndarray, text: np.ndarray, times: int = 4, shortest: int = 6) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and smallest period of every maximal run, by first word, then period.

    For periods of more than half a width and up to it, the next place where
    ``width`` words come back lies one period ahead, all along the run but its
    last words.  So a stretch of equal lags tells the whole run.  Doubling the
    width reaches every period with one sort each.
    """
    place, segment = surviving(word, text, times, shortest)
    found, width = [(place[:0],) * 3], 1
    heads = np.flatnonzero(np.diff(segment, prepend=-1))
    size = np.diff(heads, append=len(segment))
    left = np.repeat(heads + size, size) - np.arange(len(place))
    size = np.repeat(size, size)
    rank = _ranks(segment * (word.max() + 1) + word[place])[0] if len(place) else place
    live = np.arange(len(place))  # words at which ``width`` words of a large enough segment start
    while len(live):
        group, order, heads = _ranks(rank[live])
        lag = np.diff(live[order], append=0)
        lag[heads[1:] - 1] = 0
        lag[-1] = 0
        ahead = np.zeros(len(place), np.int64)
        ahead[live[order]] = lag
        ahead[(2 * ahead <= width) | (ahead > width)] = 0
        edge = np.flatnonzero(np.diff(ahead, prepend=0, append=0))
        first, last, period = edge[:-1], edge[1:] - 1, ahead[edge[:-1]]
        length = last - first + width + period
        fits = (period > 0) & (length >= np.maximum(shortest, times * period))
        found.append((place[first[fits]], length[fits], period[fits]))

        # Words that come back nowhere cannot do so in longer sequences.
        again = np.zeros(len(place) + width, bool)
        again[live] = np.diff(heads, append=len(live))[group] > 1
        live = live[again[live] & again[live + width] & (left[live] >= 2 * width) & (size[live] >= times * (width + 1))]
        pair = rank[live] * (len(place) + 1) + rank[live + width]
        rank = np.full(len(place), -1)
        rank[live] = _ranks(pair)[0]
        width *= 2
    start, length, period = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapsed(times: int, shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
        for batch in batches:
            for low, high in chunks(batch.column("text")):
                part = batch.slice(low, high - low)
                words = scan(part.column("text"))
                text = words.text_of
                start, length, period = runs_of(_ranks(words.key)[0], text, times, shortest)
                edges = np.zeros(len(text) + 1, np.int64)
                np.add.at(edges, start + period, 1)
                np.subtract.at(edges, start + length, 1)
                data, bounds = spaced_texts(words, np.cumsum(edges[:-1]) == 0)
                own = text[start]
                fields = [pa.array(x, pa.int64()) for x in (start - words.first[own], length, period)]
                offsets = np.searchsorted(own, np.arange(high - low + 1)).astype(np.int32)
                runs = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, fields=list(kind)))
                rest = pa.LargeStringArray.from_buffers(high - low, pa.py_buffer(bounds), pa.py_buffer(data)).cast(pa.string())
                other = [c for c in part.schema.names if c != "text"]
                columns = [*(part.column(c) for c in other), pa.array(np.diff(words.first), pa.int64()), runs, rest]
                yield pa.RecordBatch.from_arrays(columns, [*other, "n_words", "runs", "collapsed"])

    return run


def collapse_runs(docs: DataFrame, times: int = 4, shortest: int = 6) -> DataFrame:
    """Find the periodic runs of every text and take out all but their first period.

    Words are separated by white space.  A run is a stretch of words with
    smallest period q, of at least ``times`` * q and ``shortest`` words, that
    no neighbouring word extends.  Returns the columns of ``docs`` but text,
    and n_words, runs (by start, then period; starts are word numbers from 0)
    and collapsed: the words that lie in no run after its first q words, joined
    by one space.  Null and blank texts have no words, no runs and an empty
    collapsed text.  Texts are judged one by one, whole, so repeated rows have
    equal results.  A column of ``docs`` with the name of a new one is replaced.
    """
    if times < 4:
        raise ValueError("runs of fewer than 4 periods are not told apart by single lags")
    made = ["n_words", "runs", "collapsed"]
    docs, restore = set_aside(docs, ["text"], made)
    schema = StructType([*docs.drop("text").schema.fields, *StructType.fromDDL(RESULT).fields])
    return restore(docs.mapInArrow(_collapsed(times, shortest), schema))
