"""Removal of long word sequences that occur more than once in a corpus.

Texts are parsed by recompression: in every round runs of one symbol, then
pairs of symbols, become one new symbol.  A new symbol's name is computed from
what it stands for, so all tasks give equal sequences the same name without
exchanging a dictionary.  Every symbol also knows which words decided that it
exists.  A window that holds all of these has the same symbol at the same
place wherever it occurs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.columns import set_aside
from isotherm.llm.joins import join_counted
from isotherm.llm.storage import stored
from isotherm.llm.words import Words, chunks, joined, scan, sequences, spaced_texts, text_bytes

# After four rounds some 20 words decide a symbol, which leaves a window of 35 words room to hold one.
ROUNDS = 4

_PLACE = np.uint64((1 << 28) - 1)
_LEVEL = np.uint64(61)
_NONE = np.iinfo(np.uint64).max
_FACTOR = 0x9E3779B97F4A7C15


class Symbols(NamedTuple):
    """name, start: fingerprint and first word; low, high: the range of words that decided the symbol.

    Where the end of a text took part in that, low is -1 or high is beyond all words.
    """

    name: np.ndarray
    start: np.ndarray
    low: np.ndarray
    high: np.ndarray


def parse(words: Words, rounds: int = ROUNDS) -> list[Symbols]:
    """The symbols of all texts before the first and after every round; none spans two texts."""
    count = len(words.key)
    start = np.arange(count)
    levels = [Symbols(words.key, start, start, start + 1)]
    text = words.text_of
    for turn in range(rounds if count else 0):
        name, start, low, high = levels[-1]
        begins = np.append(True, np.diff(text[start]) != 0)
        heads = np.flatnonzero(begins | np.append(True, name[1:] != name[:-1]))
        times = np.diff(heads, append=len(name))
        # A run ends where its neighbours differ, so these take part too.
        before, after = _neighbours(low, high, begins, count)
        low = np.minimum(np.minimum.reduceat(low, heads), before[heads])
        high = np.maximum(np.maximum.reduceat(high, heads), after[heads + times - 1])
        name, start, begins = name[heads], start[heads], begins[heads]
        run = np.flatnonzero(times > 1)
        name[run] = joined(name[run], times[run].astype(np.uint64))

        # Half of all names, drawn by one bit, look for a partner of the other half behind them, which look ahead.
        second = ((name >> np.uint64(7 + turn)) & np.uint64(1)).astype(bool)
        before, after = _neighbours(low, high, begins, count)
        reach_low = np.minimum(low, np.where(second, before, np.append(low[1:], count)))
        reach_high = np.maximum(high, np.where(second, np.append(0, high[:-1]), after))
        pair = np.flatnonzero(~second[:-1] & second[1:] & ~begins[1:])
        name[pair] = joined(name[pair], name[pair + 1])
        keep = np.ones(len(name), bool)
        keep[pair + 1] = False
        levels.append(Symbols(name[keep], start[keep], reach_low[keep], reach_high[keep]))
    return levels


def _neighbours(low: np.ndarray, high: np.ndarray, begins: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """``low`` of the symbol before each and ``high`` of the one behind it, or a value out of reach at a text's ends."""
    before = np.where(begins, -1, np.append(-1, low[:-1]))
    after = np.where(np.append(begins[1:], True), count + 1, np.append(high[1:], count + 1))
    return before, after


def anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, list[Symbols]]:
    """For each word, whether a window starts there, and the symbol that stands for the window.

    That is the anchor: of the symbols that words of the window alone decided,
    one of the highest level, and of these the one with the least name.  Equal
    windows have it at the same place, and neighbouring windows mostly share it.
    An anchor holds its level from bit 61 on, counted from the top, and its first word in the last 28 bits.
    """
    count = len(words.key)
    levels = parse(words)
    room = words.room(window)
    # Row j has values that hold for 2**j windows from each word on.
    spans = np.full((window.bit_length(), count), _NONE)
    open_ = room.copy()
    for depth, (name, start, low, high) in enumerate(reversed(levels)):
        left = np.concatenate([[0], np.cumsum(open_)])
        first, behind = np.maximum(high - window, 0), low + 1
        fit = np.flatnonzero((low >= 0) & (high <= count) & (high - low <= window))
        fit = fit[left[behind[fit]] > left[first[fit]]]
        if not len(fit):
            continue
        first, behind = first[fit], behind[fit]
        score = (np.uint64(depth) << _LEVEL) | ((name[fit] >> np.uint64(3)) & ~_PLACE) | start[fit].astype(np.uint64)
        power = np.frexp((behind - first).astype(float))[1] - 1
        flat = spans.reshape(-1)
        np.minimum.at(flat, power * count + first, score)
        np.minimum.at(flat, power * count + behind - (1 << power), score)
        covered = np.cumsum(np.bincount(first, minlength=count + 1) - np.bincount(behind, minlength=count + 1))
        open_ &= covered[:-1] == 0
        if not open_.any():
            break
    for j in range(len(spans) - 1, 0, -1):
        half = 1 << (j - 1)
        np.minimum(spans[j - 1], spans[j], out=spans[j - 1])
        np.minimum(spans[j - 1][half:], spans[j][: max(count - half, 0)], out=spans[j - 1][half:])
    return room, spans[0], levels


def contexts(words: Words, levels: list[Symbols], anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each anchor, and a fingerprint of its symbol and of all words that decided it."""
    factor = np.full(len(words.key) + 1, _FACTOR, np.uint64)
    back = np.full(len(words.key) + 1, pow(_FACTOR, -1, 1 << 64), np.uint64)
    factor[0] = back[0] = 1
    factor, back = np.multiply.accumulate(factor), np.multiply.accumulate(back)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words.key * factor[:-1], dtype=np.uint64)])
    place, depth = (anchor & _PLACE).astype(np.int64), (anchor >> _LEVEL).astype(np.int64)
    out = np.zeros(len(anchor), np.uint64)
    for turn, (name, start, low, high) in enumerate(reversed(levels)):
        own = np.flatnonzero(depth == turn)
        at = np.searchsorted(start, place[own])
        out[own] = joined(name[at], (sums[high[at]] - sums[low[at]]) * back[low[at]])
    return place, out


def _blocks(window: int):
    """Rows for runs of windows with one anchor: what surrounds the anchor, and all words that the run covers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in chunks(batch.column("text"), 1 << 22):
                part = batch.slice(low, high - low)
                words = scan(part.column("text"))
                room, best, levels = anchors(words, window)
                at = np.flatnonzero(room)
                if not len(at):
                    continue
                text = words.text_of
                new = np.ones(len(at), bool)
                new[1:] = (best[at][1:] != best[at][:-1]) | (text[at][1:] != text[at][:-1])
                head = np.flatnonzero(new)
                first, last = at[head], at[np.append(head[1:], len(at)) - 1]
                anchor, near = contexts(words, levels, best[first])
                edge = sequences(words.key, window)
                shape = ((anchor - first) * window + last - first).astype(np.uint64)
                whole = joined(joined(edge[first], edge[last]), shape)
                doc = text[first]
                begin = words.first[doc]
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), part.column("text_key").take(pa.array(doc))]
                    + [pa.array(near.view(np.int64)), pa.array(whole.view(np.int64)), pa.array((first - begin).astype(np.int32)), pa.array((last - begin).astype(np.int32))],
                    ["doc_id", "text_key", "near", "whole", "first", "last"],
                )

    return run


def _windows(window: int):
    """The fingerprint of every window that starts in one of a text's blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = batch.column("blocks").to_pylist()
            for low, high in chunks(batch.column("text")):
                part = batch.slice(low, high - low)
                words = scan(part.column("text"))
                keys = sequences(words.key, window)
                doc, at = [], []
                for i, own in enumerate(blocks[low:high]):
                    for b in own:
                        starts = np.arange(b["first"], b["last"] + 1)
                        at.append(starts)
                        doc.append(np.full(len(starts), i))
                doc, at = np.concatenate(doc), np.concatenate(at)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(doc)), part.column("text_key").take(pa.array(doc)), pa.array(at.astype(np.int32)), pa.array(keys[words.first[doc] + at].view(np.int64))],
                    ["doc_id", "text_key", "first", "window"],
                )

    return run


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, digest, rest = [], [], [], []
            spans = batch.column("blocks").to_pylist()
            for low, high in chunks(batch.column("text")):
                words = scan(batch.column("text").slice(low, high - low))
                edges = np.zeros(len(words.start) + 1, np.int64)
                for i, first in enumerate(words.first[:-1]):
                    for s in spans[low + i] or ():
                        edges[first + s["first"]] += 1
                        edges[first + s["last"] + window] -= 1
                keep = np.cumsum(edges[:-1]) == 0
                data, bounds = spaced_texts(words, keep)
                digest += [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(bounds[:-1], bounds[1:])]
                rest += _without(words, keep, text_bytes(batch.column("text").slice(low, high - low))[1])
                total.append(np.diff(words.first))
                kept = np.concatenate([[0], np.cumsum(keep)])[words.first]
                removed.append(total[-1] - np.diff(kept))
            sums = [pa.array(np.concatenate([np.empty(0, np.int64), *x])) for x in (total, removed)]
            names = [*batch.schema.names[:-1], "n_words", "n_removed", "kept_sha256", "rest"]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *sums, pa.array(digest, pa.string()), pa.array(rest, pa.string())], names)

    return run


def _without(words: Words, keep: np.ndarray, offsets: np.ndarray) -> list[str | None]:
    """Each text without the words that aren't kept and the white space behind them; None where nothing goes.

    Behind the last word of a text, white space stays.
    """
    out: list[str | None] = [None] * (len(words.first) - 1)
    for i in np.unique(words.text_of[~keep]).tolist():
        a, b = words.first[i], words.first[i + 1]
        own = keep[a:b]
        change = np.flatnonzero(np.diff(own, prepend=True, append=True)) + a
        parts, at = [], offsets[i]
        for first, behind in zip(change[::2].tolist(), change[1::2].tolist()):
            parts.append(words.data[at : words.start[first]])
            at = words.start[behind] if behind < b else words.end[b - 1]
        out[i] = np.concatenate([*parts, words.data[at : offsets[i + 1]]]).tobytes().decode()
    return out


def cut_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """Take out every word covered by ``window`` words that also start anywhere else in ``docs``.

    Returns all columns of ``docs`` (doc_id and text among them) and n_words,
    n_removed, kept_sha256 (of the kept words joined by spaces) and rest: the
    text without the repeated passages, with all other white space and line
    breaks as they were, or null where nothing was removed.  Other columns of
    these names are replaced.  Windows
    are judged on the input, so all copies of a passage go.  Null, blank and
    shorter texts lose nothing; repeated rows are copies of each other.

    Equal windows share the high-level symbol inside them that stands for them.
    Blocks of windows around a symbol that occurs once are done.  Where whole
    blocks are equal, all their windows are repeats.  Only blocks that are
    partly equal, at the ends of repeated passages, are compared window by
    window, with one copy of each kind of block.
    """
    made = ["n_words", "n_removed", "kept_sha256", "rest"]
    docs, restore = set_aside(docs, ["doc_id", "text"], made)
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    keyed = docs.select("doc_id", "text_key", "text")
    place = "doc_id long, text_key long, "
    blocks = stored(keyed.mapInArrow(_blocks(window), place + "near long, whole long, first int, last int"), "blocks")
    shared = blocks.groupBy("near").agg(F.count("*").alias("times")).where("times > 1")
    blocks = stored(join_counted(blocks, shared, ["near"], blocks.count()), "shared-blocks")

    kinds = blocks.groupBy("near", "whole").agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "text_key", "first", "last")).alias("one"))
    kinds = stored(kinds, "kinds")
    span = F.struct("first", "last").alias("span")
    copies = join_counted(blocks, kinds.where("times > 1").select("near", "whole", "times"), ["near", "whole"], blocks.count())
    copies = copies.select("doc_id", "text_key", span)
    partly = kinds.groupBy("near").agg(F.count("*").alias("times"), F.min("times").alias("least")).where("least = 1").drop("least")
    edges = join_counted(kinds.select("near", "one"), partly, ["near"], kinds.count()).select("one.*")

    def beside(texts: DataFrame, spans: DataFrame, how: str) -> DataFrame:
        own = spans.groupBy("doc_id", "text_key").agg(F.collect_list("span").alias("blocks"))
        own = own.select(F.col("doc_id").alias("d"), F.col("text_key").alias("t"), "blocks")
        return texts.join(own, F.col("doc_id").eqNullSafe(F.col("d")) & F.col("text_key").eqNullSafe(F.col("t")), how).drop("d", "t")

    checked = beside(keyed, edges.select("doc_id", "text_key", span), "inner")
    windows = stored(checked.mapInArrow(_windows(window), place + "first int, window long").distinct(), "windows")
    again = windows.groupBy("window").agg(F.count("*").alias("times")).where("times > 1")
    found = join_counted(windows, again, ["window"], windows.count()).select("doc_id", "text_key", F.struct("first", F.col("first").alias("last")).alias("span"))

    columns = docs.drop("text_key").columns
    marked = beside(docs, copies.unionByName(found), "left").select(*columns, "blocks")
    schema = marked.drop("blocks").schema.add("n_words", "long").add("n_removed", "long").add("kept_sha256", "string").add("rest", "string")
    return restore(marked.mapInArrow(_cut(window), schema))
