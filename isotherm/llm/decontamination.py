"""Finding evaluation items inside training documents.

A set join by prefix filtering: the tokens of an item's windows are shingles
of three words, ordered by how rare they are in the documents.  A window that
must be contained whole needs one token to match, its rarest, so only that one
is joined; positions and lengths then say where the window would lie, and its
words decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from isotherm.llm.columns import set_aside
from isotherm.llm.storage import stored
from isotherm.llm.words import ALPHANUMERIC, chunks, scan, sequences

SHINGLE_WORDS = 3
# Size in bits of the filter that every task gets; it does not grow with the benchmark.
FILTER_BITS = 1 << 24


def _item_windows(size: int):
    """The windows of each item, with their words, shingles and filter places."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in chunks(batch.column("text")):
                part = batch.slice(low, high - low)
                words = scan(part.column("text"), ALPHANUMERIC, lower=True)
                rows = []
                for item, a, b in zip(part.column("item_id").to_pylist(), words.first[:-1], words.first[1:]):
                    length = min(size, b - a)
                    for at in range(a, b - length + 1 if length else a):
                        key = words.key[at : at + length]
                        width = min(SHINGLE_WORDS, length)
                        tokens = sequences(key, width)
                        rows.append((item, key.view(np.int64), width, tokens.view(np.int64)))
                names = ["item_id", "words", "width", "tokens"]
                types = [part.schema.field("item_id").type, pa.list_(pa.int64()), pa.int32(), pa.list_(pa.int64())]
                columns = list(zip(*rows)) or [[]] * 4
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return run


def _stretches(bits: np.ndarray, widths: list[int]):
    """Word counts, and every stretch of words whose shingles all pass the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for low, high in chunks(batch.column("text")):
                words = scan(batch.column("text").slice(low, high - low), ALPHANUMERIC, lower=True)
                counts.append(np.diff(words.first))
                own: list[list] = [[] for _ in range(high - low)]
                text = words.text_of
                for width in widths:
                    tokens = sequences(words.key, width)
                    place = tokens & np.uint64(FILTER_BITS - 1)
                    hit = (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1
                    at = np.flatnonzero(hit.astype(bool) & words.room(width)[: len(tokens)])
                    if not len(at):
                        continue
                    new = np.flatnonzero((np.diff(at, prepend=-2) > 1) | (np.diff(text[at], prepend=-1) != 0))
                    for a, b in zip(at[new].tolist(), at[np.append(new[1:], len(at)) - 1].tolist()):
                        own[text[a]].append({"width": width, "at": a - int(words.first[text[a]]), "words": words.key[a : b + width].view(np.int64), "tokens": tokens[a : b + 1].view(np.int64)})
                found += own
            stretch = pa.struct([("width", pa.int32()), ("at", pa.int64()), ("words", pa.list_(pa.int64())), ("tokens", pa.list_(pa.int64()))])
            total = np.concatenate(counts) if counts else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in batch.schema.names if c != "text"), pa.array(total, pa.int64()), pa.array(found, pa.list_(stretch))],
                [*(c for c in batch.schema.names if c != "text"), "n_words", "stretches"],
            )

    return run


def _filter(tokens: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the places of all tokens; at most FILTER_BITS / 64 rows reach the driver."""
    place = F.col("token").bitwiseAND(F.lit(FILTER_BITS - 1))
    parts = tokens.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(F.expr("shiftleft(1L, cast(token & 63 as int))")).alias("bits"))
    out = np.zeros(FILTER_BITS // 64, np.int64)
    for row in parts.toLocalIterator():
        out[row["at"]] = row["bits"]
    return out.view(np.uint8)


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Per document: all columns but text, and n_words, n_hit, items.

    ``docs`` has a text column, ``benchmark`` has item_id and text.  Words are
    lower-cased runs of letters, digits and non-ASCII characters.  A window is
    ``window_words`` words of an item in a row, or the whole item where it is
    shorter.  n_hit counts the document's words inside any occurrence of a
    window; items is the sorted array of items with an occurring window.  Null
    and blank texts have no words and no hits, an item without words is never
    found, and repeated items or documents each count for themselves.  Columns of
    ``docs`` with the names of the new ones are replaced.
    """
    docs, restore = set_aside(docs, ["text"], ["n_words", "n_hit", "items"])
    kind = benchmark.schema["item_id"].dataType.simpleString()
    windows = benchmark.select("item_id", "text").mapInArrow(_item_windows(window_words), f"item_id {kind}, words array<long>, width int, tokens array<long>")
    windows = stored(windows.distinct(), "item-windows")
    bits = _filter(windows.select(F.explode("tokens").alias("token")))
    widths = sorted(r["width"] for r in windows.select("width").distinct().collect())

    new = StructType.fromDDL("n_words long, stretches array<struct<width:int,at:long,words:array<long>,tokens:array<long>>>")
    schema = StructType([*docs.drop("text").schema.fields, *new.fields])
    read = docs.mapInArrow(_stretches(bits, widths), schema).withColumn("_place", F.monotonically_increasing_id())
    read = stored(read, "stretches")
    stretches = read.select("_place", F.explode("stretches").alias("s"))
    tokens = stretches.select("_place", "s.at", "s.words", F.posexplode("s.tokens").alias("after", "token"))

    counts = tokens.groupBy("token").agg(F.count("*").alias("times"))
    distinct = windows.select(F.col("words").alias("window"), "tokens").distinct()
    parts = distinct.select("window", F.posexplode("tokens").alias("offset", "token")).join(counts, "token")
    rarest = parts.groupBy("window").agg(F.min(F.struct("times", "token", "offset")).alias("r"), F.count("*").alias("n"), F.first(F.size("window")).alias("length"))
    # A window with a token that no document has cannot occur.
    rarest = rarest.where(F.col("n") == F.col("length") - F.least(F.col("length"), F.lit(SHINGLE_WORDS)) + 1)
    rarest = rarest.select("window", "length", F.col("r.token").alias("token"), F.col("r.offset").alias("offset"))

    first = F.col("after") - F.col("offset")
    found = tokens.join(rarest, "token").withColumn("first", first).where("first >= 0 and first + length <= size(words)")
    found = found.where(F.slice("words", F.col("first") + 1, F.col("length")) == F.col("window"))
    found = stored(found.select("_place", (F.col("at") + F.col("first")).alias("start"), "length", "window").distinct(), "found")

    covered = found.select("_place", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word")).distinct().groupBy("_place").agg(F.count("*").alias("n_hit"))
    named = found.select("_place", "window").distinct().join(windows.select("item_id", F.col("words").alias("window")).distinct(), "window")
    items = named.select("_place", "item_id").distinct().groupBy("_place").agg(F.sort_array(F.collect_list("item_id")).alias("items"))
    out = read.drop("stretches").join(covered.join(items, "_place"), "_place", "left").drop("_place")
    return restore(out.withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)), "items": F.coalesce("items", F.array().cast(f"array<{kind}>"))}))
