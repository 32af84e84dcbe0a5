"""Packing of tokenized documents into sequences of one length.

Concatenate and cut: all documents form one line of tokens, which is cut into
sequences wherever it is full.  A document's place in the line is the tokens
of the tasks before its own plus those before it in its task, so only one
total per task has to be gathered.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.columns import set_aside
from isotherm.llm.storage import stored
from isotherm.llm.words import _LOWER, SPACED, _runs, chunks, fingerprints, text_bytes

VOCABULARY = "word_bpe_49k.json"
_TEXT_BYTES = 1 << 23
_KNOWN_WORDS = 1 << 20

_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
# Marks that the vocabulary never joins to a letter beside them.
_MARK = np.zeros(256, bool)
_MARK[list(b',.!?;:()"#*$%&-/')] = True


class WordTokens:
    """Token ids of whole texts from the ids of their distinct parts.

    The vocabulary drops white space and never joins across it, nor between a
    letter and a mark, so each distinct part is encoded once and remembered.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.keys, self.at, self.size = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        data, offsets = text_bytes(texts)
        if b"<|" not in data.tobytes():  # the strings of special tokens keep their case
            data = _LOWER[data]
        start, end = _runs(SPACED[data], offsets)
        seam = np.zeros(len(data) + 1, bool)
        seam[1:-1] = (_LETTER[data[:-1]] & _MARK[data[1:]]) | (_MARK[data[:-1]] & _LETTER[data[1:]])
        seam[offsets] = False
        seam = np.flatnonzero(seam)
        start, end = np.sort(np.concatenate([start, seam])), np.sort(np.concatenate([end, seam]))
        keys, sample, part = np.unique(fingerprints(data, start, end), return_index=True, return_inverse=True)
        self._learn(data, start[sample], end[sample], keys)
        known = np.searchsorted(self.keys, keys)[part]
        size, at = self.size[known], self.at[known]
        ends = np.cumsum(size)
        ids = self.ids[np.repeat(at - (ends - size), size) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[np.searchsorted(start, offsets)]
        return [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, keys: np.ndarray) -> None:
        if len(self.keys) > _KNOWN_WORDS:
            self._forget()
        new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
        parts = [data[a:b].tobytes().decode() for a, b in zip(start[new].tolist(), end[new].tolist())]
        found = [x.ids for x in self.model.encode_batch_fast(parts, add_special_tokens=False)]
        size = np.array([len(x) for x in found], np.int64)
        at = len(self.ids) + np.cumsum(size) - size
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32, int(size.sum()))])
        all_keys = np.concatenate([self.keys, keys[new]])
        order = np.argsort(all_keys, kind="stable")
        self.keys = all_keys[order]
        self.at, self.size = np.concatenate([self.at, at])[order], np.concatenate([self.size, size])[order]


def _tokenized(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encode, task, before = WordTokens(path), TaskContext.get().partitionId(), 0
        tail = np.array([end_id], np.uint32)
        for batch in batches:
            for low, high in chunks(batch.column("text"), _TEXT_BYTES):
                part = batch.slice(low, high - low)
                ids = [np.concatenate([x, tail]) for x in encode(part.column("text"))]
                size = np.array([len(x) for x in ids], np.int64)
                ahead = before + np.cumsum(size) - size
                before += int(size.sum())
                other = [c for c in part.schema.names if c != "text"]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in other), pa.array([x.astype("<u4").tobytes() for x in ids], pa.binary()), pa.array(size), pa.array(np.full(len(ids), task)), pa.array(ahead)],
                    [*other, "ids", "doc_tokens", "task", "ahead"],
                )

    return run


def pack(docs: DataFrame, vocabulary_dir: str | None = None, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize ``docs`` and cut them into sequences of ``length`` tokens.

    Returns one row per piece of a document: all columns but text, start and
    length of the piece in its document, ids (little-endian unsigned 32-bit),
    doc_tokens, sequence_id and offset in the sequence.  Every document ends
    with ``end_id``; null and blank texts consist of it alone.  All sequences
    are full but the last.  Columns of ``docs`` with the names of the new ones
    are replaced.  ``vocabulary_dir`` holds the vocabulary file and
    defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY)
    made = ["start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    docs, restore = set_aside(docs, ["text"], made)
    columns = [c for c in docs.columns if c != "text"]
    schema = docs.drop("text").schema.add("ids", "binary").add("doc_tokens", "long").add("task", "long").add("ahead", "long")
    tokens = stored(docs.mapInArrow(_tokenized(path, end_id), schema), "tokens")
    totals = tokens.groupBy("task").agg(F.sum("doc_tokens").alias("total"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))

    placed = tokens.join(F.broadcast(totals), "task").withColumn("at", F.col("base") + F.col("ahead"))
    last = F.expr(f"(at + doc_tokens - 1) div {length}")
    pieces = placed.withColumn("sequence_id", F.explode(F.sequence(F.expr(f"at div {length}"), last)))
    begin = F.greatest(F.lit(0), F.col("sequence_id") * length - F.col("at"))
    end = F.least(F.col("doc_tokens"), (F.col("sequence_id") + 1) * length - F.col("at"))
    pieces = pieces.withColumns({"start": begin, "length": end - begin, "offset": (F.col("at") + begin) % length})
    ids = F.expr("substring(ids, cast(start * 4 + 1 as int), cast(length * 4 as int))")
    return restore(pieces.withColumn("ids", ids))
