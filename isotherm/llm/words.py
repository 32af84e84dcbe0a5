"""Words of many texts at once, as numpy arrays over the bytes of an Arrow column.

A word is a maximal run of bytes that a table marks as word bytes.  All
separators are ASCII, so runs of UTF-8 bytes are runs of characters.  Words
and word sequences are compared by 64-bit fingerprints; two different ones
share a fingerprint with a chance of 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
CHUNK_BYTES = 1 << 20

_M1 = np.uint64(0x9E3779B97F4A7C15)
_M2 = np.uint64(0xC2B2AE3D27D4EB4F)
_S29, _S32 = np.uint64(29), np.uint64(32)
# A multiplier and shift that spread every bit of a block over all 64 (the finalizer of MurmurHash3).
_M3, _M4, _S33 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53), np.uint64(33)
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


def _table(separators: bytes) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    table[list(separators)] = False
    return table


# Words between white space, and words of ASCII letters, digits and any non-ASCII character.
SPACED = _table(WHITE_SPACE)
ALPHANUMERIC = _table(bytes(b for b in range(128) if not chr(b).isalnum()))

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Words(NamedTuple):
    """start, end: byte positions; key: fingerprints; first: the index of each text's first word, and the total."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    first: np.ndarray

    @property
    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def room(self, size: int) -> np.ndarray:
        """For each word, whether ``size`` words of its text start there."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        return np.arange(len(self.start)) + size <= last


def spaced_texts(words: Words, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words marked in ``keep``, joined by one space in each text: all bytes, and where each text starts."""
    data, text = words.data, words.text_of
    start, end, own = words.start[keep], words.end[keep], text[keep]
    follows = np.append(own[1:] == own[:-1], False) if len(own) else np.empty(0, bool)
    edges = np.zeros(len(data) + 2, np.int8)
    edges[start] += 1
    np.subtract.at(edges, end + follows, 1)
    sizes = np.zeros(len(words.first), np.int64)
    np.add.at(sizes, own + 1, end + follows - start)
    inside = np.cumsum(edges[: len(data)], dtype=np.int8).astype(bool)
    return np.where(SPACED[data], data, np.uint8(32))[inside], np.cumsum(sizes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row and the n + 1 positions between them; null reads as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``limit`` bytes of text, or one longer text each."""
    _, offsets = text_bytes(texts)
    low = 0
    while low < len(texts):
        high = int(np.searchsorted(offsets, offsets[low] + limit, side="right")) - 1
        high = min(max(high, low + 1), len(texts))
        yield low, high
        low = high


def scan(texts: pa.Array, table: np.ndarray = SPACED, lower: bool = False) -> Words:
    """All words of all texts; ``lower`` turns A-Z into a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    start, end = _runs(table[data], offsets)
    return Words(data, start, end, fingerprints(data, start, end), np.searchsorted(start, offsets))


def _runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    filled = offsets[1:] > offsets[:-1]
    at, last = offsets[:-1][filled], offsets[1:][filled] - 1
    opens[at], closes[last] = inside[at], inside[last]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def _spread(key: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit values that lets each input bit reach every output bit."""
    key = (key ^ (key >> _S33)) * _M3
    key = (key ^ (key >> _S33)) * _M4
    return key ^ (key >> _S33)


def fingerprints(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One fingerprint for each byte range, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))
    size = end - start
    key = (size.astype(np.uint64) + np.uint64(1)) * _M2
    live = np.arange(len(start))
    step = 0
    while len(live):
        left = size[live] - step
        block = eights[start[live] + step] & _KEEP[np.minimum(left, 8)]
        key[live] = _spread(key[live] ^ block)
        step += 8
        live = live[left > 8]
    return key


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Fingerprints of pairs, which depend on the order."""
    mixed = (left * _M1 + (left >> _S29)) ^ (right * _M2)
    mixed = (mixed ^ (mixed >> _S32)) * _M1
    return mixed ^ (mixed >> _S29)


def sequences(key: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of all runs of ``size`` neighbours, by doubling; runs may cross texts."""
    if len(key) < size:
        return np.empty(0, np.uint64)
    count = len(key) - size + 1
    power, width, done, out = key, 1, 0, None
    while True:
        if size & width:
            part = power[done : done + count]
            out = part if out is None else joined(out, part)
            done += width
        if done == size:
            return out
        power = joined(power[:-width], power[width:])
        width *= 2
