"""PNG encoding and decoding of RGBA rasters with NumPy and zlib.

Used inside Spark tasks to turn a tile's packed pixels into file bytes; no
imaging library is needed.  The encoder writes 8-bit RGBA, one IDAT chunk
and filter type 0; the decoder reads what the encoder writes plus the other
four standard scanline filters, which is enough to check round trips.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

PNG_SIGNATURE = b"\x89PNG\r\n\x1a\n"


def _chunk(kind: bytes, data: bytes) -> bytes:
    crc = zlib.crc32(kind + data) & 0xFFFFFFFF
    return struct.pack(">I", len(data)) + kind + data + struct.pack(">I", crc)


def unpack_argb(argb: np.ndarray) -> np.ndarray:
    """Packed ints (alpha << 24 | red << 16 | green << 8 | blue) to an (n, 4) RGBA byte array."""
    v = np.asarray(argb, dtype=np.int64) & 0xFFFFFFFF
    rgba = np.empty((v.shape[0], 4), dtype=np.uint8)
    rgba[:, 0] = (v >> 16) & 0xFF
    rgba[:, 1] = (v >> 8) & 0xFF
    rgba[:, 2] = v & 0xFF
    rgba[:, 3] = (v >> 24) & 0xFF
    return rgba


def encode_rgba(rgba: np.ndarray, width: int, height: int, level: int = 6) -> bytes:
    """PNG bytes of a row-major (height * width, 4) uint8 RGBA array."""
    pixels = np.ascontiguousarray(rgba, dtype=np.uint8).reshape(height, width * 4)
    raw = np.zeros((height, width * 4 + 1), dtype=np.uint8)
    raw[:, 1:] = pixels
    header = struct.pack(">IIBBBBB", width, height, 8, 6, 0, 0, 0)
    return (
        PNG_SIGNATURE
        + _chunk(b"IHDR", header)
        + _chunk(b"IDAT", zlib.compress(raw.tobytes(), level))
        + _chunk(b"IEND", b"")
    )


def encode_argb(argb: np.ndarray, width: int, height: int, level: int = 6) -> bytes:
    """PNG bytes of packed ARGB ints in row-major order."""
    return encode_rgba(unpack_argb(argb), width, height, level)


def _paeth(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    p = a.astype(np.int16) + b - c
    pa, pb, pc = np.abs(p - a), np.abs(p - b), np.abs(p - c)
    return np.where((pa <= pb) & (pa <= pc), a, np.where(pb <= pc, b, c)).astype(np.uint8)


def decode_rgba(data: bytes) -> tuple[int, int, np.ndarray]:
    """(width, height, (height, width, 4) uint8 array) of an 8-bit RGBA PNG."""
    if data[:8] != PNG_SIGNATURE:
        raise ValueError("not a PNG")
    pos, idat, width, height = 8, b"", 0, 0
    while pos < len(data):
        (length,) = struct.unpack(">I", data[pos : pos + 4])
        kind = data[pos + 4 : pos + 8]
        body = data[pos + 8 : pos + 8 + length]
        if kind == b"IHDR":
            width, height, depth, color, _, _, interlace = struct.unpack(">IIBBBBB", body)
            if depth != 8 or color != 6 or interlace != 0:
                raise ValueError("only 8-bit RGBA without interlace is supported")
        elif kind == b"IDAT":
            idat += body
        elif kind == b"IEND":
            break
        pos += 12 + length
    raw = np.frombuffer(zlib.decompress(idat), dtype=np.uint8).reshape(height, width * 4 + 1)
    out = np.zeros((height, width * 4), dtype=np.uint8)
    bpp = 4
    for row in range(height):
        kind, line = raw[row, 0], raw[row, 1:].copy()
        prev = out[row - 1] if row else np.zeros(width * 4, dtype=np.uint8)
        if kind == 0:
            pass
        elif kind == 2:
            line = (line + prev).astype(np.uint8)
        else:
            for i in range(width * 4):
                left = line[i - bpp] if i >= bpp else 0
                up = prev[i]
                up_left = prev[i - bpp] if i >= bpp else 0
                if kind == 1:
                    line[i] = (int(line[i]) + int(left)) & 0xFF
                elif kind == 3:
                    line[i] = (int(line[i]) + (int(left) + int(up)) // 2) & 0xFF
                elif kind == 4:
                    line[i] = (int(line[i]) + int(_paeth(np.uint8(left), np.uint8(up), np.uint8(up_left)))) & 0xFF
        out[row] = line
    return width, height, out.reshape(height, width, 4)
