"""Words and shingles of whole Arrow batches of text, as arrays of 64-bit hashes.

A word is a run of bytes other than space and U+0009 to U+000D, with A-Z lower-cased. All
of them are single bytes in UTF-8, so words are found in the raw bytes without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text worked on at a time; a longer text is a block of its own.
BLOCK_BYTES = 1 << 20
# Bytes over which words are hashed together, so that tables of powers stay small; a longer word has its own.
_SPAN = 1 << 18

_ODD = 0x9E3779B97F4A7C15
_BASE = 0xD1342543DE82EF95
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, 9, 10, 11, 12, 13]] = True
_BYTE_VALUES = np.random.default_rng(20240301).integers(1, 1 << 63, 256, dtype=np.uint64)[LOWER]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    size = 1 << bits
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size + 1, base, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


@dataclass
class Words:
    """Words of a run of documents: hashes, byte ranges, and the first word of each document (plus the end)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)), rows


def blocks(offsets: np.ndarray, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``limit`` bytes each, or one longer row."""
    at, rows = 0, len(offsets) - 1
    while at < rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield at, min(end, rows)
        at = min(end, rows)


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Words of the documents whose bytes lie at ``offsets`` in ``data``."""
    base = int(offsets[0])
    raw = data[base : int(offsets[-1])]
    edges = offsets - base
    inside = np.zeros(len(raw) + 2, dtype=bool)
    inside[1:-1] = ~SPACE[raw]
    cut = np.zeros(len(raw) + 1, dtype=bool)
    cut[edges] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    hashes, at = np.zeros(len(starts), dtype=np.uint64), 0
    while at < len(starts):
        low = int(starts[at])
        last = max(at + 1, int(np.searchsorted(ends, low + _SPAN, side="right")))
        part = raw[low : int(ends[last - 1])]
        power, inverse = _powers(len(part).bit_length()) if len(part) > _SPAN else _powers(_SPAN.bit_length() - 1)
        total = np.zeros(len(part) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[part] * power[: len(part)], out=total[1:])
        hashes[at:last] = (total[ends[at:last] - low] - total[starts[at:last] - low]) * inverse[starts[at:last] - low]
        at = last
    return Words(mix(hashes), starts, ends, np.searchsorted(starts, edges))


def shingles(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of k words, and each document's first one (plus the end).

    A document with fewer than k words has its whole sequence as one; one without words has none.
    """
    counts = np.diff(words.bounds)
    per_doc = np.maximum(counts - k + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(per_doc)])
    at = np.arange(bounds[-1]) - np.repeat(bounds[:-1] - words.bounds[:-1], per_doc)
    end = np.repeat(words.bounds[1:], per_doc)
    padded = np.concatenate([words.hashes, np.zeros(k, np.uint64)])
    out = np.zeros(len(at), dtype=np.uint64)
    for j in range(k):
        out += np.where(at + j < end, padded[at + j], np.uint64(0)) * np.uint64(pow(_ODD, j + 1, 1 << 64))
    return mix(out), bounds
