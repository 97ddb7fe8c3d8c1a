"""Spelling features of words: lexicon entry, affixes and character n-grams as hashed table rows."""

from __future__ import annotations

import numpy as np

from socialake.llm.text import LOWER, Words, mix

# Rows of a feature table, and features of each word: the word itself, prefixes of 2 to 5
# bytes, suffixes of 1 to 4, and the byte 4-grams of its start.
TABLE_ROWS = 1 << 18
SLOTS = 15
_HEAD = 9
# Bytes from one part of a long word to the next: every 4-gram then lies in exactly one part.
_STRIDE = 6


def split_long(words: Words) -> Words:
    """The words with those longer than 13 bytes cut into overlapping parts of 9, each a step of its own.

    Features only describe the ends of a step, so text written without spaces is read whole this way.
    """
    sizes = words.ends - words.starts
    count = np.where(sizes > _HEAD + 4, -(-(sizes - _HEAD) // _STRIDE) + 1, 1)
    place = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
    starts = np.repeat(words.starts, count) + _STRIDE * place
    ends = np.where(np.repeat(count, count) > 1, np.minimum(starts + _HEAD, np.repeat(words.ends, count)), np.repeat(words.ends, count))
    hashes = np.repeat(words.hashes, count) + mix(place.astype(np.uint64))  # the first part keeps the word's own
    return Words(hashes, starts, ends, np.concatenate([[0], np.cumsum(count)])[words.bounds])


def spelling(raw: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows (distinct words x SLOTS) and, per word of the text, which distinct word it is."""
    _, first, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
    starts, ends = words.starts[first], words.ends[first]
    padded = np.concatenate([LOWER[raw], np.zeros(_HEAD, np.uint8)])
    reach = starts[:, None] + np.arange(_HEAD)
    head = np.where(reach < ends[:, None], padded[reach], 0).astype(np.uint64)
    back = ends[:, None] - 1 - np.arange(4)
    tail = np.where(back >= starts[:, None], padded[np.maximum(back, 0)], 0).astype(np.uint64)
    shift = np.uint64(8)
    columns = [words.hashes[first]]
    code = head[:, 0]
    for i in range(1, 5):
        code = (code << shift) | head[:, i]
        columns.append(code)
    code = tail[:, 0]
    for i in range(4):
        code = code if i == 0 else (code << shift) | tail[:, i]
        columns.append(code)
    for i in range(SLOTS - len(columns)):
        gram = head[:, i]
        for j in range(1, 4):
            gram = (gram << shift) | head[:, i + j]
        columns.append(gram ^ np.uint64(0))
    # Affixes carry their kind, 4-grams share one, so that a stem counts wherever it stands.
    kinds = np.minimum(np.arange(SLOTS), 9).astype(np.uint64) << np.uint64(56)
    return (mix(np.stack(columns, axis=1) ^ kinds) % np.uint64(TABLE_ROWS)).astype(np.int64), inverse
