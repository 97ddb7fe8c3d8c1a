"""Distinct pieces of text that tokenizers treat on their own, each worked on once per task.

Words repeat, so what a tokenizer makes of a piece is looked up for all its later uses. A text is
cut only where no token can reach across; the pieces joined give the text again.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, count, islice

import numpy as np

# Characters that the tokenizers' patterns treat as white space, as a regular expression's class.
WHITE = "\t-\r \x85\xa0  -     　"
_LINES = WHITE.replace(" ", "", 1)

# White space and the word behind it.
WORDS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
# The same, cut only where a space follows a word: other white space stays with its neighbours.
SPACED_WORDS = re.compile(f"[{WHITE}]*[^{WHITE}]+(?:[{_LINES}][{WHITE}]*[^{WHITE}]*)*|[{WHITE}]+")

# Distinct pieces that one task remembers; beyond that it forgets all and goes on.
REMEMBERED = 250_000


class Chunks:
    """Numbers for distinct pieces, in order of first use; ``learn`` is called with the new ones of each lookup."""

    def __init__(self, learn: Callable[[list[str]], None], forget: Callable[[], None]):
        self.learn, self.forget = learn, forget
        self.known: dict[str, int] = defaultdict(count().__next__)

    def numbers(self, texts: Iterable[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """Number of every piece of the texts, in order, and the first place of each text (plus the end)."""
        if len(self.known) > REMEMBERED:
            self.known = defaultdict(count().__next__)
            self.forget()
        known, before = self.known, len(self.known)
        cut = list(texts)
        bounds = np.concatenate([[0], np.cumsum([len(pieces) for pieces in cut])]).astype(np.int64)
        found = np.fromiter(map(known.__getitem__, chain.from_iterable(cut)), np.int32, int(bounds[-1]))
        if len(known) > before:
            self.learn(list(islice(known, before, None)))
        return found, bounds


def gather(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Places start, start + 1, ... of every run, one run behind the other."""
    ends = np.cumsum(sizes)
    return np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


class Runs:
    """Runs of numbers, one for each piece, kept behind each other."""

    def __init__(self, kind: type):
        self.kind = kind
        self.clear()

    def clear(self) -> None:
        self.flat, self.starts = np.zeros(0, self.kind), np.zeros(1, np.int64)

    def add(self, flat: np.ndarray, sizes: np.ndarray) -> None:
        self.flat = np.concatenate([self.flat, flat.astype(self.kind)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes)])

    def sizes(self, pieces: np.ndarray) -> np.ndarray:
        return self.starts[pieces + 1] - self.starts[pieces]

    def of(self, pieces: np.ndarray) -> np.ndarray:
        """The runs of the given pieces, in order."""
        return self.flat[gather(self.starts[pieces], self.sizes(pieces))]


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of each range of values between two bounds; 0 for an empty one."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[bounds])


def row_blocks(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose sizes add up to at most ``limit``, or one larger row."""
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        done = int(ends[at - 1]) if at else 0
        end = max(at + 1, int(np.searchsorted(ends, done + limit, side="right")))
        yield at, end
        at = end
