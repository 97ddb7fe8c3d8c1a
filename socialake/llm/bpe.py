"""Byte-pair encoding and decoding of whole tables of text with the vocabulary of a public tokenizer.

The distinct words of a block of texts are encoded together. An index maps each mergeable pair of
neighbouring symbols to all places where it stands. Pairs are merged in the order of their rank,
everywhere at once; each merge only touches the index entries of the neighbours it changes. The
order is safe because a merged symbol only takes part in merges of a later rank, which loading a
vocabulary checks.

Token ids are stored packed, four bytes each (unsigned, little-endian), as training jobs map them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from socialake.llm.chunks import WORDS, Chunks, Runs, gather, row_blocks, sums

# How byte-level vocabularies cut a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Bytes of text encoded, and tokens decoded, at a time; a longer text is a block of its own.
BLOCK_BYTES = 4 << 20
BLOCK_TOKENS = 1 << 20
_NEVER = np.int32(2**31 - 1)


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class Vocabulary:
    """Merges of a byte-level vocabulary and the bytes of its tokens."""

    byte_ids: np.ndarray  # token id of each single byte
    pairs: np.ndarray  # sorted keys of the mergeable pairs, with the rank of each
    ranks: np.ndarray
    merged: np.ndarray  # by rank: id of the merged token, and whether both parts are the same
    twins: np.ndarray
    token_bytes: np.ndarray  # bytes of all tokens by id, behind each other, and where each starts
    token_starts: np.ndarray
    specials: dict[str, int] = field(default_factory=dict)

    @property
    def size(self) -> int:
        return len(self.token_starts) - 1

    def keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.int64) + 1) * (self.size + 2) + right + 1

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols; the largest number if it never merges. -1 stands between words."""
        keys = self.keys(left, right)
        at = self.pairs.searchsorted(keys)
        return np.where(self.pairs[at] == keys, self.ranks[at], _NEVER)


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level vocabulary in the JSON format of the tokenizers library.

    Raises ValueError for a vocabulary of another kind, with other added tokens than plain special
    ones, or whose merges can't be applied rank by rank.
    """
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, cut = spec["model"], spec.get("pre_tokenizer") or {}
    if model["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True) or spec.get("normalizer") or model.get("ignore_merges"):
        raise ValueError(f"{path} holds no plain byte-level BPE vocabulary")
    added = spec.get("added_tokens", [])
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in added):
        raise ValueError(f"{path} has added tokens that take their surroundings into account")
    ids = dict(model["vocab"])
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    made = {left + right: rank for rank, (left, right) in enumerate(merges)}
    if len(made) < len(merges) or any(made.get(part, -1) >= rank for rank, pair in enumerate(merges) for part in pair):
        raise ValueError(f"{path} has merges that can't be applied in the order of their ranks")
    letters = byte_characters()
    spelled = {i: bytes(letters[c] for c in token) for token, i in ids.items()} | {t["id"]: t["content"].encode() for t in added}
    spelled_list = [spelled.get(i, b"") for i in range(max(spelled) + 1)]
    left, right = (np.array([ids[m[side]] for m in merges], np.int32) for side in (0, 1))
    vocabulary = Vocabulary(
        byte_ids=np.array([i for _, i in sorted((b, ids[c]) for c, b in letters.items())], np.int32),
        pairs=np.zeros(0, np.int64),
        ranks=np.zeros(0, np.int32),
        merged=np.array([ids[a + b] for a, b in merges], np.int32),
        twins=left == right,
        token_bytes=np.frombuffer(b"".join(spelled_list), np.uint8),
        token_starts=np.concatenate([[0], np.cumsum([len(b) for b in spelled_list])]),
        specials={t["content"]: t["id"] for t in added},
    )
    keys = vocabulary.keys(left, right)
    order = np.argsort(keys)
    vocabulary.pairs = np.append(keys[order], np.iinfo(np.int64).max)
    vocabulary.ranks = np.append(order, _NEVER).astype(np.int32)
    return vocabulary


def merge_all(symbols: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Apply every merge to runs of symbols between entries of -1; merged-away places become -2.

    ``symbols`` starts and ends with -1 and is changed in place.
    """
    count = len(symbols)
    after, before = np.arange(1, count + 1, dtype=np.int32), np.arange(-1, count - 1, dtype=np.int32)
    rank_at = np.full(count, _NEVER, np.int32)
    rank_at[:-1] = vocabulary.rank(symbols[:-1], symbols[1:])
    places = np.flatnonzero(rank_at != _NEVER).astype(np.int32)
    index: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def enter(places: np.ndarray, ranks: np.ndarray) -> None:
        order = ranks.argsort(kind="stable")
        places, ranks = places[order], ranks[order]
        cuts = (ranks[1:] != ranks[:-1]).nonzero()[0] + 1
        edges = [0, *cuts.tolist(), len(ranks)]
        for rank, start, end in zip(ranks[edges[:-1]].tolist(), edges, edges[1:]):
            if rank in index:
                index[rank].append(places[start:end])
            else:
                index[rank] = [places[start:end]]
                heappush(active, rank)

    if len(places):
        enter(places, rank_at[places])
    heapify(active)
    while active:
        rank = heappop(active)
        lists = index.pop(rank)
        at = lists[0] if len(lists) == 1 else np.concatenate(lists)
        at = at[rank_at[at] == rank]
        if len(lists) > 1 or vocabulary.twins[rank]:
            at = np.unique(at)
        if vocabulary.twins[rank] and len(at) > 1:  # in a run of one symbol every second pair merges, from the left
            joined = np.concatenate([[False], after[at[:-1]] == at[1:]])
            place = np.arange(len(at))
            at = at[(place - np.maximum.accumulate(np.where(joined, 0, place))) % 2 == 0]
        if not len(at):
            continue
        gone = after[at]
        behind = after[gone]
        symbols[at] = vocabulary.merged[rank]
        symbols[gone] = -2
        rank_at[gone] = _NEVER
        after[at] = behind
        before[behind] = at
        changed = np.concatenate([at, before[at]])
        ranks = vocabulary.rank(symbols[changed], symbols[after[changed]])
        rank_at[changed] = ranks
        kept = ranks != _NEVER
        if kept.any():
            enter(changed[kept], ranks[kept])
    return symbols


class Encoder:
    """Encodes texts and remembers the tokens of their distinct words."""

    def __init__(self, vocabulary: Vocabulary, special_tokens: bool = True):
        self.vocabulary = vocabulary
        self.tokens = Runs(np.uint32)
        self.chunks = Chunks(self._learn, self.tokens.clear)
        self.pieces = regex.compile(PIECES)
        self.specials = vocabulary.specials if special_tokens else {}
        self.special = re.compile("(" + "|".join(re.escape(s) for s in sorted(self.specials, key=len, reverse=True)) + ")") if self.specials else None

    def _cut(self, text: str) -> list[str]:
        if self.special is None or not self.special.search(text):
            return WORDS.findall(text)
        return [w for part in self.special.split(text) for w in ([part] if part in self.specials else WORDS.findall(part))]

    def _learn(self, words: list[str]) -> None:
        self.tokens.add(*self.encode_words(words))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words behind each other, and how many each has."""
        cut = [[] if word in self.specials else self.pieces.findall(word) for word in words]
        pieces = [piece.encode() for piece in chain.from_iterable(cut)]
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbols = np.full(int(lengths.sum()) + len(pieces) + 1, -1, np.int32)
        starts = np.cumsum(lengths + 1) - lengths
        symbols[gather(starts, lengths)] = self.vocabulary.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        merge_all(symbols, self.vocabulary)
        alive = np.concatenate([[0], np.cumsum(symbols >= 0)])
        edges = np.concatenate([[0], starts + lengths])[np.concatenate([[0], np.cumsum([len(c) for c in cut])]).astype(np.int64)]
        ids, sizes = symbols[symbols >= 0], np.diff(alive[edges])
        for place in [i for i, word in enumerate(words) if word in self.specials]:
            ids = np.insert(ids, int(sizes[:place].sum()), self.specials[words[place]])
            sizes[place] = 1
        return ids, sizes

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts behind each other, and the first place of each text (plus the end)."""
        words, bounds = self.chunks.numbers(self._cut(text) if text else [] for text in texts)
        return self.tokens.of(words), np.concatenate([[0], np.cumsum(sums(self.tokens.sizes(words), bounds))])


def _binary(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]).cast(pa.binary())


def _with_columns(rows: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    kept = {name: rows.column(i) for i, name in enumerate(rows.schema.names) if name not in columns}
    return pa.RecordBatch.from_arrays([*kept.values(), *columns.values()], names=[*kept, *columns])


def _schema(df: DataFrame, added: dict[str, T.DataType]) -> T.StructType:
    return T.StructType([f for f in df.schema if f.name not in added] + [T.StructField(name, kind) for name, kind in added.items()])


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, special_tokens: bool = True) -> DataFrame:
    """``docs`` with the packed token ids of their text (``tokens``, binary) and how many they are (``n_tokens``).

    Null and empty texts have no tokens. The strings of special tokens inside a text become those
    tokens, or are read as plain text without ``special_tokens``. Columns that already have one of the
    two names are replaced; all other columns and rows, repeated ones too, stay as they are.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(sent.value, special_tokens)
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            sizes = texts.cast(pa.large_string()).fill_null("")
            sizes = np.diff(np.frombuffer(sizes.buffers()[1], np.int64)[sizes.offset : sizes.offset + len(sizes) + 1]) if len(sizes) else np.zeros(0, np.int64)
            for start, end in row_blocks(sizes, BLOCK_BYTES):
                ids, bounds = encoder.encode(texts.slice(start, end - start).to_pylist())
                yield _with_columns(
                    batch.slice(start, end - start), {"tokens": _binary(ids, 4 * bounds), "n_tokens": pa.array(np.diff(bounds), pa.int64())}
                )

    return docs.mapInArrow(run, _schema(docs, {"tokens": T.BinaryType(), "n_tokens": T.LongType()}))


def decode_bytes(ids: np.ndarray, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Bytes that the tokens spell, and the number of bytes of each."""
    starts = vocabulary.token_starts[ids]
    sizes = vocabulary.token_starts[ids.astype(np.int64) + 1] - starts
    return vocabulary.token_bytes[gather(starts, sizes)], sizes


def decode_tokens(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``encoded`` with ``text``, spelled by its packed ``tokens``; bytes that are no UTF-8 become U+FFFD.

    Null tokens give an empty text. A column ``text`` is replaced. An id outside the vocabulary is an error.
    """
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = batch.column(batch.schema.get_field_index("tokens")).fill_null(b"")
            sizes = np.array([len(value.as_buffer()) // 4 for value in packed], np.int64)
            for start, end in row_blocks(sizes, BLOCK_TOKENS):
                ids = np.frombuffer(b"".join(packed.slice(start, end - start).to_pylist()), "<u4")
                data, lengths = decode_bytes(ids, sent.value)
                bounds = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(sizes[start:end])])].tolist()
                spelled = data.tobytes()
                texts = [spelled[a:b].decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])]
                yield _with_columns(batch.slice(start, end - start), {"text": pa.array(texts, pa.string())})

    return encoded.mapInArrow(run, _schema(encoded, {"text": T.StringType()}))
