"""How the tokens of two tokenizers line up over a corpus, and which pairs of tokens go together.

Both tokenizers cut the same bytes. Where both end a token, the text falls into groups, and the two
tokens that end there are linked. For every pair of token ids an inverted index holds the documents
that link it: a compressed bitmap over a block of documents, and further bitmaps (planes) with the
binary digits of how often beyond the first, so that counting ones gives the number of documents and
of links. The totals of a pair travel back along its bitmaps to the documents.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from socialake.llm.bpe import Encoder, Vocabulary, load_vocabulary
from socialake.llm.chunks import SPACED_WORDS, Chunks, Runs, row_blocks, sums
from socialake.llm.sizes import sendable
from socialake.session import new_run_folder

# Bytes of text that a block of documents holds, or one longer text; its bitmaps number up to 2^16 documents.
BLOCK_BYTES = 4 << 20
BLOCK_DOCS = 1 << 16

_PARTS = "block long, place int, id {id}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a int, b int, documents long, links long, bitmap binary"


class Aligner:
    """Aligns the two tokenizers on texts and remembers the outcome for their distinct words."""

    def __init__(self, vocabulary: Vocabulary, pieces_model: bytes):
        self.first = Encoder(vocabulary, special_tokens=False)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces_model)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("tokens of the second tokenizer reach across spaces")
        self.spelled = [bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)]
        self.space = self.second.piece_to_id("▁")
        self.sizes = [np.diff(vocabulary.token_starts), np.array([len(b) for b in self.spelled], np.int64)]
        self.links = Runs(np.int64)
        self.forget()
        self.chunks = Chunks(self._learn, self.forget)

    def forget(self) -> None:
        self.links.clear()
        self.groups: list[str] = []
        self.counts = np.zeros((0, 3), np.int64)  # of each word: tokens of both kinds, and whether both spell it

    def _learn(self, words: list[str]) -> None:
        # The second tokenizer puts a space in front itself; every word has one there.
        second = self.second.encode([word[1:] for word in words], num_threads=1)
        second = [ids or [self.space] for ids in second]
        spelled = self.spelled
        whole = np.array([b"".join([spelled[i] for i in ids]) == word.encode() for word, ids in zip(words, second)])
        first, first_sizes = self.first.encode_words(words)
        sizes = [first_sizes * whole, np.fromiter(map(len, second), np.int64, len(second)) * whole]
        flat = [first[np.repeat(whole, first_sizes)].astype(np.int64), np.fromiter(chain.from_iterable(compress(second, whole)), np.int64)]
        ends = [np.cumsum(size[ids]) for size, ids in zip(self.sizes, flat)]
        _, at_a, at_b = np.intersect1d(ends[0], ends[1], assume_unique=True, return_indices=True)
        self.links.add((flat[0][at_a] << 32) | flat[1][at_b], np.diff(np.searchsorted(at_a, np.concatenate([[0], np.cumsum(sizes[0])]))))
        self.counts = np.concatenate([self.counts, np.stack([*sizes, whole], axis=1)])
        spelled_a, spelled_b = (list(map(str, ids.tolist())) for ids in flat)
        cuts_a, cuts_b = (at_a + 1).tolist(), (at_b + 1).tolist()
        groups = [
            f"{','.join(spelled_a[i:j])}|{','.join(spelled_b[k:m])}" for i, j, k, m in zip([0, *cuts_a], cuts_a, [0, *cuts_b], cuts_b)
        ]
        edges = (self.links.starts[-len(words) - 1 :] - self.links.starts[-len(words) - 1]).tolist()
        self.groups += [";".join(groups[i:j]) for i, j in zip(edges, edges[1:])]

    def align(self, texts: list[str | None]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray]:
        """Per text: token counts of both kinds and links; the hashed groups; all links, and the text of each.

        A link is the first id shifted by 32 bits plus the second.
        """
        words, bounds = self.chunks.numbers(SPACED_WORDS.findall(" " + text) if text else [] for text in texts)
        spelled = sums(self.counts[words, 2], bounds) == np.diff(bounds)
        if not spelled.all():  # a text that one tokenizer doesn't give back has no tokens
            kept = np.repeat(spelled, np.diff(bounds))
            words, bounds = words[kept], np.concatenate([[0], np.cumsum(np.diff(bounds) * spelled)])
        per_word = self.links.sizes(words)
        counts = np.stack([sums(self.counts[words, 0], bounds), sums(self.counts[words, 1], bounds), sums(per_word, bounds)], axis=1)
        numbers, edges, groups = words.tolist(), bounds.tolist(), self.groups
        digests = [
            hashlib.sha256(";".join([groups[w] for w in numbers[i:j]]).encode()).hexdigest() if j > i else "" for i, j in zip(edges, edges[1:])
        ]
        return counts, digests, self.links.of(words), np.repeat(np.arange(len(texts)), counts[:, 2])


def build_bitmaps(links: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bitmaps of every distinct link over the documents of a block.

    Returns the distinct links, the documents and the links of each, all bitmaps' entries and where each
    bitmap starts. An entry covers eight documents: their number divided by 8 (upper 16 bits), the plane
    (8 bits) and a bit for each document. Plane 0 marks the documents that have the link; plane p > 0
    holds the binary digit 2^(p-1) of how often they have it beyond the first time.
    """
    pairs, number = np.unique(links, return_inverse=True)
    held, times = np.unique((number.astype(np.int64) << 16) | places, return_counts=True)
    more = times - 1
    planes = [held] + [held[(more >> p) & 1 == 1] for p in range(int(more.max(initial=0)).bit_length())]
    cells = np.concatenate([((keys >> 3) << 8) | plane for plane, keys in enumerate(planes)])
    bits = np.concatenate([np.uint8(1) << (keys & 7).astype(np.uint8) for keys in planes])
    order = np.argsort(cells, kind="stable")
    cells, bits = cells[order], bits[order]
    firsts = np.flatnonzero(np.diff(cells, prepend=-1))
    cells, bits = cells[firsts], np.bitwise_or.reduceat(bits, firsts) if len(firsts) else bits
    starts = np.searchsorted(cells >> 21, np.arange(len(pairs) + 1))
    ones, plane = np.bitwise_count(bits).astype(np.int64), cells & 255
    documents, occurrences = sums(ones * (plane == 0), starts), sums(ones << np.maximum(plane - 1, 0), starts)
    return pairs, documents, occurrences, (((cells >> 8) & 0x1FFF) << 16 | plane << 8 | bits).astype("<u4"), starts


def read_bitmaps(entries: np.ndarray, values: np.ndarray, docs: int) -> np.ndarray:
    """Sum over the links of each document of the value that stands beside each bitmap entry."""
    out = np.zeros(docs, np.int64)
    values = values << np.maximum((entries >> 8 & 255).astype(np.int64) - 1, 0)
    for bit in range(8):
        here = entries >> bit & 1 == 1
        np.add.at(out, (entries[here] >> 16).astype(np.int64) * 8 + bit, values[here])
    return out


def _index(docs: DataFrame, id_column: str, vocabulary: Vocabulary, pieces_model: bytes) -> DataFrame:
    """One row for every document, and one with the bitmap of every link of each block of documents."""
    schema = _PARTS.format(id=docs.schema[id_column].dataType.simpleString())
    wanted = to_arrow_schema(StructType.fromDDL(schema))
    sent = docs.sparkSession.sparkContext.broadcast((vocabulary, pieces_model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(*sent.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            ids, texts = batch.columns
            lengths = np.array(pc.binary_length(texts).fill_null(0), np.int64)
            for start, end in row_blocks(np.maximum(lengths, BLOCK_BYTES // BLOCK_DOCS + 1), BLOCK_BYTES):
                counts, digests, links, places = aligner.align(texts.slice(start, end - start).to_pylist())
                rows = pa.table(
                    {"place": pa.array(np.arange(end - start), pa.int32()), "id": ids.slice(start, end - start), "groups_sha256": digests}
                    | dict(zip(("n_a", "n_b", "n_groups", "n_links"), (counts[:, 0], counts[:, 1], counts[:, 2], counts[:, 2])))
                )
                pairs, documents, occurrences, entries, starts = build_bitmaps(links, places)
                bitmaps = pa.BinaryArray.from_buffers(
                    pa.binary(), len(pairs), [None, pa.py_buffer((4 * starts).astype(np.int32)), pa.py_buffer(entries)]
                )
                found = pa.table(
                    {"a": pa.array(pairs >> 32, pa.int32()), "b": pa.array(pairs & 0xFFFFFFFF, pa.int32()), "documents": documents, "links": occurrences, "bitmap": bitmaps}
                )
                for part in (rows, found):
                    part = part.append_column("block", pa.array(np.full(len(part), block)))
                    columns = [part[f.name] if f.name in part.column_names else pa.nulls(len(part)) for f in wanted]
                    yield from pa.table([c.cast(f.type) for c, f in zip(columns, wanted)], schema=wanted).to_batches()
                block += 1

    return docs.select(id_column, "text").mapInArrow(run, schema)


def pair_totals(index: DataFrame) -> DataFrame:
    """a, b, documents and links of every pair of token ids, and whether no other pair of that b has more links (``best``).

    Blocks hold different documents, so the ones counted in a pair's bitmaps add up.
    """
    totals = index.where("a IS NOT NULL").groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    totals = totals.checkpoint()
    most = totals.groupBy("b").agg(F.max("links").alias("most"))
    return totals.join(F.broadcast(most), "b").select("a", "b", "documents", "links", (F.col("links") == F.col("most")).alias("best"))  # one row for each id of a vocabulary


def align_tokenizers(docs: DataFrame, bytes_path: str, pieces_path: str, id_column: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Alignment of a byte-level tokenizer (JSON file) with a sentencepiece model over a whole corpus.

    Returns two tables. The first has a row for every document: its id, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links``, ``n_best`` (links whose pair is the most frequent of its second id),
    ``count_sum`` (corpus-wide links of the pair, summed over the document's links) and
    ``groups_sha256`` (hash of the groups, spelled ``a1,a2|b1;a3|b2``). The second is ``pair_totals``.

    Texts are read with a space in front. Null and empty texts, and texts that a tokenizer doesn't
    spell back exactly, have no tokens: zeros and an empty hash. Every row counts as a document of its
    own, also with a null or repeated id; other columns are not read.
    """
    spark = docs.sparkSession
    with open(pieces_path, "rb") as model:
        parts = _index(docs, id_column, load_vocabulary(bytes_path), model.read())
    path = os.path.join(new_run_folder(spark, "alignment"), "index")
    parts.write.parquet(path)
    index = spark.read.parquet(path)
    totals = pair_totals(index)
    scored = index.where("a IS NOT NULL").select("a", "b", "block", "bitmap").join(sendable(totals.drop("documents")), ["a", "b"])
    rows = index.where("a IS NULL").select(F.col("block").alias("home"), "place", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")
    kind = docs.schema[id_column].dataType.simpleString()

    def finish(documents: pa.Table, bitmaps: pa.Table) -> pa.Table:
        packed = bitmaps["bitmap"].combine_chunks()
        sizes = np.array(pc.binary_length(packed), np.int64) // 4
        entries = np.frombuffer(b"".join(packed.to_pylist()), "<u4")
        links, best = (np.repeat(bitmaps[name].to_numpy().astype(np.int64), sizes) for name in ("links", "best"))
        at, count = documents["place"].to_numpy(), len(documents)
        out = documents.drop_columns(["home", "place"]).rename_columns(["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
        found = {"n_best": read_bitmaps(entries, best, count)[at], "count_sum": read_bitmaps(entries, links, count)[at]}
        return out.append_column("n_best", pa.array(found["n_best"])).append_column("count_sum", pa.array(found["count_sum"]))

    schema = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    joined = rows.groupBy("home").cogroup(scored.select("block", "bitmap", "links", "best").groupBy("block")).applyInArrow(finish, schema)
    return joined.select(F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"), totals
