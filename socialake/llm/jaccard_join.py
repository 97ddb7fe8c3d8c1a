"""Exact similarity join of documents on word shingles: a grouped prefix join.

Every document becomes its set of distinct k-word shingles. Two documents link when the
Jaccard similarity of their sets reaches the threshold, and linked documents form groups.

* Shingles are ordered from rare to frequent by a frequency table of fixed size that is
  counted over all documents. Similar sets must then share one of the first few shingles of
  both (their prefixes), so only those few are joined.
* Equal sets are one class from the start, and classes with the same size and the same
  prefix are one group. Groups are paired through shared prefix shingles, filtered by
  length and position, and only then expanded to classes whose sets are compared exactly.
* A first pass compares the central group of each shingle with the others and joins what
  links. The second pass compares every pair that shares a prefix shingle and is not yet
  connected. Nothing is capped: thousands of near copies cost about one comparison each,
  and no link that would connect two groups is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialake.llm.text import blocks, find_words, shingles, text_bytes
from socialake.llm.sizes import sendable
from socialake.operators.graph import component_labels
from socialake.session import ensure_checkpoint_dir

# Counters of the frequency table (8 MB as 64-bit numbers, whatever the corpus size), and
# how many travel in one row while the tasks' tables are added up.
TABLE_BITS = 20
_SLICE = 1 << 14
# Rows of two numbers that may be sent to every task (about 64 MB), so that texts and sets need not move to them.
_SENT_PAIRS = 2_000_000


def _sets(batch: pa.RecordBatch, k: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every document of a batch."""
    data, offsets = text_bytes(batch.column("text"))
    for first, last in blocks(offsets):
        hashes, bounds = shingles(find_words(data, offsets[first : last + 1]), k)
        for row in range(last - first):
            yield first + row, np.unique(hashes[bounds[row] : bounds[row + 1]])


def _set_key(found: np.ndarray) -> tuple[int, int]:
    """128 bits that identify a set of hashes: equal sets have equal keys."""
    mixed = found * np.uint64(0xBF58476D1CE4E5B9)
    low = np.add.reduce(mixed ^ (mixed >> np.uint64(31)), dtype=np.uint64)
    high = np.add.reduce(found ^ (found >> np.uint64(29)), dtype=np.uint64)
    return int(low.astype(np.int64)), int(high.astype(np.int64))


def pack_set(found: np.ndarray) -> bytes:
    """A sorted set of hashes as the upper 6 bytes of each, since whole sets are most of what moves between tasks."""
    return (found >> np.uint64(16)).view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def unpack_set(packed) -> np.ndarray:
    """The hashes that ``pack_set`` wrote, as numbers of 48 bits."""
    wide = np.zeros((len(packed) // 6, 8), dtype=np.uint8)
    wide[:, :6] = np.frombuffer(packed, np.uint8).reshape(-1, 6)
    return wide.view(np.uint64).ravel()


def shingle_frequencies(texts: DataFrame, k: int) -> np.ndarray:
    """How many documents hold the shingles that share each of the 2**TABLE_BITS counters."""
    shift = np.uint64(64 - TABLE_BITS)

    def count(batches):
        table = np.zeros(1 << TABLE_BITS, dtype=np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for first, last in blocks(offsets):
                hashes, _ = shingles(find_words(data, offsets[first : last + 1]), k)
                table += np.bincount((hashes >> shift).astype(np.int64), minlength=len(table))
        parts = [table[at : at + _SLICE].tobytes() for at in range(0, len(table), _SLICE)]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary())], names=["part", "counts"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([v.tobytes() for v in sums.values()], pa.binary())], names=["part", "counts"]
        )

    schema = "part int, counts binary"
    rows = texts.mapInArrow(count, schema).repartition((1 << TABLE_BITS) // _SLICE, "part").mapInArrow(add, schema).collect()
    table = np.zeros(1 << TABLE_BITS, dtype=np.int64)
    for part, counts in rows:
        table[part * _SLICE : (part + 1) * _SLICE] = np.frombuffer(bytes(counts), dtype=np.int64)
    return table


def document_prefixes(docs: DataFrame, k: int, percent: int) -> DataFrame:
    """Per document: set size, set key and the rarest shingles that any similar set must share."""
    texts = docs.select("doc_id", "text")
    table = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(texts.select("text"), k))
    shift = np.uint64(64 - TABLE_BITS)

    def describe(batches):
        for batch in batches:
            sizes, low, high, prefixes = [], [], [], []
            for _, found in _sets(batch, k):
                n = len(found)
                keep = n - -(-percent * n // 100) + 1 if n else 0
                order = np.lexsort((found, table.value[(found >> shift).astype(np.int64)]))[:keep]
                key = _set_key(found)
                sizes.append(n)
                low.append(key[0])
                high.append(key[1])
                prefixes.append(found[order].astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))],
                names=["doc_id", "n", "k1", "k2", "prefix"],
            )

    return texts.mapInArrow(describe, "doc_id long, n long, k1 long, k2 long, prefix array<long>")


def _linked(pairs: DataFrame, docs: DataFrame, classes: DataFrame, k: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes whose whole sets are similar enough.

    A class's set is built anew from the text of its first document, and only for classes that
    stand in a pair, so whole sets are never stored for the corpus.
    """

    def build(batches):
        for batch in batches:
            found = [values for _, values in _sets(batch, k)]
            same = [_set_key(values)[0] == key for values, key in zip(found, batch.column("k1").to_pylist())]
            built = pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array([pack_set(v) for v in found], pa.binary())], names=["cid", "items"])
            yield built.filter(pa.array(same, pa.bool_()))

    def compare(batches):
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                a, b = unpack_set(left.as_buffer()), unpack_set(right.as_buffer())
                both = np.concatenate([a, b])
                both.sort(kind="stable")
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    pairs = pairs.distinct().checkpoint()
    named = pairs.select(F.col("a").alias("cid")).unionByName(pairs.select(F.col("b").alias("cid"))).distinct()
    wanted = classes.select("cid", "k1").join(named, "cid").select(F.col("cid").alias("doc_id"), "k1").checkpoint()
    sets = docs.select("doc_id", "text").join(sendable(wanted, _SENT_PAIRS), "doc_id").mapInArrow(build, "cid long, items binary").checkpoint()
    left = sets.select(F.col("cid").alias("a"), F.col("items").alias("left"))
    right = sets.select(F.col("cid").alias("b"), F.col("items").alias("right"))
    # The pairs go to where the sets are, so each pair moves one set to the other once.
    return right.join(sendable(pairs, _SENT_PAIRS), "b").join(left, "a").select("a", "b", "left", "right").mapInArrow(compare, "a long, b long")


def held_by_several(entries: DataFrame, item: str) -> DataFrame:
    """The entries whose item stands in another entry too.

    Most items stand alone. Every entry moves once, to where its item is counted, so the data
    that moves grows with the entries however many items are shared.
    """
    held = F.count(F.lit(1)).over(Window.partitionBy(item))
    return entries.withColumn("_held", held).where("_held > 1").drop("_held")


def _may_match(percent: int, left: str, right: str):
    """Length and position filter for entries (place of the shared shingle, set size) of two groups."""
    i, n, j, m = (F.col(f"{left}.i"), F.col(f"{left}.n"), F.col(f"{right}.i"), F.col(f"{right}.n"))
    least = F.floor((F.lit(percent) * (n + m) + F.lit(99 + percent)) / F.lit(100 + percent))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (i <= n - least) & (j <= m - least)


def similar_documents(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """Group of every document: doc_id, n_shingles and component_id, the smallest linked doc_id.

    Documents link when 100 * |A and B| >= percent * |A or B| for their sets of distinct
    ``k``-word shingles; a text of fewer words is one shingle. A null or blank text has no
    shingles and links with nothing. ``doc_id`` names a document: rows that repeat it with the
    same text count as copies and each keep a row; a row with a null id gets a null group. An
    empty table gives an empty result, and other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    records = document_prefixes(docs, k, percent).checkpoint()
    key = ["n", "k1", "k2"]
    classes = (
        records.where((F.col("n") > 0) & F.col("doc_id").isNotNull())
        .groupBy(*key)
        .agg(F.min(F.struct("doc_id", "prefix")).alias("_first"))
        .select(*key, F.col("_first.doc_id").alias("cid"), F.col("_first.prefix").alias("prefix"))
        .withColumn("gkey", F.xxhash64("n", "prefix"))
        .checkpoint()
    )
    groups = classes.groupBy("gkey", "n").agg(F.min(F.struct("cid", "prefix")).alias("_g"))
    groups = groups.select("gkey", "n", F.col("_g.cid").alias("gid"), F.col("_g.prefix").alias("prefix"))
    entries = groups.select("gid", "n", F.posexplode("prefix").alias("i", "shingle")).select("shingle", F.struct("i", "n", "gid").alias("e"))
    entries = held_by_several(entries, "shingle").checkpoint()
    entries = entries.join(entries.groupBy("shingle").agg(F.min("e").alias("centre")), "shingle").checkpoint()
    # Counted without the prefixes, which need not move again.
    names = classes.groupBy("gkey", "n").agg(F.min("cid").alias("gid"), F.count(F.lit(1)).alias("members")).checkpoint()
    member = classes.join(names.where("members > 1").select("gkey", "n", "gid"), ["gkey", "n"]).select("gid", "cid")
    alone = names.where("members = 1").select("gid", F.col("gid").alias("cid"))
    members = member.unionByName(alone).checkpoint()

    # First pass: the central group of each shingle against every other group that holds it.
    centres = (
        entries.where((F.col("e.gid") != F.col("centre.gid")) & _may_match(percent, "centre", "e"))
        .select(F.col("centre.gid").alias("a"), F.col("e.gid").alias("gid"))
        .unionByName(member.select(F.col("gid").alias("a"), "gid").distinct())
    )
    first = centres.join(members, "gid").where(F.col("a") != F.col("cid")).select("a", F.col("cid").alias("b"))
    links = _linked(first, docs, classes, k, percent).checkpoint()
    labels = component_labels(links.select(F.col("a").alias("src"), F.col("b").alias("dst")))

    # Second pass: pairs of groups that share a shingle and are not wholly connected yet.
    labelled = members.join(labels.withColumnRenamed("id", "cid"), "cid", "left").select(
        "gid", "cid", F.coalesce("label", "cid").alias("label")
    ).checkpoint()
    state = labelled.groupBy("gid").agg(F.min("label").alias("lo"), F.max("label").alias("hi"))
    open_entries = entries.select("shingle", "e", F.col("e.gid").alias("gid")).join(state, "gid")
    unsettled = open_entries.groupBy("shingle").agg(F.min("lo").alias("_lo"), F.max("hi").alias("_hi")).where("_lo != _hi").select("shingle")
    rest = open_entries.join(unsettled, "shingle")
    left, right = (rest.select("shingle", F.col("e").alias(s), F.col("lo").alias(f"{s}_lo"), F.col("hi").alias(f"{s}_hi")) for s in ("x", "y"))
    group_pairs = (
        left.join(right, "shingle")
        .where((F.col("x.gid") < F.col("y.gid")) & _may_match(percent, "x", "y"))
        .where((F.col("x_lo") != F.col("x_hi")) | (F.col("y_lo") != F.col("y_hi")) | (F.col("x_lo") != F.col("y_lo")))
        .select(F.col("x.gid").alias("ga"), F.col("y.gid").alias("gb"))
        .unionByName(state.where("lo != hi").select(F.col("gid").alias("ga"), F.col("gid").alias("gb")))
        .distinct()
    )
    a, b = (labelled.select(F.col("gid").alias(f"g{s}"), F.col("cid").alias(s), F.col("label").alias(f"l{s}")) for s in ("a", "b"))
    second = group_pairs.join(a, "ga").join(b, "gb").where((F.col("la") != F.col("lb")) & ((F.col("ga") != F.col("gb")) | (F.col("a") < F.col("b"))))
    more = _linked(second.select("a", "b"), docs, classes, k, percent).checkpoint()
    edges = links.unionByName(more).select(F.col("a").alias("src"), F.col("b").alias("dst"))
    final = component_labels(edges).withColumnRenamed("id", "cid")

    found = classes.select(*key, "cid").join(final, "cid", "left").select(*key, F.coalesce("label", "cid").alias("component_id"))
    return records.select("doc_id", *key).join(found, key, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")
    )


# From here on, keys stand for texts whose doc_id names several rows.
_TEXT_KEYS = 1 << 62


def keep_one_per_group(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies: of each group of similar documents, the smallest doc_id stays.

    Rows with a null id or without words stay. Rows that share a ``doc_id`` are judged by their
    texts, one by one: copies go and other texts under that id stay. They come after all rows
    whose id is their own, in a fixed order, and of equal ones a single row stays.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    shared = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("_rows")).where("_rows > 1").select(F.col("doc_id").alias("_shared")).checkpoint()
    if shared.isEmpty():
        copies = similar_documents(docs, k, percent).where(F.col("component_id") != F.col("doc_id")).select("doc_id").checkpoint()
        return docs.join(sendable(copies), "doc_id", "left_anti").select(*docs.columns)
    text_key = F.lit(_TEXT_KEYS) + F.xxhash64("row.doc_id", "row.text").bitwiseAND(F.lit(_TEXT_KEYS - 1))
    rows = docs.select(F.struct(*docs.columns).alias("row")).join(sendable(shared), F.col("row.doc_id") == F.col("_shared"), "left")
    rows = rows.withColumn("key", F.when(F.col("_shared").isNotNull(), text_key).otherwise(F.col("row.doc_id")))
    found = similar_documents(rows.select(F.col("key").alias("doc_id"), "row.text"), k, percent)
    copies = found.where(F.col("component_id") != F.col("doc_id")).select(F.col("doc_id").alias("key")).distinct().checkpoint()
    rest = rows.join(sendable(copies), "key", "left_anti")
    repeats = F.col("_shared").isNotNull() & F.coalesce(F.col("row.text").rlike(r"[^ \t\n\x0B\f\r]"), F.lit(False))
    return rest.where(~repeats).unionByName(rest.where(repeats).dropDuplicates(["key"])).select("row.*")
