"""Remove lines that repeat an earlier line of the corpus, word for word or nearly so.

An exact set-similarity join on the lines' five-word shingles: lines with equal sets are one
class; each class orders its shingles by rarity and joins on the few that any similar line
must share, with length and position filters; the sets of the remaining pairs are compared
whole. All of it is built from Spark's own functions, so no row leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialake.llm.jaccard_join import held_by_several
from socialake.llm.sizes import sendable
from socialake.session import ensure_checkpoint_dir, new_run_folder

# Bits of a shingle's hash, and how many of them name its counter in the table of frequencies.
HASH_BITS = 48
COUNTER_BITS = 16

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_words(line: str) -> Column:
    """Words of a line: runs of characters other than space and U+0009 to U+000D, with A-Z lower-cased."""
    text = F.col(line)
    # Plain ASCII text and single spaces, the usual case, have much faster functions.
    lowered = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _CAPITALS, _CAPITALS.lower()))
    other_space = text.contains("\t") | text.contains("\r") | text.contains("\x0B") | text.contains("\f")
    return F.array_remove(F.when(other_space, F.split(lowered, r"[ \t\x0B\f\r]+")).otherwise(F.split(lowered, " ")), "")


def shingle_hashes(hashes: str, k: int) -> Column:
    """Hashes of every run of k words, given the words' own; a line of fewer words is one run."""
    starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - (k - 1), F.lit(1)))
    return F.transform(starts, lambda word, at: F.shiftrightunsigned(F.xxhash64(word, *[F.get(hashes, at + step) for step in range(1, k)]), 64 - HASH_BITS))


def line_sets(docs: DataFrame, k: int) -> DataFrame:
    """Distinct shingles (``items``) of every line that is not blank, their number and 128 bits that identify the set."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "_text"))
    words = lines.select("doc_id", "line", F.transform(line_words("_text"), lambda word: F.xxhash64(word)).alias("_words")).where(F.size("_words") > 0)
    sets = words.select("doc_id", "line", F.sort_array(F.array_distinct(shingle_hashes("_words", k))).alias("items"))
    return sets.select("doc_id", "line", F.size("items").alias("n"), F.xxhash64("items").alias("k1"), F.xxhash64(F.lit(1), "items").alias("k2"), "items")


def by_rarity(sets: DataFrame) -> Column:
    """``items`` from rare to frequent, each with the magnitude of its count above its hash.

    Shingles are counted in a table of fixed size. It only sets the order, so shingles that
    share a counter cost time but no match.
    """
    counters = sets.select(F.explode("items").alias("item")).groupBy(F.shiftright("item", HASH_BITS - COUNTER_BITS).alias("counter"))
    counts = {row["counter"]: row["count"] for row in counters.count().collect()}
    sizes = ",".join(str(counts.get(i, 0).bit_length()) for i in range(1 << COUNTER_BITS))
    table = F.split(F.lit(sizes), ",").cast("array<long>")
    return F.sort_array(F.transform("items", lambda item: F.shiftleft(F.get(table, F.shiftright(item, HASH_BITS - COUNTER_BITS).cast("int")), HASH_BITS).bitwiseOR(item)))


def _may_match(percent: int, left: str, right: str) -> Column:
    """Length and position filter for two entries (first place, place of the shared shingle, set size)."""
    i, n, j, m = (F.col(f"{left}.i"), F.col(f"{left}.n"), F.col(f"{right}.i"), F.col(f"{right}.n"))
    least = F.floor((F.lit(percent) * (n + m) + F.lit(99 + percent)) / F.lit(100 + percent))
    return (100 * F.least(n, m) >= percent * F.greatest(n, m)) & (i <= n - least) & (j <= m - least)


def _matches(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs (earlier, later) of lines, the later lines whose whole sets are similar enough."""
    pairs = pairs.distinct().checkpoint()
    places = pairs.select("earlier.*").unionByName(pairs.select("later.*")).distinct().checkpoint()
    found = sets.join(sendable(places), ["doc_id", "line"]).select(F.struct("doc_id", "line").alias("at"), "k1", "k2", "items").checkpoint()
    if found.count() > places.count():  # rows that repeat a doc_id with the same text
        found = found.dropDuplicates(["at", "k1", "k2"]).checkpoint()
    a, b = found.select(F.col("at").alias("earlier"), F.col("items").alias("a")), found.select(F.col("at").alias("later"), F.col("items").alias("b"))
    common = F.size(F.array_intersect("a", "b"))
    both = pairs.join(a, "earlier").join(b, "later").where(100 * common >= percent * (F.size("a") + F.size("b") - common))
    return both.select("later").distinct()


def repeated_lines(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, line) of every line that repeats an earlier one, counting lines from 0.

    Earlier means a smaller doc_id, or higher up in the same document. Lines match when the
    Jaccard similarity of their k-word shingles is at least ``percent`` hundredths. A line
    of fewer than k words matches those of the same words; blank lines never match.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.where(F.col("doc_id").isNotNull())
    # Lines with equal sets are one class, which stands at their first place. Sets are cut once
    # and kept for the whole run.
    folder = new_run_folder(spark, "lines")
    line_sets(docs, k).write.parquet(f"{folder}/sets", compression="zstd")
    sets = spark.read.parquet(f"{folder}/sets")
    lines = sets.withColumn("at", F.struct("doc_id", "line"))
    classes = lines.groupBy("k1", "k2").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").select("k1", "k2", "first").checkpoint()
    copies = lines.select("at", "k1", "k2").join(sendable(classes), ["k1", "k2"]).where(F.col("at") != F.col("first")).select("at", "first").checkpoint()
    # Above one half, a set of one shingle is only like its equals, which are copies already.
    singles = lines.where(F.lit(percent <= 50) | (F.col("n") > 1)).join(sendable(classes), ["k1", "k2"], "left")
    singles = singles.where(F.col("first").isNull() | (F.col("at") == F.col("first")))
    prefix = F.slice(by_rarity(sets), 1, F.col("n") - F.ceil(percent * F.col("n") / 100).cast("int") + 1)
    entries = singles.select("doc_id", "line", "n", F.posexplode(prefix).alias("i", "item"))
    entries = held_by_several(entries, "item").select("item", F.struct(F.struct("doc_id", "line").alias("at"), "i", "n").alias("e")).checkpoint()
    entries = entries.join(entries.groupBy("item").agg(F.min("e").alias("first")), "item").checkpoint()

    # Most repeats match the earliest line that shares a shingle; the others look at all earlier ones.
    to_first = entries.where((F.col("e.at") > F.col("first.at")) & _may_match(percent, "first", "e"))
    found = _matches(to_first.select(F.col("first.at").alias("earlier"), F.col("e.at").alias("later")), sets, percent).checkpoint()
    left = entries.select("item", F.col("e").alias("x"))
    right = entries.where(F.col("e.at") > F.col("first.at")).select("item", F.col("e").alias("y"), F.col("e.at").alias("later"), F.col("first.at").alias("_first"))
    rest = left.join(right.join(found, "later", "left_anti"), "item").where(
        (F.col("x.at") < F.col("later")) & (F.col("x.at") != F.col("_first")) & _may_match(percent, "x", "y")
    )
    more = _matches(rest.select(F.col("x.at").alias("earlier"), "later"), sets, percent)
    near = found.unionByName(more).distinct().select(F.col("later").alias("at"))
    return copies.select("at").unionByName(near).distinct().select("at.doc_id", "at.line")


def without_repeated_lines(docs: DataFrame, **options) -> DataFrame:
    """Every document with its repeated lines taken out of ``text``, and ``removed_lines``, their number.

    A text all of whose lines go becomes empty; a null text stays null. Rows with a null
    doc_id stay as they are, and so do different texts that share a doc_id, since a line's place
    would not tell which text it is of. Rows that repeat a doc_id with the same text are read as
    one document. An empty table gives an empty result.
    """
    found = repeated_lines(docs, **options).groupBy("doc_id").agg(F.collect_set("line").alias("_gone")).checkpoint()
    key = F.coalesce(F.xxhash64("text"), F.lit(0))
    unclear = docs.groupBy("doc_id").agg(F.min(key).alias("_lo"), F.max(key).alias("_hi")).where("_lo != _hi").select("doc_id").checkpoint()
    gone = sendable(found.join(sendable(unclear), "doc_id", "left_anti").checkpoint())
    rest = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("_gone", i))
    columns = [c for c in docs.columns if c not in ("text", "removed_lines")]
    return docs.select(*columns, "text").join(gone, "doc_id", "left").select(
        *columns,
        F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")).alias("text"),
        F.coalesce(F.size("_gone"), F.lit(0)).alias("removed_lines"),
    )
