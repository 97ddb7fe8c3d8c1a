"""Find benchmark items inside documents, also when their numbers, names or units were changed.

Texts become templates: numbers, names and units turn into typed placeholders. Windows of
template words are joined by hash. Matches that lie on one diagonal (document position minus
item position), or on near ones where words were inserted or left out, belong to one copy of the
item. Within a copy every value that the matches cover must always be replaced by the same
value; otherwise the placeholders only matched by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialake.llm.sizes import sendable
from socialake.session import ensure_checkpoint_dir

# Units that may follow a number.
UNITS = "km|cm|mm|m|kg|g|mg|lb|oz|l|ml|s|ms|min|h|hours?|minutes?|seconds?|days?|weeks?|months?|years?|miles?|feet|inches|dollars?|euros?|percent"

# ASCII white space and punctuation other than "_". Like the capitals below it is spelled out,
# because regular expressions test a list of single characters with one table look-up.
_BETWEEN_WORDS = r"""[ \t\n\x0B\f\r!"#$%&'()*+,\-./:;<=>?@\[\\\]^`{|}~]+"""
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ" + "".join(chr(c) for c in range(0xC0, 0xDF) if c != 0xD7)


def template_words(text, values: bool = False) -> Column:
    """Lower-case words with ``0num``, ``0name`` and ``0unit`` for numbers, names and units.

    A name is a capitalised word inside a sentence. With ``values`` each placeholder is
    followed by what it stands for, and the words stay the same in number.
    """
    kept = (lambda group: f"_{group}") if values else (lambda group: "")
    text = F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit(""))
    # Each pattern starts with the few characters that can begin a match, so most are passed at once.
    named = F.regexp_replace(text, rf"([{_CAPITALS}](?<=[\p{{Ll}},;] .)\p{{Ll}}+)", "0name" + kept("$1"))
    numbers = F.regexp_replace(named, rf"([0-9]) ?({UNITS})\b", "$1 0unit" + kept("$2"))
    numbers = F.regexp_replace(numbers, r"[.,](?<=[0-9].)(?=[0-9])", "_")
    numbers = F.regexp_replace(numbers, r"([0-9](?<![\p{L}0-9_].)[0-9_]*)(?![\p{L}0-9_])", "0num" + kept("$1"))
    return F.split(F.lower(F.when(text.rlike("[0-9]"), numbers).otherwise(named)), _BETWEEN_WORDS)


def _windows(words: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """(key, at, h): hash of the words from position ``at`` on, for each window length."""
    at = words.select(key, "words", F.posexplode("words").alias("at", "_w"))
    hashes = [F.xxhash64(F.lit(n), "_w", *[F.get("words", F.col("at") + j) for j in range(1, n)]) for n in lengths]
    if len(hashes) == 1:
        return at.select(key, "at", hashes[0].alias("h"))
    return at.select(key, "at", F.explode(F.array(*hashes)).alias("h"))


def contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 8, coverage: float = 0.5) -> DataFrame:
    """Documents that hold benchmark items: doc_id, item_id, coverage and changed_values, one row per pair.

    A document holds an item when at least ``coverage`` of the item's windows of ``window``
    template words occur in it, in copies whose placeholders are replaced consistently. An
    item of fewer words is one window. Items and documents that are null, blank or have a
    null id match nothing; an ``item_id`` that is repeated counts as one item with the first
    of its texts. Rows that repeat a ``doc_id`` are read as one document. Columns other than
    doc_id, item_id and text are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    items = benchmark.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.min("text").alias("text"))
    items = items.select("item_id", *[F.array_remove(template_words("text", v), "").alias(c) for c, v in (("words", False), ("values", True))])
    items = items.where(F.size("words") > 0).withColumn("n", F.least(F.size("words"), F.lit(window))).checkpoint()
    lengths = sorted(r["n"] for r in items.select("n").distinct().collect())  # at most `window` numbers
    if not lengths:
        return docs.select("doc_id").limit(0).selectExpr("doc_id", "0L item_id", "0D coverage", "0L changed_values")
    parts = [_windows(items.where(F.col("n") == n), "item_id", [n]).join(items.select("item_id", "words", "n"), "item_id") for n in lengths]
    wanted = parts[0]
    for part in parts[1:]:
        wanted = wanted.unionByName(part)
    wanted = wanted.where(F.col("at") <= F.size("words") - F.col("n")).select("item_id", F.col("at").alias("item_at"), "h").checkpoint()

    texts = docs.where(F.col("doc_id").isNotNull()).select("doc_id", template_words("text").alias("words"))
    hits = _windows(texts, "doc_id", lengths).join(sendable(wanted), "h").select(
        "doc_id", "item_id", "item_at", (F.col("at") - F.col("item_at")).alias("diagonal")
    ).distinct().checkpoint()

    # Diagonals of one copy lie less than half the item's length apart.
    line, pair = ["doc_id", "item_id", "diagonal"], ["doc_id", "item_id"]
    step = F.col("diagonal") - F.lag("diagonal").over(Window.partitionBy(*pair).orderBy("diagonal"))
    lines = hits.groupBy(*line).agg(F.count(F.lit(1)).alias("matched")).join(sendable(items.select("item_id", F.size("words").alias("_size"))), "item_id")
    lines = lines.withColumn("_new", F.coalesce((2 * step >= F.col("_size")).cast("int"), F.lit(0)))
    lines = lines.withColumn("copy", F.sum("_new").over(Window.partitionBy(*pair).orderBy("diagonal"))).select(*line, "matched", "copy").checkpoint()

    # Values in the placeholders of each item window, and what stands there in the document.
    slots = items.select("item_id", "n", F.posexplode("values").alias("slot", "value")).where(F.col("value").rlike("^0(num|name|unit)_"))
    slots = slots.select("item_id", "slot", "value", F.explode(F.sequence(F.col("slot") - F.col("n") + 1, F.col("slot"))).alias("item_at")).checkpoint()
    covered = hits.join(sendable(slots), ["item_id", "item_at"]).select(*line, "value", (F.col("diagonal") + F.col("slot")).alias("at")).distinct().checkpoint()
    ids = covered.select("doc_id").distinct().checkpoint()
    valued = docs.select("doc_id", "text").join(sendable(ids), "doc_id", "left_semi").select("doc_id", F.posexplode(template_words("text", values=True)).alias("at", "found"))
    seen = covered.join(valued, ["doc_id", "at"]).groupBy(*line, "value").agg(F.min("found").alias("found"), F.max("found").alias("_other")).join(lines, line)
    seen = seen.withColumn("_mixed", F.max(F.col("found") != F.col("_other")).over(Window.partitionBy(*line)))
    # Where diagonals of a copy disagree on a value, the one with most matches is right.
    vote = F.when(~F.col("_mixed"), F.struct("matched", -F.col("diagonal"), "found"))
    seen = seen.withColumn("_right", F.max(vote).over(Window.partitionBy(*pair, "copy", "value"))["found"])
    judged = seen.groupBy(*line).agg(
        F.max(F.col("_mixed") | (F.col("found") != F.col("_right"))).alias("_wrong"), F.collect_set(F.when(F.col("found") != F.col("value"), F.col("value"))).alias("_changed")
    )
    kept = lines.join(judged, line, "left").where(~F.coalesce("_wrong", F.lit(False))).checkpoint()
    changed = F.size(F.array_distinct(F.flatten(F.collect_list(F.coalesce("_changed", F.array().cast("array<string>")))))).cast("long")
    copies = kept.groupBy(*pair, "copy").agg(F.sum("matched").alias("matched"), changed.alias("changed"))
    best = copies.groupBy(*pair).agg((-F.max(F.struct("matched", (-F.col("changed")).alias("_less")))["_less"]).alias("changed_values"))
    total = wanted.groupBy("item_id").agg(F.count(F.lit(1)).alias("_windows"))
    share = hits.join(kept.select(*line), line).groupBy(*pair).agg(F.count_distinct("item_at").alias("_n")).join(best, pair).join(total, "item_id")
    return share.withColumn("coverage", F.col("_n") / F.col("_windows")).where(F.col("coverage") >= coverage).select(
        "doc_id", "item_id", "coverage", "changed_values"
    )


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that hold no benchmark item; rows with a null id stay."""
    found = contaminated(docs, benchmark, **options).select("doc_id").distinct().checkpoint()
    return docs.join(sendable(found), "doc_id", "left_anti").select(*docs.columns)
