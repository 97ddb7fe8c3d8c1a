"""Mix the sources of a corpus to target weights, by apportioning equal blocks of words.

Each source has a target number of words. The corpus is dealt into shards, and in each shard
blocks of equal size go to the sources by the highest quotients (Sainte-Lague: a source that
has j blocks bids its target over 2j + 1), which gives whole quotas. Every source then fills
its quota from its own documents in a seeded order, going round again when it needs more
words than it has. A source has as many shards as its size fills, so that what whole blocks
round off stays small beside what each shard gives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialake.llm.sizes import sendable
from socialake.session import ensure_checkpoint_dir

_NOT_SPACE = r"[^ \t\n\x0B\f\r]+"


def word_count(text) -> Column:
    """Words of a text, split at space and U+0009 to U+000D; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(_NOT_SPACE)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Words wanted of each source: source, source_size, target.

    Sources take the weights in turn, by code point with null last, and share the size of the
    whole corpus. No target exceeds ``most`` times its source's size; what is left over goes
    to the other sources by weight, until none is above.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*[F.lit(float(w)) for w in weights])
    ranked = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "_w", F.element_at(turn, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    )
    # Sources reach their limit in order of limit over weight: one is at its limit when it
    # would be, once all before it are at theirs.
    limit = F.col("source_size") * F.lit(float(most))
    ranked = ranked.withColumn("_limit", limit).withColumn("_ratio", F.col("_limit") / F.col("_w"))
    fill = Window.orderBy("_ratio", F.col("source").asc_nulls_last())
    before, everything = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))
    share = left / (F.sum("_w").over(everything) - F.coalesce(F.sum("_w").over(before), F.lit(0.0)))
    level = ranked.withColumn("_level", share).withColumn("_level", F.when(F.col("_level") < F.col("_ratio"), F.col("_level")))
    return level.withColumn("_level", F.first("_level", ignorenulls=True).over(everything)).select(
        "source", "source_size", F.least("_limit", F.coalesce(F.col("_level") * F.col("_w"), "_limit")).alias("target")
    )


def _quotas(held: DataFrame, block: int, most: int) -> DataFrame:
    """Whole blocks, in words, for each (shard, name), by the highest quotients within the shard.

    A source's share of the blocks lies within the number of sources of its exact share, so
    bids start below that and only the last few are compared.
    """
    shard = Window.partitionBy("shard")
    exact = F.col("wanted") / F.lit(float(block))
    bids = (
        held.withColumn("_n", F.count(F.lit(1)).over(shard))
        .withColumn("_seats", F.round(F.sum(exact).over(shard)).cast("long"))
        .withColumn("_top", F.floor(F.col("words") * most / F.lit(float(block))).cast("long"))
        .withColumn("_sure", F.least("_top", F.greatest(F.lit(0), F.floor(exact).cast("long") - F.col("_n"))))
        .withColumn("_open", F.col("_seats") - F.sum("_sure").over(shard))
    )
    last = F.least(F.col("_top"), F.floor(exact).cast("long") + F.col("_n") + 1) - 1
    each = bids.withColumn("_j", F.explode(F.when(last >= F.col("_sure"), F.sequence("_sure", last)).otherwise(F.array().cast("array<bigint>"))))
    order = Window.partitionBy("shard").orderBy((F.col("wanted") / (2 * F.col("_j") + 1)).desc(), "name", "_j")
    won = each.withColumn("_rank", F.row_number().over(order)).where("_rank <= _open").groupBy("shard", "name").agg(F.count(F.lit(1)).alias("_won"))
    quota = (F.col("_sure") + F.coalesce("_won", F.lit(0))) * block
    return bids.join(won, ["shard", "name"], "left").select("shard", "name", "words", quota.alias("quota"))


def _placed(
    docs: DataFrame, kept: list[Column], weights: tuple[int, ...] = (5, 2, 1), most: int = 3, block: int = 16, shard_words: int = 2_000_000, seed: int = 11
) -> DataFrame:
    """The mix's decision on every row of ``docs``, with the ``kept`` columns beside it.

    Whole rows go through the shuffle that orders them, so no key has to lead back to them.
    """
    ensure_checkpoint_dir(docs.sparkSession)

    def sized(*columns: Column) -> DataFrame:
        name = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name")
        return docs.select("doc_id", "source", name, word_count("text").alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("order"), *columns)

    sizes = sized().checkpoint()
    shards = max(1, round((sizes.agg(F.sum("size")).first()[0] or 0) / shard_words))
    own = F.least(F.lit(shards), F.greatest(F.lit(1), F.ceil(F.col("source_size") / F.lit(shard_words))))
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    sources = sendable(source_targets(sizes, weights, most).select(name.alias("name"), "source_size", "target", own.alias("own")).checkpoint())

    def dealt(rows: DataFrame) -> DataFrame:
        shard = F.pmod(F.pmod(F.xxhash64("name"), F.lit(shards)) + F.pmod("order", "own"), F.lit(shards))
        return rows.join(sources, "name").withColumn("shard", shard)

    wanted = F.when(F.col("source_size") > 0, F.col("target") * F.col("words") / F.col("source_size")).otherwise(0.0)
    held = dealt(sizes).groupBy("shard", "name", "source_size", "target").agg(F.sum("size").alias("words")).withColumn("wanted", wanted).checkpoint()
    quotas = sendable(_quotas(held, block, most).checkpoint())
    line = Window.partitionBy("shard", "name").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt(sized(*kept) if kept else sizes).withColumn("before", F.coalesce(F.sum("size").over(line), F.lit(0)))
    rounds = F.when(F.col("words") > 0, F.floor(F.col("quota") / F.col("words"))).otherwise(0)
    rest = F.col("quota") - rounds * F.col("words") - F.col("before")
    taken = rounds * F.col("size") + F.least(F.col("size"), F.greatest(F.lit(0), rest))
    return placed.join(quotas, ["shard", "name"]).withColumn("taken", taken.cast("long"))


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """How many words of each document the mix takes: doc_id, source, size, source_size, target, taken.

    ``taken`` counts repeats and is at most ``most`` times (3) the document's size; documents
    without words give none. The sources take ``weights`` (5, 2, 1) in turn and get blocks of
    ``block`` words (16). The same rows and ``seed`` give the same mix. A shard holds about
    ``shard_words`` words (2 million), so a source that holds most of the corpus is spread over
    many of them. Rows that repeat a ``doc_id`` or have none are mixed one by one; an empty
    table gives an empty mix.
    """
    return _placed(docs, [], **options).select("doc_id", "source", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: each document once for every time the mix takes it, as ``copy`` 0, 1, ...

    ``taken`` is the number of words of the row. A document that the mix takes in part has its
    first ``taken`` words in its last row, spacing kept; one it does not take has no row. Every
    row of ``docs`` counts by itself, also if its ``doc_id`` is null or repeated. The options are
    those of :func:`mix_sources`; columns of ``docs`` named like the mix's own are replaced.
    """
    own = ["size", "source_size", "target", "taken", "copy"]
    plan = _placed(docs, [F.struct(*docs.columns).alias("row")], **options).where("taken > 0")
    rows = plan.withColumn("copy", F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)))
    words = F.least("size", F.col("taken") - F.col("copy") * F.col("size"))
    pieces = F.split("row.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(words == F.col("size"), F.col("row.text")).otherwise(F.array_join(F.slice(pieces, 1, words.cast("int")), ""))
    columns = [text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in own]
    return rows.select(*columns, "size", "source_size", "target", words.alias("taken"), "copy")
