"""The operators of this package applied to a folder of tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialake.llm.alignment import align_tokenizers
from socialake.llm.bpe import decode_tokens, encode_texts, load_vocabulary
from socialake.llm.decontamination import contaminated
from socialake.llm.hard_negatives import hard_negatives
from socialake.llm.jaccard_join import similar_documents
from socialake.llm.language import detect_language, fit_language
from socialake.llm.line_dedup import without_repeated_lines
from socialake.llm.mixing import mix_sources
from socialake.llm.neighbours import nearest_neighbours
from socialake.llm.quality import QualityModel, fit_quality, score_quality
from socialake.llm.surrogates import replace_personal_data
from socialake.llm.toxicity import fit_toxicity, score_toxicity
from socialake.llm.url_filter import judge_urls
from socialake.sources.tables import table_path

# Scores from which a document counts as good, or as toxic.
DECISION = 0.3


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def fold(doc_id, folds: int) -> Column:
    """Fold of a document: the CRC-32 of its id, as text, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90% alike."""
    return similar_documents(_table(spark, root, "documents"), k=3, percent=90)


def quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Model of good text, from rows outside fold 0 of 5 that are labelled good, and unlabelled text."""
    training = labels.where(fold("doc_id", 5) != 0)
    unlabelled = documents.select("doc_id").join(labels.select("doc_id"), "doc_id", "left_anti")
    return fit_quality(documents, training.where("quality = 1").select("doc_id"), unlabelled)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, with the rows that no label was learned from marked."""
    documents = _table(spark, root, "documents")
    scored = score_quality(documents.select("doc_id", "text"), quality_model(documents, _table(spark, root, "labels")))
    return scored.select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= DECISION).cast("int").alias("predicted")
    )


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of the sources, weighted 5, 2, 1 in turn, takes from every document."""
    return mix_sources(_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from the rows outside fold 2 of 4."""
    documents = _table(spark, root, "documents")
    model = fit_language(documents.where(fold("doc_id", 4) != 2))
    found = detect_language(documents, model)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """Ten nearest vectors of every hundredth vector."""
    vectors = _table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"), k=10)


# Entries of the address list: verdict, host, path.
URL_RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the address of every page is allowed or blocked, and by which entry."""
    return judge_urls(_table(spark, root, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def unique_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return without_repeated_lines(_table(spark, root, "documents")).select("doc_id", "text", "removed_lines")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside fold 2 of 4."""
    documents, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    training = labels.where((fold("doc_id", 4) != 2) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    scored = score_toxicity(documents, fit_toxicity(documents, training))
    return scored.select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= DECISION).cast("int").alias("predicted")
    )


def documents_without_personal_data(spark: SparkSession, root: str, key: str = "rotate-me") -> DataFrame:
    """Every document with its personal data replaced by surrogates drawn with ``key``."""
    return replace_personal_data(_table(spark, root, "documents"), key)


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth vector, after every seventh label has moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = _table(spark, root, "embeddings").withColumn("label", moved)
    return hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))


def tokenizer_file(name: str) -> str:
    """A file of the folder of public tokenizers that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, as counts and hashes of the packed ids and of the text they decode to."""
    vocabulary = load_vocabulary(tokenizer_file("byte_bpe_50k.json"))
    encoded = encode_texts(_table(spark, root, "documents").select("doc_id", "text"), vocabulary).drop("text")
    decoded = decode_tokens(encoded, vocabulary)
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )


def aligned_documents(spark: SparkSession, root: str) -> DataFrame:
    """How a byte-level tokenizer and a sentencepiece model line up on every document."""
    return align_tokenizers(_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))[0]
