"""The operators applied to the tables of a data folder, with production settings.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointlake.llm import (
    chosen_paths,
    compression_bands,
    covering_simhash,
    extendible_sharding,
    forced_cuts,
    language_codes,
    license_blocks,
    posting_lists,
    repeated_passages,
    source_budgets,
    toxic_spans,
)

SHARD_BYTES = 64 << 20

# Targets of the training mixture: the form of a text, then its language, then its source (all alike).
MIXTURE = {
    "form": {"short": 0.15, "article": 0.5, "long": 0.35},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
    "source": {},
}


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fold(id_col: str, folds: int) -> Column:
    """A stable fold number, so that the same documents are always held out."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the labelled ones."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", (fold("doc_id", 4) == 2).alias("held_out"))
    model = language_codes.fit(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language_codes.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document, with digests of its ids and of the text they decode to."""
    definition = forced_cuts.read_tokenizer(tokenizer_dir)
    return documents(spark, data_dir).select("doc_id", forced_cuts.digests(spark, F.col("text"), definition).alias("d")).select("doc_id", "d.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the smallest id among its near-duplicates."""
    found = covering_simhash.near_duplicates(documents(spark, data_dir), width=3, radius=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of documents that share 85% of their five-word shingles, and whether a document is the first of its group."""
    found = chosen_paths.near_duplicates(documents(spark, data_dir), width=5, percent=85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition and compression measures of every document, and whether it is worth keeping."""
    return documents(spark, data_dir).select("doc_id", compression_bands.quality(F.col("text")).alias("q")).select("doc_id", "q.*")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that every document names or quotes, and where."""
    return license_blocks.scan_licenses(documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, each shard holding at most 64 MiB of text."""
    docs = documents(spark, data_dir)
    placed = extendible_sharding.assign_shards(docs, F.octet_length("text"), SHARD_BYTES)
    return placed.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "shard")


def text_form() -> Column:
    """``short``, ``article`` or ``long``, by the length of ``text``."""
    length = F.coalesce(F.length("text"), F.lit(0))
    return F.when(length < 1000, "short").when(length < 10_000, "article").otherwise("long")


def word_count() -> Column:
    """Runs without a blank or line end in ``text``: a count that needs no tokenizer."""
    text = F.trim(F.regexp_replace("text", r"\s+", " "))
    return F.when(text == "", 0).otherwise(F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1)


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of a mixture of half of all words, each at most twice."""
    docs = documents(spark, data_dir).withColumn("form", text_form())
    return source_budgets.mix(docs, word_count(), MIXTURE, budget_share=0.5, max_epochs=2).select(
        "doc_id", "form", "lang", "source", "epoch", "text"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document and the offending words, learned from two of three folds of the labels."""
    docs = documents(spark, data_dir).select("doc_id", "text", (fold("doc_id", 3) == 1).alias("held_out"))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold("doc_id", 3) != 1)
    field = toxic_spans.fit(docs.where("not held_out"), labels)
    found = docs.select("doc_id", "held_out", toxic_spans.score(F.col("text"), field).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.7).cast("int").alias("predicted"), "found.spans")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth embedding, by inner product."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return posting_lists.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that occur elsewhere too."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    left = repeated_passages.remove_repeats(docs, F.col("text"))
    return left.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "passages.n_removed", "passages.n_spans", F.sha2("passages.kept", 256).alias("kept_sha256"),
    )
