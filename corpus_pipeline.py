"""From raw documents to the token ids of a training mixture.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, data_dir)`` and
returns the documents that it keeps, with the same columns; the last returns
token ids. ``run`` applies them to the ``documents`` table and keeps every
step's result as Parquet in the cluster's shared folder, so that a lost executor
or a repeated read never goes back further than one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointlake.llm import compression_bands, covering_simhash, forced_cuts, repeated_passages, source_budgets
from pointlake.llm.queries import MIXTURE, documents, text_form, word_count
from pointlake.session import fresh_dir

PASSAGE_BYTES = 250


def worthwhile(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive or incompressible, null texts among them. Repeated rows are judged alike."""
    return docs.where(compression_bands.quality(F.col("text"))["kept"])


def one_of_each_kind(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates; of repeated rows, one."""
    return covering_simhash.one_of_each(docs, width=3, radius=2)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 250 bytes or more, some fifty words, that occur more than once out of the texts.

    A character that a cut divides goes as a whole. Documents of which nothing is left are dropped;
    null and empty texts stay as they are.
    """
    left = repeated_passages.remove_repeats(docs, F.col("text"), "_left", length=PASSAGE_BYTES, characters=True)
    shorter, text = F.col("_left.n_removed") > 0, F.col("_left.kept").cast("string")
    cut = left.withColumns({
        "text": F.when(shorter, text).otherwise(F.col("text")),
        "n_chars": F.when(shorter, F.length(text).cast("long")).otherwise(F.col("n_chars")),
    })
    return cut.where("_left.n_removed = 0 or text <> ''").drop("_left")


def mixed_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Choose documents so that forms, languages and sources have their target shares of the words.

    Null languages and sources are values like any other. Repeated rows are taken or left together.
    """
    chosen = source_budgets.mix(docs, word_count(), MIXTURE, budget_share=0.8, epoch_col="_epoch", computed={"form": text_form()})
    return chosen.drop("_epoch")


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, and whether they decode to its text again."""
    coded = forced_cuts.encode(docs.select("doc_id", "lang", "source", "text"), forced_cuts.read_tokenizer())
    return coded.withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality rules", worthwhile),
    ("near-duplicates", one_of_each_kind),
    ("repeated passages", without_repeated_passages),
    ("source mixture", mixed_to_targets),
    ("token ids", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        path = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
