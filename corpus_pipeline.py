"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

Each stage takes (spark, docs, data_dir) and returns a table that is written and read again
before the next.  All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from areaflow.llm import mixing, near_duplicates, repeated_passages, tokenizing, toxicity
from areaflow.session import materialize


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that score as toxic; a row without doc_id is scored by its text alone."""
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return toxicity.without_toxic(docs, model)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document of smallest doc_id of each group of near-duplicates."""
    dropped = near_duplicates.near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 13 words or more that an earlier document has; other texts stay as they are."""
    cut = repeated_passages.without_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text").cast("string")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that sources, languages and topics come near their target shares."""
    return mixing.mixed(docs).where("kept").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """doc_id, source, lang, n_tokens and ids of each document, as a trainer reads them."""
    encoded = tokenizing.encode(docs.select("doc_id", "source", "lang", "text"), tokenizing.read_ranks())
    return encoded.select("doc_id", "source", "lang", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeated_passages", without_repeated_passages),
    ("mixing", mixed_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
    return docs
