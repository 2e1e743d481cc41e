"""Cleaning a table of documents for training: toxic documents go, one of each group
of near-duplicates stays, personal data is masked, sources are mixed to their target
weights, and the texts are turned into tokens.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before
it kept.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.llm import bpe, mixing, pii, queries, simhash, toxicity
from depotline.session import fresh_work_dir
from depotline.sources.tables import read_table


def in_short_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Have texts sent to Python workers 2 MB at a time: buffers for long batches would
    stay with each executor from one stage to the next."""
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2m")
        return stage(spark, docs, tables_dir)
    return run_stage


@in_short_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, queries.toxicity_model(spark, tables_dir, docs))


@in_short_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return simhash.without_near_duplicates(docs, shingle=3, radius=2)


@in_short_batches
def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return pii.redact(docs, pii.train_tagger())


@in_short_batches
def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


@in_short_batches
def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    encoded = bpe.encode_documents(docs, queries.tokenizer_file())
    return encoded.select("doc_id", F.size("ids").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mixture", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written as Parquet
    below the shared checkpoint folder and read again by the next one."""
    folder = fresh_work_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
