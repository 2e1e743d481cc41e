"""Jobs over the ``documents`` and ``embeddings`` tables of a tables folder.

Each job runs one operator of this subpackage over its whole table and reports
digests of the operator's output, which are small to keep and easy to compare.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from depotline.llm import (bpe, language_model, lexical_search, mixing, neighbours, packing, pii, secret_scan,
                           sharding, simhash, toxicity, vector_duplicates)
from depotline.sources.tables import read_table


def tokenizer_file() -> str:
    """The vocabulary used for token counts, in the folder ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(doc_id: Column) -> Column:
    """One of five parts of the documents, by a checksum of the id's text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of each document; those within two bits are linked."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        "component_id")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries of personal data in each document: pattern matches counted by kind,
    and all entries as ``kind:start:end``."""
    found = (read_table(spark, tables_dir, "documents")
             .select("doc_id", pii.personal_data(F.col("text"), pii.train_tagger()).alias("found")))
    listed = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("found", lambda span: span["base"])
    count = lambda kind: F.size(F.filter("found", lambda s: s["base"] & (s["kind"] == kind))).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in pii.KINDS],
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return neighbours.nearest_neighbours(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of vectors with a cosine of 0.95 or more."""
    return vector_duplicates.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document by a model of four fifths of them."""
    return language_model.score_documents(read_table(spark, tables_dir, "documents"), fold(F.col("doc_id")) != 1)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its tokens and their decoded text."""
    encoded = bpe.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256)
                          .alias("ids_sha256"),
                          F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def toxicity_model(spark: SparkSession, tables_dir: str, docs: DataFrame) -> toxicity.ToxicityModel | None:
    """Trained on ``docs`` and the labels outside the first fifth, which is held out."""
    labels = read_table(spark, tables_dir, "labels")
    return toxicity.fit_toxicity(docs, labels.where(fold(F.col("doc_id")) != 0))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of each document; 0.5 and more counts as toxic."""
    docs = read_table(spark, tables_dir, "documents")
    score = toxicity.toxicity_score(F.col("text"), toxicity_model(spark, tables_dir, docs))
    return (docs.select("doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken from each document when the sources are mixed 1 : 2 : 3."""
    return mixing.mix_sources(read_table(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and slot of each document over 16 shards, and its shard over 17."""
    placed = sharding.assign_shards(read_table(spark, tables_dir, "documents"),
                                    sharding.even_tree(16), sharding.even_tree(17))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
                         "grown_shard")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that best match the words of each benchmark item."""
    return lexical_search.search_documents(read_table(spark, tables_dir, "documents"),
                                           read_table(spark, tables_dir, "benchmark"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the pieces of each document stand in training sequences."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    pieces = packing.pack_documents(read_table(spark, tables_dir, "documents"), vocabulary)

    @F.arrow_udf("long")
    def checksum(ids: pa.Array) -> pa.Array:
        values = ids.flatten().to_numpy(zero_copy_only=False).astype("<u4")
        ends = np.cumsum(pc.list_value_length(ids).to_numpy(zero_copy_only=False)).tolist()
        return pa.array([zlib.crc32(values[start:end]) for start, end in zip([0, *ends], ends)], pa.int64())

    return pieces.select("doc_id", "start", F.size("ids").cast("long").alias("length"), checksum("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "sequence_length", "step_id")
