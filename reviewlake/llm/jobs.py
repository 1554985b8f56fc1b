"""The operations of this subpackage over a folder of tables.

Each job is a function of a Spark session and the folder, reads its tables
whole, and returns a DataFrame with one row per document or vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import (
    bpe,
    jaccard,
    labelled,
    mixing,
    neighbours,
    pieces,
    pii,
    quality,
    rules,
    sharding,
    tokens,
    toxicity,
    whitening,
)
from reviewlake.sources import read_table

VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
# Stands in for the secret of a deployment.
PSEUDONYM_KEY = "demonstration"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """Path of a tokenizer file in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, tables_dir: str, context: int = 512) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``context`` tokens."""
    counted = tokens.count_tokens(documents(spark, tables_dir), vocabulary())
    return counted.withColumn("over_limit", F.col("n_tokens") > context)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of the ids and of the text."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return _digests(bpe.encode(docs, vocabulary(), decoded="decoded"))


def piece_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to SentencePiece ids and decoded again, as digests of the ids and of the text."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return _digests(pieces.encode(docs, vocabulary(name=PIECE_MODEL), decoded="decoded"))


def _digests(encoded: DataFrame) -> DataFrame:
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of every document, and how many others it is linked to."""
    return jaccard.similarity_join(documents(spark, tables_dir))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Base rules and likeness to trusted text for every document."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return rules.apply_rules(docs, rules.trusted_documents(docs, read_table(spark, tables_dir, "labels"))).drop("text")


def _scored(spark: SparkSession, tables_dir: str, classify, label: str) -> DataFrame:
    """Scores of every document, learned from the labels that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~labelled.held_out())
    scores = classify(documents(spark, tables_dir), labels.select("doc_id", F.col(label).alias("label")))
    return scores.select("doc_id", labelled.held_out().alias("held_out"), "score", "predicted")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality."""
    return _scored(spark, tables_dir, quality.classify, "quality")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is toxic."""
    return _scored(spark, tables_dir, toxicity.classify, "toxic")


# Shares of the training tokens by language.
LANGUAGE_SHARES = {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}


def language_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of the documents that the labels table covers."""
    known = read_table(spark, tables_dir, "labels").select("doc_id").distinct()
    return documents(spark, tables_dir).select("doc_id", F.col("lang").alias("label")).join(known, "doc_id")


def mixing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often every document is to appear for the languages to get their shares."""
    return mixing.mix_domains(documents(spark, tables_dir), language_labels(spark, tables_dir), LANGUAGE_SHARES)


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and its place there; the shards are near equal in bytes."""
    dealt = sharding.shard_by_size(documents(spark, tables_dir), shards)
    return dealt.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest others of every vector whose id is divisible by 50."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def pseudonymised_documents(spark: SparkSession, tables_dir: str, key: str = PSEUDONYM_KEY) -> DataFrame:
    """Every document with its personal data replaced."""
    return pii.pseudonymise(documents(spark, tables_dir).select("doc_id", "text"), key)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector in its first 16 uncorrelated coordinates."""
    return whitening.whiten(read_table(spark, tables_dir, "embeddings"))
