"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
one before it kept; its result is written as a table and read again, so a lost
executor costs at most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.llm import bpe, jaccard, jobs, mixing, pii, rules
from reviewlake.sources import read_table, scratch


def _packed(docs: DataFrame) -> DataFrame:
    """The documents with all columns but id and text in one, where none clashes with what an operator adds."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`") for c in _others(docs))).alias("other"))


def _others(docs: DataFrame) -> list[str]:
    return [c for c in docs.columns if c not in ("doc_id", "text")]


def _unpacked(packed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return packed.select("doc_id", "text", "other.*").select(*(F.col(f"`{c}`") for c in docs.columns))


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    trusted = rules.trusted_documents(docs, read_table(spark, tables_dir, "labels"))
    return _unpacked(rules.apply_rules(_packed(docs), trusted).where("kept"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies; of repeated rows one stays."""
    linked = jaccard.similarity_join(docs)
    copies = linked.where("doc_id <> class_id").select("doc_id")
    # The join has brought equal ids together, so this moves no row again.
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Exchange personal data for pseudonyms."""
    replaced = _unpacked(pii.pseudonymise(_packed(docs), jobs.PSEUDONYM_KEY), docs)
    return replaced.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat documents until the languages have their shares of the tokens; none is dropped."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id").distinct()
    known = docs.select("doc_id", F.col("lang").alias("label")).join(labels, "doc_id")
    rates = mixing.mix_domains(docs, known, jobs.LANGUAGE_SHARES, least_rate=1.0)
    again = rates.where("copies > 1").groupBy("doc_id").agg(F.max("copies").alias("copies"))
    repeated = docs.select("doc_id", F.struct("*").alias("row")).join(again.hint("merge"), "doc_id", "left")
    times = F.sequence(F.lit(1), F.coalesce("copies", F.lit(1)))
    return repeated.select("row", F.explode(times)).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids and check that they decode to the text; columns of the names added are replaced."""
    encoded = bpe.encode(_packed(docs), jobs.vocabulary(), decoded="decoded")
    own = [c for c in docs.columns if c.lower() not in ("ids", "round_trip")]
    kept = [F.col(c) if c in ("doc_id", "text") else F.col("other").getField(c).alias(c) for c in own]
    return encoded.select(*kept, "ids", F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("personal data", replace_personal_data),
    ("language mix", mix_languages),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = jobs.documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = scratch.written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
