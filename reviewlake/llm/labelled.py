"""Documents with known labels, to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.sources import scratch

# Most labelled documents that a model is fitted on.
SAMPLE = 20_000
# At most a sixty-fourth as many rows are sent to every task to find labelled documents.
ID_BITS = 1 << 26


def held_out(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of all ids, whose labels no model may learn from."""
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def members(docs: DataFrame, ids: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, text) of all documents whose id is in ``ids`` (doc_id), moving few of their texts.

    Ids are hashed to ``ID_BITS`` marks, of which every task gets a table; its size has
    that bound however many ids there are.  Where only members share a mark, their
    texts are taken where they are.  The others are joined on the id.  Repeated rows
    of ``docs`` stay, repeated ids add nothing, and null ids are in no table.
    """
    own = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    known = ids.select(F.col("doc_id").cast(own.schema["id"].dataType).alias("id")).where("id IS NOT NULL").distinct()
    mark = F.pmod(F.xxhash64("id"), F.lit(ID_BITS))
    place, bit = F.shiftright(mark, 6).alias("place"), F.call_function("shiftleft", F.lit(1).cast("long"), (mark % 64).cast("int"))
    inside = F.col("member").isNotNull()
    told = own.select("id").join(known.withColumn("member", F.lit(True)), "id", "left")
    marks = told.groupBy(place).agg(
        F.bit_or(F.when(inside, bit)).alias("members"), F.coalesce(F.bit_or(F.when(~inside, bit)), F.lit(0)).alias("others")
    )
    marks = scratch.written(marks.where("members IS NOT NULL"), "id-marks")
    marked = own.select("*", place, bit.alias("bit")).join(F.broadcast(marks), "place").where("members & bit <> 0")
    # An inner join: the optimizer would move a semi join ahead of the marks, and all texts with it.
    alone, mixed = marked.where("others & bit = 0"), marked.where("others & bit <> 0").join(known, "id")
    return alone.select("id", "text").union(mixed.select("id", "text")).withColumnRenamed("id", "doc_id")


def sample(docs: DataFrame, labels: DataFrame, limit: int = SAMPLE, doc_id: str = "doc_id") -> DataFrame:
    """The documents of at most ``limit`` rows of ``labels`` (doc_id, label), joined on the id.

    Which labels are taken depends on a hash of the id alone.  They are few
    enough to send to every task, so the documents are not moved.
    """
    known = labels.where(F.col(doc_id).isNotNull() & F.col("label").isNotNull())
    chosen = known.select(doc_id, "label").orderBy(F.xxhash64(doc_id), doc_id, "label").limit(limit)
    return docs.join(F.broadcast(chosen), doc_id)
