"""Dealing documents to shards of near equal size.

Documents are put in one order and cut into consecutive stretches of equal
bytes.  The place of a document, the bytes of all before it, is a prefix sum
over the corpus: each range partition sums its own documents, and the totals
of the partitions before it, one row each, are added.  Everything is DataFrame
operations on a few numbers per document; texts are only measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.sources import scratch

# Bytes each document takes besides its text.
OVERHEAD = 16
# A cut may move by this share of a shard to keep equal texts together.
SLACK = 0.02


def shard_by_size(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text", slack: float = SLACK) -> DataFrame:
    """Deal all documents to ``shards`` consecutive stretches of near equal bytes.

    Returns one row per input row: the id column, size (UTF-8 bytes of the text,
    none for a null one, plus 16), text_crc32, shard (0 to ``shards`` - 1) and
    slot (place within the shard, gapless from 0).

    Equal texts stand next to each other in the order, then ids count.  A cut
    falls between the two documents nearest to the equal share; if two texts
    that differ meet within ``slack`` of a share from there, it falls between
    those, so only a group of copies larger than that is ever divided.  A shard is
    off its share by that slack, or by half of the document at the cut if that is
    more.  With fewer documents than shards some stay empty.  Repeated rows and null
    ids are dealt like any others; other columns are not looked at.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit("")).cast("binary")
    measured = docs.select(
        F.col(doc_id).alias("id"),
        (F.octet_length(body) + F.lit(OVERHEAD)).cast("long").alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.xxhash64(body).alias("content"),
    )
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    ordered = scratch.written(
        measured.repartitionByRange(partitions, "content", "id").withColumn("part", F.spark_partition_id()), "ordered"
    )
    within = Window.partitionBy("part").orderBy("content", "id")
    before = within.rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: what lies before it, and the text its predecessor ends with.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        ordered.groupBy("part")
        .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"), F.max("content").alias("last"))
        .select(
            "part",
            F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
            F.lag("last").over(Window.orderBy("part")).alias("last_before"),
        )
    )
    share = (ordered.agg(F.sum("size")).first()[0] or 1) / shards
    placed = scratch.written(
        ordered.select(
            "*",
            F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"),
            (F.row_number().over(within) - 1).cast("long").alias("place"),
            F.lag("content").over(within).alias("previous"),
        )
        .join(F.broadcast(totals), "part")
        .select(
            "id", "size", "text_crc32",
            (F.col("start") + F.col("bytes_before")).alias("start"),
            (F.col("place") + F.col("rows_before")).alias("place"),
            (~F.coalesce("previous", "last_before").eqNullSafe(F.col("content"))).alias("new_text"),
        ),
        "placed",
    )
    # Cut k separates shard k - 1 from shard k, near k shares.
    nearest = F.round(F.col("start") / F.lit(share)).cast("int")
    off = F.abs(F.col("start") - nearest * F.lit(share))
    divides = ~(F.col("new_text") & (off <= F.lit(slack * share)))
    near = placed.withColumn("cut", nearest)
    cuts = near.groupBy("cut").agg(
        F.min(F.struct(divides.alias("divides"), off.alias("off"), F.col("place").alias("place"))).getField("place").alias("first")
    )
    dealt = near.join(F.broadcast(cuts), "cut").select(
        "id", "size", "text_crc32", "place",
        F.least(F.greatest(F.when(F.col("place") >= F.col("first"), F.col("cut")).otherwise(F.col("cut") - 1), F.lit(0)), F.lit(shards - 1)).alias("shard"),
    )
    begins = dealt.groupBy("shard").agg(F.min("place").alias("begin"))
    return dealt.join(F.broadcast(begins), "shard").select(
        F.col("id").alias(doc_id), "size", "text_crc32", "shard", (F.col("place") - F.col("begin")).alias("slot")
    )
