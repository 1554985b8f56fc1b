"""Global order statistics without funnelling rows through one partition.

A window with ``ORDER BY`` and no ``PARTITION BY`` (``dense_rank() OVER (ORDER
BY asin)``, a running maximum over arrival order) makes Spark move every row to
a single task.  These helpers get the same answer in three distributed steps:

1. range-partition the rows on the order key (Spark samples the key to pick
   balanced boundaries, so partition ``p`` holds only keys below those of
   ``p + 1``);
2. compute the statistic inside each partition (a row's position, or a
   running maximum over a window partitioned by the partition number);
3. add a per-partition carry (the number of keys, or the maximum, of all
   earlier partitions), computed from a table with one row per partition and
   broadcast back; its size is bounded by the partition count.

The range-partitioned rows are used twice (for the in-partition statistic
and for the carries).  Spark samples the key each time it plans a range
exchange, and column pruning can make the two uses plan different exchanges,
so the partitioned rows are checkpointed once into the session's checkpoint
folder: both uses then read the same partitions, and a lost executor cannot
make them disagree.  Only key-level tables (one row per game, or events) go
through this, never the review rows themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlake.session import shared_dir

_PART = "_range_part"


def _range_partitioned(df: DataFrame, key: str, partitions: int | None) -> DataFrame:
    shared_dir(df.sparkSession)
    n = _partitions(df, partitions)
    ranged = df.repartitionByRange(n, F.col(key)).withColumn(_PART, F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def dense_ids(keys: DataFrame, key: str, id_col: str, partitions: int | None = None) -> DataFrame:
    """Number the rows of ``keys`` 1..N in ascending order of ``key``.

    ``keys`` must hold each key value once (for example the output of a
    ``groupBy(key)``) and no null keys.  String keys compare by Unicode code
    point, which is Spark's binary string order.  Other columns are carried
    through, so per-key statistics can ride along.

    After range partitioning and sorting within partitions,
    ``monotonically_increasing_id`` is (partition << 33) + position, so the
    position inside a partition needs no window and no further shuffle.
    """
    n = _partitions(keys, partitions)
    shared_dir(keys.sparkSession)
    ranged = (
        keys.repartitionByRange(n, F.col(key))
        .sortWithinPartitions(F.col(key))
        .withColumn(_PART, F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33) + 1)
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy(_PART).agg(F.max("_pos").alias("_size"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"))
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(id_col, (F.col("_offset") + F.col("_pos")).cast("long"))
        .drop(_PART, "_pos", "_offset")
    )


def running_max_before(
    df: DataFrame,
    order: str,
    value: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out`` = the greatest ``value`` among rows whose ``order`` is smaller.

    ``order`` must be unique.  The first row gets null.
    """
    ranged = _range_partitioned(df, order, partitions)
    within = Window.partitionBy(_PART).orderBy(F.col(order)).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local_prior", F.max(value).over(within))
    part_max = ranged.groupBy(_PART).agg(F.max(value).alias("_part_max"))
    earlier = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carry = part_max.select(_PART, F.max("_part_max").over(earlier).alias("_carry"))
    return (
        local.join(F.broadcast(carry), _PART)
        .withColumn(out, F.greatest(F.col("_local_prior"), F.col("_carry")))
        .drop(_PART, "_local_prior", "_carry")
    )


def previous_row(
    df: DataFrame,
    key: str,
    order: str,
    value: Column,
    out: str,
    partitions: int | None = None,
    after: bool = False,
) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row with the same ``key`` in ``order``
    (null for a key's first row), or with ``after`` of the following row.

    A window partitioned by ``key`` would put all rows of a key in one task.
    Here rows are range-partitioned on (key, order), so a key holding a third
    of all rows is cut across many partitions.  Inside a partition the lag is
    a window per (partition, key); a key's first row in a partition takes the
    last row of the nearest earlier non-empty partition when that row has the
    same key, since a key's rows are contiguous in (key, order).  (key, order)
    must be unique.
    """
    keyed = df.withColumn("_value", value)
    ranged = _range_partitioned_on(keyed, [key, order], partitions)
    direction, outermost = (F.desc, F.min_by) if after else (F.asc, F.max_by)
    within = Window.partitionBy(_PART, key).orderBy(direction(order))
    local = ranged.withColumn(out, F.lag("_value").over(within)).withColumn(
        "_first", F.row_number().over(within) == 1
    )
    last = ranged.groupBy(_PART).agg(
        outermost(F.struct(F.col(key).alias("k"), F.col("_value").alias("v")), F.struct(key, order)).alias("_last")
    )
    carry = last.select(_PART, F.lag("_last").over(Window.orderBy(direction(_PART))).alias("_carry"))
    continued = F.col("_first") & (F.col("_carry.k") == F.col(key))
    return (
        local.join(F.broadcast(carry), _PART, "left")
        .withColumn(out, F.when(continued, F.col("_carry.v")).otherwise(F.col(out)))
        .drop(_PART, "_value", "_first", "_carry")
    )


def running_sums(df: DataFrame, key: str, order: str, sums: dict[str, str], partitions: int | None = None) -> DataFrame:
    """Add for each ``{out: value}`` the sum of ``value`` over the earlier rows with the same ``key`` in ``order``.

    A key's rows may reach over any number of range partitions: each partition sums
    its own, and a key that goes on takes its earlier partitions' totals along.  At
    most two keys per partition do, so that table is small.  (key, order) must be
    unique; a key's first row gets 0.
    """
    ranged = _range_partitioned_on(df, [key, order], partitions)
    within = Window.partitionBy(_PART, key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(_PART, key).agg(*(F.sum(v).alias(f"_total_{o}") for o, v in sums.items()))
    earlier = Window.partitionBy(key).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(_PART, key, *(F.sum(f"_total_{o}").over(earlier).alias(f"_carry_{o}") for o in sums), F.lag(_PART).over(Window.partitionBy(key).orderBy(_PART)).alias("_before"))
    carried = carried.where("_before IS NOT NULL").drop("_before")

    def zero(column):
        return F.coalesce(column, F.lit(0))

    local = ranged.select("*", *(F.sum(v).over(within).alias(o) for o, v in sums.items()))
    joined = local.join(F.broadcast(carried), [_PART, key], "left")
    return joined.select(
        *(c for c in df.columns), *((zero(F.col(o)) + zero(F.col(f"_carry_{o}"))).alias(o) for o in sums)
    )


def instants_passed(times: DataFrame, instants: DataFrame, inclusive: bool) -> DataFrame:
    """(time, passed) for each distinct ``time`` of ``times``: how many distinct ``time`` of ``instants`` lie before it.

    With ``inclusive`` an equal instant counts too.  Neither side is sent to all tasks
    and there is no limit on the number of instants: both are put in one order,
    and a running sum counts the instants.
    """
    def placed(df: DataFrame, instant: int, place: int) -> DataFrame:
        marked = df.select("time").where("time IS NOT NULL").distinct()
        at = F.struct("time", F.lit(place).alias("place")).alias("at")
        return marked.select(F.lit(0).alias("all"), at, F.lit(instant).cast("long").alias("instant"))

    line = placed(times, 0, 1).union(placed(instants, 1, 0 if inclusive else 2))
    counted = running_sums(line, "all", "at", {"passed": "instant"}).where("instant = 0")
    return counted.select("at.time", "passed")


def _range_partitioned_on(df: DataFrame, keys: list[str], partitions: int | None) -> DataFrame:
    shared_dir(df.sparkSession)
    n = _partitions(df, partitions)
    cols = [F.col(k) for k in keys]
    ranged = df.repartitionByRange(n, *cols).withColumn(_PART, F.spark_partition_id())
    return ranged.checkpoint(eager=True)
