"""Solving large systems of linear equations over a graph of links.

The systems have one unknown per node and the form

    diagonal * x - (sum over the links of a node, of the sum over the links of their other end) = right side

which is what remains of reviewer-game problems once the reviewers' own unknowns
are expressed through the games'.  The matrix itself, with an entry for every
pair of games that share a reviewer, is never built.  Conjugate gradients only
need its product with a vector, which is two sums over the links.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.sources import scratch

# Links of one node that a task handles; a node with more is cut into parts.
PART_LINKS = 1 << 18


class Links:
    """Weighted links (a, b, weight) between two kinds of nodes, kept twice: cut by ``a`` and cut by ``b``.

    Values of either kind of node then reach their links without moving these.  A
    node with very many links is spread over several parts, so a game or reviewer
    that holds a third of all rows is not one task's work.
    """

    def __init__(self, links: DataFrame, part_links: int = PART_LINKS):
        self.parts, self.cut = {}, {}
        for end, other in ("ab", "ba"):
            counts = links.groupBy(end).agg(F.ceil(F.count(F.lit(1)) / part_links).cast("int").alias("parts"))
            self.parts[end] = scratch.written(counts.where("parts > 1"), "link-parts")
            placed = links.join(self.parts[end], end, "left").withColumn(
                "part", F.pmod(F.xxhash64(other), F.coalesce("parts", F.lit(1))).cast("int")
            )
            n = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
            kept = placed.select("a", "b", "weight", "part").repartition(n, end, "part")
            self.cut[end] = kept.persist(StorageLevel.MEMORY_AND_DISK)

    def sums(self, values: DataFrame, end: str) -> DataFrame:
        """(other end, total): the weighted sum of ``values`` (``end``, value) over each node's links."""
        other = "b" if end == "a" else "a"
        parts = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part")
        spread = values.join(self.parts[end], end, "left").select(end, "value", parts)
        return self.cut[end].join(spread, [end, "part"]).groupBy(other).agg(F.sum(F.col("weight") * F.col("value")).alias("total"))

    def through(self, values: DataFrame) -> DataFrame:
        """(a, total): from each ``a`` (a, value) to all its ``b`` and back."""
        return self.sums(self.sums(values, "a").withColumnRenamed("total", "value"), "b")

    def release(self) -> None:
        for kept in self.cut.values():
            kept.unpersist()


def conjugate_gradient(links: Links, nodes: DataFrame, largest_residual: float) -> DataFrame:
    """Solve ``diagonal * x - links.through(x) = right`` for ``nodes`` (a, diagonal, right); returns (a, x).

    Rounds go on until no equation is off by more than ``largest_residual``.  For the
    systems here, whose rows sum to a positive number, that bounds the error too: no
    ``x`` is off by more than the solution for a right side of ``largest_residual``
    everywhere.  Every round's node table is written and read back, so a lost
    executor costs part of a round, and only a few sums reach the driver.
    """
    scaled = F.col("r") / F.col("diagonal")
    state = nodes.select("a", "diagonal", F.lit(0.0).alias("x"), F.col("right").cast("double").alias("r"))
    state = state.withColumn("p", scaled)
    while True:
        total = links.through(state.select("a", F.col("p").alias("value")))
        applied = F.col("diagonal") * F.col("p") - F.coalesce("total", F.lit(0.0))
        state = scratch.written(state.join(total, "a", "left").select("a", "diagonal", "x", "r", "p", applied.alias("q")), "solver-round")

        def dot(u: Column, v: str) -> Column:
            return F.coalesce(F.sum(u * F.col(v)), F.lit(0.0))

        sums = state.agg(
            F.max(F.abs("r")).alias("off"), dot(F.col("p"), "q").alias("pq"), dot(scaled, "r").alias("rr"),
            dot(scaled, "q").alias("rq"), dot(F.col("q") / F.col("diagonal"), "q").alias("qq"),
        ).first()
        if sums["off"] is None or sums["off"] <= largest_residual or sums["pq"] <= 0:
            return state.select("a", "x")
        step = sums["rr"] / sums["pq"]
        # The next direction needs the new residual's length, which follows from this round's sums.
        keep = max(sums["rr"] - 2 * step * sums["rq"] + step**2 * sums["qq"], 0.0) / sums["rr"]
        state = state.select(
            "a", "diagonal", (F.col("x") + step * F.col("p")).alias("x"), (F.col("r") - step * F.col("q")).alias("r"), "p"
        ).withColumn("p", scaled + keep * F.col("p"))
