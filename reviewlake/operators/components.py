"""Connected components by contracting the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.sources import scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (columns a, b) with the smallest node it is connected to.

    Returns (node, component).  Edges count in both directions; repeated edges
    and loops add nothing, and a node with only a loop is its own component.
    Edges with a null end are ignored.

    Each round every node joins the neighbour (or itself) that comes first in a
    pseudo-random order drawn anew, and the edges are rewritten between the
    nodes that were joined.  About half of the nodes with edges vanish per
    round whatever the shape of the graph, so a chain of a million nodes takes
    some 25 rounds, and all rounds together move a few times the edges.  The
    joins of each round are then resolved from the last to the first.
    """
    own = edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull())
    nodes = own.select(F.col("a").alias("node")).union(own.select("b")).distinct()
    current = scratch.written(_open(own), "component-edges")
    joins: list[DataFrame] = []
    while not current.isEmpty():
        joins.append(scratch.written(_first_neighbours(current, len(joins)), "component-joins"))
        into = joins[-1]
        moved = current.join(into.withColumnsRenamed({"node": "a", "into": "to_a"}), "a").join(
            into.withColumnsRenamed({"node": "b", "into": "to_b"}), "b"
        )
        current = scratch.written(_open(moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))), "component-edges")
    if not joins:
        return nodes.select("node", F.col("node").alias("component"))
    roots = joins.pop().withColumnRenamed("into", "root")
    while joins:
        later = roots.withColumnRenamed("node", "into")
        roots = scratch.written(
            joins.pop().join(later, "into", "left").select("node", F.coalesce("root", "into").alias("root")),
            "component-roots",
        )
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    labelled = roots.join(smallest, "root").select("node", "component")
    return nodes.join(labelled, "node", "left").select("node", F.coalesce("component", "node").alias("component"))


def _open(edges: DataFrame) -> DataFrame:
    """Distinct edges between different nodes, each once."""
    return edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _first_neighbours(edges: DataFrame, turn: int) -> DataFrame:
    """(node, into): of a node and its neighbours, the first in this turn's order."""

    def order(node: str):
        return F.struct(F.xxhash64(F.lit(turn), node).alias("place"), F.col(node).alias("node"))

    both = edges.select(F.col("a").alias("node"), order("b").alias("other")).union(
        edges.select(F.col("b").alias("node"), order("a").alias("other"))
    )
    first = both.groupBy("node").agg(F.min("other").alias("other"))
    return first.select("node", F.least("other", order("node")).getField("node").alias("into"))
