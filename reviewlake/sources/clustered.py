"""A copy of the collection in which one game's or one reviewer's reviews are found quickly.

Sorting by one key leaves the other's rows all over the table.  Here rows are dealt to
the cells of a grid: its rows follow a hash of the game, its columns one of the
reviewer.  A lookup by either key opens one row or one column of cells and no other
file, and a game with a third of all reviews is still spread over a row of cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.sources import storage

GAME, REVIEWER = "asin", "reviewerID"
PARTS = {GAME: "game_part", REVIEWER: "reviewer_part"}
ROWS_PER_CELL = 500_000
MOST_CUTS = 100
_PREFIX = "cuts-"


def _part(value: Column, cuts: int) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(cuts)).cast("int")


def write_clustered(reviews: DataFrame, root: str, rows_per_cell: int = ROWS_PER_CELL) -> int:
    """Write all rows and columns of ``reviews`` as a new copy at ``root``; returns how often each key is cut.

    Rows with null keys are kept, and repeated rows stay repeated.
    """
    cuts = min(max(math.ceil(math.sqrt(reviews.count() / rows_per_cell)), 4), MOST_CUTS)
    placed = reviews.withColumns({part: _part(F.col(key), cuts) for key, part in PARTS.items()})
    cells = placed.repartitionByRange(cuts * cuts, *PARTS.values()).sortWithinPartitions(*PARTS.values(), GAME, REVIEWER)
    cells.write.partitionBy(*PARTS.values()).parquet(f"{root.rstrip('/')}/{_PREFIX}{cuts}")
    return cuts


def look_up(spark: SparkSession, root: str, key: str, value: str) -> DataFrame:
    """The rows of the copy at ``root`` whose ``key`` (asin or reviewerID) is exactly ``value``."""
    name = next(n for n in storage.list_children(spark, root) if n.startswith(_PREFIX))
    copy = spark.read.parquet(f"{root.rstrip('/')}/{name}")
    part = _part(F.lit(value), int(name.removeprefix(_PREFIX)))
    return copy.where((F.col(PARTS[key]) == part) & (F.col(key) == F.lit(value))).drop(*PARTS.values())
