"""Table access and run settings shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.operators import filters
from reviewlake.sources import read_table

# 2016-01-01T00:00:00Z, the standard cutoff of the reports.
CUTOFF = 1451606400
# 2017-01-01T00:00:00Z, the later run instant of the two-run jobs.
LATER_CUTOFF = 1483228800

# SQL fragment: a review the load jobs can publish.
VALID_SQL = "asin IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)"


def reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "game_reviews")


def changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_changes")


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_export_lines")


def run_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_dates")


def valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.valid_reviews(reviews(spark, tables_dir))


def valid_before(spark: SparkSession, tables_dir: str, cutoff: int) -> DataFrame:
    return filters.valid_reviews(filters.reviews_before(reviews(spark, tables_dir), cutoff))
