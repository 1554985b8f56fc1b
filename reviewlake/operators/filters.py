"""Row filters and column shaping for review documents."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import is_valid_review
from reviewlake.schemas import EXCLUDED_FIELDS, FACT_COLUMNS

TIME = "unixReviewTime"


def reviews_before(df: DataFrame, cutoff: int, time_col: str = TIME) -> DataFrame:
    """Reviews strictly before ``cutoff`` (epoch seconds); no lower bound.

    Rows with a null time are left out, as a numeric range filter on the
    source leaves out documents whose time is missing or not a number.  With a
    literal cutoff the predicate reaches the Parquet scan as a pushed filter.
    """
    return df.where(F.col(time_col) < F.lit(int(cutoff)))


def reviews_for_game(df: DataFrame, asin: str) -> DataFrame:
    """One game's reviews by exact, case-sensitive key, at all times."""
    return df.where(F.col("asin") == F.lit(asin))


def valid_reviews(df: DataFrame) -> DataFrame:
    """Reviews with a game key and a rating that is neither null nor NaN."""
    return df.where(is_valid_review())


def drop_fields(df: DataFrame, fields: Iterable[str] = EXCLUDED_FIELDS) -> DataFrame:
    """Remove ``fields`` by exact, case-sensitive name and keep every other column.

    Names that are absent are ignored, and columns the schema did not declare
    in advance are kept, so unknown fields reach the snapshot.
    """
    excluded = set(fields)
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in excluded])


def keep_columns(df: DataFrame, names: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """Keep only ``names``, in that order."""
    return df.select(*names)


def alias_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Add copies of columns under new names (``{new: old}``)."""
    return df.withColumns({new: F.col(old) for new, old in mapping.items()})


def count_reviews(df: DataFrame, name: str = "review_count") -> DataFrame:
    """One row holding the number of rows (0 for an empty input)."""
    return df.agg(F.count(F.lit(1)).alias(name))


def preview(df: DataFrame, n: int, order: Sequence[str | Column]) -> DataFrame:
    """The first ``n`` rows in a fixed order, so repeated runs agree."""
    return df.orderBy(*order).limit(n)
