"""Column expressions shared by the operators: time arithmetic and value coercion.

All of them are built-in Spark SQL expressions, so they stay inside whole-stage
code generation and never call Python per row.
"""

from reviewlake.functions.time import (
    epoch_seconds,
    epoch_to_utc_date,
    months_before,
    months_before_epoch,
    utc_month_text,
    utc_year,
)
from reviewlake.functions.values import (
    has_valid_rating,
    inserted_at,
    is_valid_review,
    truncate_to_long,
    vote_count,
)

__all__ = [
    "epoch_seconds",
    "epoch_to_utc_date",
    "has_valid_rating",
    "inserted_at",
    "is_valid_review",
    "months_before",
    "months_before_epoch",
    "truncate_to_long",
    "utc_month_text",
    "utc_year",
    "vote_count",
]
