"""Jobs that train models on the reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.jobs.common import reviews
from reviewlake.operators import learn, recommend

# Documents whose id ends in one of these hex digits are held out for scoring.
HELD_OUT_DIGITS = ("0", "1", "2")


def held_out(id_col: str = "_id") -> F.Column:
    return F.substring(F.col(id_col), -1, 1).isin(*HELD_OUT_DIGITS)


def rating_from_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted star rating of each held-out review from its text and summary."""
    docs = learn.text_documents(reviews(spark, tables_dir))
    return learn.rating_from_text(docs, held_out())


def game_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Up to ``k`` unreviewed games per reviewer, learned from who rated what."""
    return recommend.game_recommendations(reviews(spark, tables_dir), k)
