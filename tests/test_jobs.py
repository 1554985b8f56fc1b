"""Jobs that keep their table or progress in a folder the caller names."""

import json

import pytest
from pyspark.sql import functions as F

from reviewlake.jobs import streams
from reviewlake.jobs.common import CUTOFF
from reviewlake.sources import read_table


def _rows(df):
    return sorted(df.collect(), key=str)


def _valid_tables(spark, source, folder):
    # Test input: the reviews that pass validation.
    kept = read_table(spark, source, "game_reviews").where("asin is not null and overall is not null and not isnan(overall)")
    kept.write.parquet(f"{folder}/game_reviews.parquet")
    return str(folder)


def test_a_stream_job_goes_on_in_its_folder(spark, sf0001, tmp_path):
    feed = read_table(spark, sf0001, "review_changes")
    late = F.col("change_id") % 2 == 0
    stored, state = str(tmp_path / "in"), str(tmp_path / "state")
    feed.where(~late).write.parquet(f"{stored}/review_changes.parquet")
    streams.hourly_change_counts(spark, stored, folder=state)
    feed.where(late).write.mode("append").parquet(f"{stored}/review_changes.parquet")
    resumed = streams.hourly_change_counts(spark, stored, folder=state)
    assert _rows(resumed) == _rows(streams.hourly_change_counts(spark, sf0001))
    assert spark.read.parquet(f"{state}/events").count() == feed.count()  # nothing was taken up twice


def test_incremental_state_follows_games_not_reviews(spark, sf001, tmp_path):
    from reviewlake.jobs.common import CUTOFF, reviews
    from reviewlake.plans import incremental
    from reviewlake.sources import read_published

    source = reviews(spark, sf001)
    incremental.full_run(source, CUTOFF, str(tmp_path))
    state = read_published(spark, f"{tmp_path}/state/as_of={CUTOFF}")
    before = state.where(f"latest < {CUTOFF}")
    assert before.count() == before.select("asin", "overall").distinct().count()
    with pytest.raises(ValueError):
        incremental.incremental_run(source, CUTOFF, CUTOFF - 1, str(tmp_path))
