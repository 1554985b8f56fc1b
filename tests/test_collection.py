import pytest

from reviewlake.jobs import collection
from tests.oracle import assert_matches, spark_rows

CASES = [
    "reviews_before",
    "reviews_for_game",
    "drop_fields",
    "count_reviews",
    "preview",
    "run_cutoffs",
    "game_stats_per_run",
    "cutoff_delta",
    "published_run_diff",
    "epoch_seconds",
]


@pytest.mark.parametrize("name", CASES)
def test_collection_job_matches_sql(spark, sf001, name):
    job = getattr(collection, name)
    assert_matches(job(spark, sf001), getattr(collection, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", CASES)
def test_collection_job_matches_sql_on_odd_rows(spark, odd, name):
    job = getattr(collection, name)
    assert_matches(job(spark, odd), getattr(collection, name.upper() + "_SQL"), odd)


def test_game_lookup_counts_and_samples(spark, sf001):
    from tests.oracle import duck

    got = collection.game_lookup(spark, sf001).collect()
    assert len(got) == 1
    row = got[0]
    ids = [r[0] for r in duck(sf001).execute(
        f"SELECT _id FROM game_reviews WHERE asin = '{collection.LOOKUP_GAME}'").fetchall()]
    assert row["asin"] == collection.LOOKUP_GAME
    assert row["review_count"] == len(ids)
    assert len(row["sample_ids"]) == min(2, len(ids))
    assert set(row["sample_ids"]) <= set(ids)


def test_game_lookup_of_absent_key(spark, sf001):
    row = collection.game_lookup(spark, sf001, asin="0000000000").collect()[0]
    assert row["review_count"] == 0 and row["sample_ids"] == []
