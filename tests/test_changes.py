import pytest

from reviewlake.jobs import changes as jobs
from reviewlake.jobs.common import changes
from reviewlake.operators import changes as ops
from tests.oracle import assert_matches

CASES = [
    "apply_review_changes",
    "current_review_facts",
    "rating_change_events",
    "deleted_reviews_per_game",
    "late_change_events",
]


@pytest.mark.parametrize("name", CASES)
def test_change_job_matches_sql(spark, sf001, name):
    assert_matches(getattr(jobs, name)(spark, sf001), getattr(jobs, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", CASES)
def test_change_job_matches_sql_on_odd_rows(spark, odd, name):
    assert_matches(getattr(jobs, name)(spark, odd), getattr(jobs, name.upper() + "_SQL"), odd)


def test_change_counts_in_batch(spark, sf001):
    assert_matches(ops.change_counts(changes(spark, sf001)), jobs.HOURLY_CHANGE_COUNTS_SQL, sf001)


def test_game_inserts_in_batch(spark, sf001):
    assert_matches(ops.game_inserts(changes(spark, sf001)), jobs.WEEKLY_GAME_INSERTS_SQL, sf001)


def test_replay_ignores_arrival_order_and_copies(spark, sf001):
    from reviewlake.jobs.common import reviews

    feed = changes(spark, sf001)
    shuffled = feed.unionByName(feed.sample(0.3, seed=7)).repartition(5)
    a = ops.apply_changes(reviews(spark, sf001), feed)
    b = ops.apply_changes(reviews(spark, sf001), shuffled)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
