import math

import pytest

from reviewlake.jobs import reports
from reviewlake.operators import terms
from tests.oracle import assert_matches

CASES = [
    "review_facts",
    "game_window_stats",
    "best_reviews",
    "game_id_dictionary",
    "game_stats",
    "top_games",
    "verified_game_stats",
    "platform_stats",
    "game_rating_histogram",
    "monthly_game_reviews",
    "recent_game_stats",
    "reviewer_stats",
    "top_reviewers",
    "game_helpful_votes",
    "invalid_reviews",
    "review_length_by_rating",
    "yearly_rating_trend",
    "game_cohorts_by_first_year",
    "dedupe_reviews",
    "duplicate_review_groups",
    "late_arrivals",
    "reviewer_repeat_games",
    "game_review_gaps",
    "game_avg_rating",
    "game_latest_review",
    "game_oldest_review",
    "truncate_to_int",
    "game_key_terms",
]


@pytest.mark.parametrize("name", CASES)
def test_report_matches_sql(spark, sf001, name):
    job = getattr(reports, name)
    sql = getattr(reports, name.upper() + "_SQL")
    assert_matches(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("name", CASES)
def test_report_matches_sql_on_odd_rows(spark, odd, name):
    job = getattr(reports, name)
    sql = getattr(reports, name.upper() + "_SQL")
    assert_matches(job(spark, odd), sql, odd)


def test_key_terms_of_few_reviews(spark):
    # Made-up reviews: both of g1 say "Ärger", the repeated row counts once.
    rows = [("1", "g1", "Ärger, ärger and fun"), ("1", "g1", "Ärger, ärger and fun"), ("2", "g1", "ÄRGER fun"),
            ("3", "g2", "fun 2nd"), ("4", "g2", ""), ("5", None, "lost"), ("6", "g3", None)]
    got = terms.key_terms(spark.createDataFrame(rows, "_id string, asin string, reviewText string")).collect()
    # By hand: four reviews, two of them of g1; "and" and "fun" are equally telling there.
    assert [(r.rank, r.word, r.reviews) for r in got if r.asin == "g1"] == [(1, "ärger", 2), (2, "and", 1), (3, "fun", 2)]
    assert next(r.score for r in got if r.word == "ärger") == pytest.approx(2 * 4 * math.log(2))
    assert [(r.word, r.reviews) for r in got if r.asin == "g2"] == [("2nd", 1)]


def test_key_terms_of_games_in_several_tasks(spark):
    # Made-up reviews, each row twice; g0 has most of them.
    rows = [(str(i), f"g{i % 7 % 3}", f"word{i % 4} word{i % 5} all") for i in range(60)] * 2
    reviews = spark.createDataFrame(rows, "_id string, asin string, reviewText string")
    whole = terms.key_terms(reviews).collect()
    assert whole and sorted(terms.key_terms(reviews, per_task=5).collect()) == sorted(whole)
