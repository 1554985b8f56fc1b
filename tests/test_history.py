"""Histories, states, surges and lasting ids against their SQL and on invented rows."""

import datetime

import pytest
from pyspark.sql import functions as F

from reviewlake.jobs import changes, reports
from reviewlake.operators import changes as ops
from reviewlake.operators.ranking import instants_passed, running_sums
from reviewlake.operators.reports import game_review_surges
from reviewlake.plans.game_ids import extend_game_ids, game_ids
from tests.oracle import assert_matches


@pytest.fixture(params=["sf0001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_history_matches_sql_and_its_open_versions_are_the_current_state(spark, tables):
    assert_matches(changes.review_history(spark, tables), changes.REVIEW_HISTORY_SQL, tables)
    history = changes.review_history(spark, tables).where("valid_to IS NULL").drop("version", "valid_from", "valid_to")
    assert sorted(map(str, history.collect())) == sorted(map(str, changes.apply_review_changes(spark, tables).collect()))


def test_state_per_run_matches_sql(spark, tables):
    assert_matches(changes.collection_state_per_run(spark, tables), changes.COLLECTION_STATE_PER_RUN_SQL, tables)


def test_surges_match_sql(spark, tables):
    assert_matches(reports.game_review_surges(spark, tables), reports.GAME_REVIEW_SURGES_SQL, tables)


def test_a_document_of_very_many_events_is_numbered_across_tasks(spark):
    document = "struct<asin:string,overall:double,unixReviewTime:bigint,reviewerID:string,verified:boolean,vote:string,summary:string,reviewText:string>"
    reviews = spark.sql(f"SELECT 'hot' AS _id, d.* FROM (SELECT CAST(null AS {document}) AS d)")
    events = spark.range(3000).select(
        (2999 - F.col("id")).alias("change_id"),
        F.timestamp_seconds(F.floor((2999 - F.col("id")) / 2)).alias("clusterTime"),
        F.when(F.col("id") % 10 == 0, "delete").otherwise("update").alias("operationType"),
        F.lit("hot").alias("documentKey"),
        F.when(F.col("id") % 10 != 0, F.from_json(F.lit("{}"), document)).alias("fullDocument"),
    )
    rows = ops.review_history(reviews, events.union(events)).orderBy("version").collect()
    assert [r.version for r in rows] == list(range(1, 2702))
    assert rows[0].valid_from is None and rows[0].valid_to == rows[1].valid_from
    assert all(a.valid_to <= b.valid_from for a, b in zip(rows[1:], rows[2:], strict=False))


def test_sums_continue_across_partitions(spark):
    rows = spark.range(4000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("k"), F.col("id") % 50)).alias("key"), "id", (F.col("id") % 7).alias("v")
    )
    before = {}
    for r in sorted(rows.collect(), key=lambda r: r.id):
        before[r.id] = before.get(r.key, 0)
        before[r.key] = before.get(r.key, 0) + r.v
    found = running_sums(rows, "key", "id", {"earlier": "v"}, 9).collect()
    assert {r.id: r.earlier for r in found} == {i: n for i, n in before.items() if isinstance(i, int)}


def test_instants_are_counted_with_and_without_equal_ones(spark):
    times, instants = (spark.createDataFrame([(x,) for x in v], "time long") for v in ([1, 5, 5, 9, None], [5, 5, 7, None]))
    assert {r.time: r.passed for r in instants_passed(times, instants, inclusive=True).collect()} == {1: 0, 5: 1, 9: 2}
    assert {r.time: r.passed for r in instants_passed(times, instants, inclusive=False).collect()} == {1: 0, 5: 0, 9: 2}


def test_surge_of_a_hot_game(spark):
    day = 86_400
    # Invented reviews: the hot game has one a day, and ten more on day 500.
    rows = [(f"{i}", "hot", 4.0, i * day) for i in range(1000)] + [(f"x{i}", "hot", 1.0, 500 * day) for i in range(10)] + [("y", "calm", 2.0, 0)]
    table = spark.createDataFrame(rows * 2, "_id string, asin string, overall double, unixReviewTime long")
    hot, calm = game_review_surges(table).orderBy(F.desc("asin")).collect()
    assert tuple(hot)[:4] == ("hot", 1010, 494 * day, 17)
    assert hot.surge_avg == pytest.approx((7 * 4 + 10) / 17) and hot.other_avg == 4.0
    assert tuple(calm) == ("calm", 1, 0, 1, 2.0, None)
    assert game_review_surges(table.limit(0)).count() == 0


def test_a_later_run_extends_the_ids_and_changes_none(spark, tmp_path):
    def runs(*days):
        return spark.createDataFrame([(datetime.datetime(2018, 1, d, tzinfo=datetime.timezone.utc),) for d in days], "logical_date timestamp")

    first = 1514764800  # 2018-01-01
    rows = [("c", first), ("b", first + 86_400 * 2), ("d", first), ("b", first + 86_400 * 9)]
    reviews = spark.createDataFrame([(a, 5.0, t) for a, t in rows], "asin string, overall double, unixReviewTime long")
    root = str(tmp_path / "ids")
    early = extend_game_ids(reviews, runs(2, 2, 3), root).orderBy("game_id").collect()
    assert [(r.asin, r.game_id) for r in early] == [("c", 1), ("d", 2)]
    # A game whose reviews are old but came late is seen by the first run after that.
    more = reviews.union(spark.createDataFrame([("a", 5.0, first)], reviews.schema))
    later = extend_game_ids(more, runs(2, 3, 4, 9), root).orderBy("game_id").collect()
    assert later[:2] == early and [(r.asin, r.game_id, r.first_run - first) for r in later[2:]] == [("a", 3, 3 * 86_400), ("b", 4, 3 * 86_400)]
    assert extend_game_ids(more, runs(2, 9), root).orderBy("game_id").collect() == later == game_ids(spark, root).orderBy("game_id").collect()
