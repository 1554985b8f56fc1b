"""Reports and selections over whole tables against their SQL or plain Python."""

from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Row

from reviewlake.jobs import collection, graphs, reports
from reviewlake.operators import filters, graph, runs
from reviewlake.sources import clustered, scan_reviews
from tests.oracle import assert_matches


@pytest.fixture(params=["sf0001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (reports.rating_cube, reports.RATING_CUBE_SQL),
        (reports.combined_game_ratings, reports.COMBINED_GAME_RATINGS_SQL),
        (reports.rating_before_review, reports.RATING_BEFORE_REVIEW_SQL),
        (collection.clustered_game_lookup, collection.CLUSTERED_GAME_LOOKUP_SQL),
        (collection.game_stats_per_run, collection.GAME_STATS_PER_RUN_SQL),
        (graphs.co_reviewed_games, graphs.CO_REVIEWED_GAMES_SQL),
    ],
    ids=lambda x: getattr(x, "__name__", ""),
)
def test_job_matches_its_sql(spark, tables, job, sql):
    assert_matches(job(spark, tables), sql, tables)


def test_a_lookup_opens_one_row_or_column_of_cells(spark, sf001, tmp_path):
    reviews = spark.read.parquet(f"{sf001}/game_reviews.parquet")
    cuts = clustered.write_clustered(reviews, str(tmp_path), rows_per_cell=100)
    every = {f for f in spark.read.parquet(f"{tmp_path}/cuts-{cuts}").inputFiles()}
    assert cuts > 4 and len(every) > cuts * cuts / 2
    for key in clustered.PARTS:
        value = reviews.where(f"{key} IS NOT NULL").first()[key]
        found = clustered.look_up(spark, str(tmp_path), key, value)
        assert found.count() == reviews.where(reviews[key] == value).count() > 0
        scan = found._jdf.queryExecution().executedPlan().toString()
        assert f"PartitionFilters: [isnotnull({clustered.PARTS[key]}" in scan


def sets_by_search(rows, least=10, share=0.1):
    """All sets of three or more games with enough common people, by extending every set with every game."""
    people = defaultdict(set)
    for person, game in rows:
        if person and game:
            people[game].add(person)

    def enough(games):
        common = set.intersection(*(people[g] for g in games))
        return len(common) if len(common) >= least and all(len(common) >= share * len(people[g]) for g in games) else 0

    level = [pair for pair in combinations(sorted(people), 2) if enough(pair)]
    found = {}
    while level:
        level = [(*games, g) for games in level for g in sorted(people) if g > games[-1] and enough((*games, g))]
        found |= {games: enough(games) for games in level}
    return found


def test_frequent_sets_equal_a_search(spark, tables, monkeypatch):
    ratings = spark.read.parquet(f"{tables}/star_ratings.parquet").select("reviewerID", "asin")
    found = graphs.frequent_game_sets(spark, tables).collect()
    assert {tuple(r.games): r.raters for r in found} == sets_by_search(map(tuple, ratings.collect()))
    assert all(r.game_count == len(r.games) for r in found)


def test_frequent_sets_of_four_and_none(spark):
    # Twelve invented people rated all of four games; one of them has hundreds of others.
    rows = [(f"p{i}", g) for i in range(12) for g in "abcd"] + [("p0", f"g{i}") for i in range(300)] + [(f"q{i}", "a") for i in range(108)]
    ratings = spark.createDataFrame([*rows, *rows[:9], (None, "a")], "reviewerID string, asin string")
    found = {"".join(r.games): r.raters for r in graph.frequent_game_sets(ratings).collect()}
    assert found == {"abc": 12, "abd": 12, "acd": 12, "bcd": 12, "abcd": 12}
    assert graph.frequent_game_sets(ratings.union(spark.createDataFrame([("r", "a")]))).where("array_contains(games, 'a')").count() == 0
    assert graph.frequent_game_sets(ratings.limit(0)).count() == 0


def core_by_removal(rows, least=5):
    rows = set(rows)
    while True:
        games, people = defaultdict(set), defaultdict(set)
        for _, game, person in rows:
            games[person].add(game)
            people[game].add(person)
        left = {r for r in rows if len(games[r[2]]) >= least and len(people[r[1]]) >= least}
        if left == rows:
            return {(*r, len(games[r[2]]), len(people[r[1]])) for r in rows}
        rows = left


def test_dense_core_equals_removal_in_python(spark, sf001, odd):
    for tables in (sf001, odd):
        reviews = spark.read.parquet(f"{tables}/game_reviews.parquet")
        rows = [tuple(r) for r in reviews.where("asin IS NOT NULL AND reviewerID IS NOT NULL").select("_id", "asin", "reviewerID").collect()]
        found = graphs.dense_review_core(spark, tables)
        assert {(r._id, r.asin, r.reviewerID, r.reviewer_games, r.game_reviewers) for r in found.collect()} == core_by_removal(rows)
    again = graph.dense_review_core(found)
    assert again.count() == found.count()
    # A chain: every removal uncovers the next one, until nothing is left.
    chain = spark.createDataFrame([(f"{i}{j}", f"g{i}", f"r{i + j}") for i in range(12) for j in (0, 1)], "_id string, asin string, reviewerID string")
    assert graph.dense_review_core(chain.selectExpr("*", "5.0D AS overall"), 2, 2).count() == 0


def test_stats_for_more_runs_than_reviews(spark):
    reviews = spark.createDataFrame([("a", 4.0, 10), ("a", 2.0, 20_000), ("b", 5.0, 99_999)], "asin string, overall double, unixReviewTime long")
    instants = spark.range(20_001).selectExpr("id AS run_id", "timestamp_seconds(id) AS logical_date")
    found = {r.run_id: r for r in runs.game_stats_per_run(reviews, instants).collect()}
    assert sorted(found) == list(range(11, 20_001))
    assert tuple(found[11]) == (11, "a", 1, 4.0, 10) == (11, *found[20_000][1:])
    assert runs.game_stats_per_run(reviews, instants.limit(0)).count() == 0


def test_scans_keep_every_row_and_column(spark, tmp_path):
    rows = [("1", "a", None), ("1", "a", None), ("2", None, 3.5)]
    spark.createDataFrame(rows, "_id string, asin string, overall double").write.json(f"{tmp_path}/export")
    found = scan_reviews(spark, f"{tmp_path}/export", fmt="json", schema="_id string, asin string, overall double")
    assert found.columns == ["_id", "asin", "overall"] and sorted(map(str, found.collect())) == sorted(str(Row(_id=a, asin=b, overall=c)) for a, b, c in rows)


def test_columns_are_copied_and_kept_in_order(spark):
    row = spark.createDataFrame([(1, "a", 4.5)], "id int, asin string, overall double")
    copied = filters.alias_columns(row, {"game": "asin", "stars": "overall"})
    assert copied.columns == ["id", "asin", "overall", "game", "stars"] and tuple(copied.first()) == (1, "a", 4.5, "a", 4.5)
    assert filters.keep_columns(copied, ["stars", "id"]).first() == Row(stars=4.5, id=1)
