"""Systems over links against dense solutions, on invented reviews and on the tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.jobs import graphs
from reviewlake.operators import graph, solver


def dense_ratings(rows, pull=5.0):
    """(reviews, mean, adjusted) per game by solving for all games and reviewers at once."""
    games = sorted({a for a, _, _ in rows})
    people = sorted({b for _, b, _ in rows})
    mean = sum(y for _, _, y in rows) / len(rows)
    columns = np.zeros((len(rows), len(games) + len(people)))
    for i, (a, b, _) in enumerate(rows):
        columns[i, games.index(a)] = columns[i, len(games) + people.index(b)] = 1
    above = np.array([y - mean for _, _, y in rows])
    values = np.linalg.solve(columns.T @ columns + pull * np.eye(columns.shape[1]), columns.T @ above)
    of_game = {a: [y for g, _, y in rows if g == a] for a in games}
    return {a: (len(of_game[a]), np.mean(of_game[a]), mean + values[i]) for i, a in enumerate(games)}


@pytest.mark.parametrize("part_links", [solver.PART_LINKS, 20])
def test_adjusted_ratings_equal_a_dense_solution(spark, monkeypatch, part_links):
    monkeypatch.setattr(solver.Links.__init__, "__defaults__", (part_links,))
    source = random.Random(4)
    # One game and one reviewer hold a third of all rows each.
    rows = [
        (source.choice(["hot", *(f"g{source.randrange(40)}" for _ in range(2))]), source.choice(["busy", *(f"r{source.randrange(90)}" for _ in range(2))]), float(source.randint(1, 5)))
        for _ in range(600)
    ]
    documents = [(f"{i}", *row) for i, row in enumerate(rows)]
    unusable = [("x1", None, "r1", 5.0), ("x2", "g1", None, 5.0), ("x3", "g1", "r1", None), ("x4", "g1", "r1", float("nan"))]
    table = spark.createDataFrame(documents + documents[:50] + unusable, "_id string, asin string, reviewerID string, overall double")
    wanted = dense_ratings(rows)
    found = {r.asin: r for r in graph.adjusted_game_ratings(table).collect()}
    assert found.keys() == wanted.keys()
    for asin, (n, mean, adjusted) in wanted.items():
        assert found[asin].reviews == n and found[asin].avg_rating == pytest.approx(mean)
        assert found[asin].adjusted_rating == pytest.approx(adjusted, rel=1e-6)
    assert graph.adjusted_game_ratings(table.limit(0)).count() == 0


def test_a_constant_shifts_all_ratings(spark, sf0001):
    table = spark.read.parquet(f"{sf0001}/game_reviews.parquet").select("_id", "asin", "reviewerID", "overall")
    plain = {r.asin: r.adjusted_rating for r in graphs.adjusted_game_ratings(spark, sf0001).collect()}
    shifted = graph.adjusted_game_ratings(table.withColumn("overall", F.col("overall") + 2)).collect()
    assert len(shifted) == len(plain)
    assert all(r.adjusted_rating == pytest.approx(plain[r.asin] + 2, rel=1e-6) for r in shifted)


def test_ranks_without_any_link_are_equal(spark):
    table = spark.createDataFrame([("a", "r1"), ("b", "r2"), ("c", "r3")], "asin string, reviewerID string")
    assert [r["rank"] for r in graph.game_coreview_rank(table).collect()] == [pytest.approx(1 / 3)] * 3
    assert graph.game_coreview_rank(table.limit(0)).count() == 0
