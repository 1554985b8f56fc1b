"""Graph, sketch and model queries against brute-force versions."""

import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from reviewlake.jobs import graphs, learned
from reviewlake.jobs.common import reviews
from reviewlake.operators import learn
from reviewlake.sources import read_table
from tests.oracle import assert_matches, duck


def _edges(tables_dir):
    return duck(tables_dir).execute(
        "SELECT DISTINCT reviewerID, asin FROM game_reviews WHERE asin IS NOT NULL AND reviewerID IS NOT NULL"
    ).fetchall()


@pytest.fixture(params=["sf0.01", "odd"])
def tables(request, sf001, odd):
    return sf001 if request.param == "sf0.01" else odd


def test_co_reviewed_games(spark, tables):
    assert_matches(graphs.co_reviewed_games(spark, tables), graphs.CO_REVIEWED_GAMES_SQL, tables)


def test_components_match_union_find(spark, tables):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for reviewer, asin in _edges(tables):
        parent[find(("g", asin))] = find(("r", reviewer))
    groups = {}
    for node in list(parent):
        if node[0] == "g":
            groups.setdefault(find(node), []).append(node[1])
    expected = {}
    for members in groups.values():
        for asin in members:
            expected[asin] = (min(members), len(members))
    got = {r["asin"]: (r["component"], r["component_games"]) for r in graphs.reviewer_game_components(spark, tables).collect()}
    assert got == expected


def test_coreview_rank_matches_dense_power_iteration(spark, sf0001):
    edges = _edges(sf0001)
    games = sorted({a for _, a in edges})
    index = {a: i for i, a in enumerate(games)}
    n = len(games)
    by_reviewer = {}
    for reviewer, asin in edges:
        by_reviewer.setdefault(reviewer, []).append(index[asin])
    w = np.zeros((n, n))
    for members in by_reviewer.values():
        for a in members:
            for b in members:
                if a != b:
                    w[a, b] += 1
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(2000):
        x = np.divide(rank, out, out=np.zeros(n), where=out > 0)
        new = 0.15 / n + 0.85 * (w.T @ x + rank[out == 0].sum() / n)
        if np.abs(new - rank).sum() < 1e-16:
            rank = new
            break
        rank = new
    got = {r["asin"]: r["rank"] for r in graphs.game_coreview_rank(spark, sf0001).collect()}
    assert set(got) == set(games)
    for asin, i in index.items():
        assert math.isclose(got[asin], rank[i], rel_tol=1e-6), (asin, got[asin], rank[i])


def test_distinct_estimates_within_two_percent(spark, tables):
    exact = duck(tables).execute(
        "SELECT count(DISTINCT asin), count(DISTINCT reviewerID) FROM game_reviews"
    ).fetchone()
    got = graphs.approx_distinct_games(spark, tables).first()
    assert abs(got["games_estimate"] - exact[0]) <= 0.02 * exact[0]
    assert abs(got["reviewers_estimate"] - exact[1]) <= 0.02 * exact[1]


def test_reviewers_per_game_within_five_percent(spark, tables):
    exact = dict(duck(tables).execute(
        "SELECT asin, count(DISTINCT reviewerID) FROM game_reviews "
        "WHERE asin IS NOT NULL AND reviewerID IS NOT NULL GROUP BY asin"
    ).fetchall())
    got = {r["asin"]: r["reviewers_estimate"] for r in graphs.approx_reviewers_per_game(spark, tables).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[a] - exact[a]) <= 0.05 * exact[a] for a in exact)


def test_time_quantiles_rank_bounds(spark, tables):
    times = {}
    for asin, t in duck(tables).execute(
        "SELECT asin, unixReviewTime FROM game_reviews WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL"
    ).fetchall():
        times.setdefault(asin, []).append(t)
    rows = graphs.approx_review_time_quantiles(spark, tables).collect()
    assert {r["asin"] for r in rows} == set(times)
    for r in rows:
        ts = sorted(times[r["asin"]])
        n = len(ts)
        assert r["reviews"] == n and r["p50"] <= r["p90"]
        for value, q in ((r["p50"], 0.5), (r["p90"], 0.9)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, t in enumerate(ts) if t == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_heavy_reviewers_bounds(spark, tables):
    counts = dict(duck(tables).execute(
        "SELECT reviewerID, count(DISTINCT _id) FROM game_reviews WHERE reviewerID IS NOT NULL GROUP BY 1"
    ).fetchall())
    n = sum(counts.values())
    got = {r["reviewerID"]: r["count_estimate"] for r in graphs.approx_heavy_reviewers(spark, tables).collect()}
    for reviewer, c in counts.items():
        if c >= 0.0004 * n:
            assert reviewer in got
        if c < 0.0002 * n:
            assert reviewer not in got
    assert all(abs(got[r] - counts[r]) <= 0.0001 * n for r in got)


def test_rating_from_text_beats_the_mean(spark, sf001):
    docs = learn.text_documents(reviews(spark, sf001))
    predicted = learned.rating_from_text(spark, sf001)
    held = docs.where(learned.held_out())
    assert predicted.count() == held.count()
    mean = docs.where(~learned.held_out()).agg(F.avg("overall")).first()[0]
    scored = predicted.join(held, "_id").agg(
        F.avg(F.abs(F.col("predicted_rating") - F.col("overall"))).alias("model"),
        F.avg(F.abs(F.lit(mean) - F.col("overall"))).alias("baseline"),
        F.min("predicted_rating").alias("lo"),
        F.max("predicted_rating").alias("hi"),
    ).first()
    assert scored["model"] <= 0.8 * scored["baseline"]
    assert 1.0 <= scored["lo"] and scored["hi"] <= 5.0


def test_recommendations_are_unreviewed_and_complete(spark, odd):
    rated = {}
    for who, game in duck(odd).execute(
        "SELECT DISTINCT reviewerID, asin FROM game_reviews WHERE reviewerID IS NOT NULL AND asin IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)"
    ).fetchall():
        rated.setdefault(who, set()).add(game)
    games = set().union(*rated.values())
    given = {}
    for r in learned.game_recommendations(spark, odd, k=5).collect():
        given.setdefault(r["reviewerID"], {})[r["rank"]] = r["asin"]
    assert given.keys() == {who for who, own in rated.items() if len(own) < len(games)}
    for who, ranked in given.items():
        assert sorted(ranked) == list(range(1, min(5, len(games) - len(rated[who])) + 1))
        assert len(set(ranked.values())) == len(ranked) and not rated[who] & set(ranked.values())


def test_recommendations_follow_taste(spark, sf001):
    # Every tenth rating is held out; the ratings table has groups of people with a common taste.
    from reviewlake.operators.recommend import game_recommendations

    ratings = read_table(spark, sf001, "star_ratings").where("reviewerID IS NOT NULL AND asin IS NOT NULL")
    apart = F.pmod(F.xxhash64("reviewerID", "asin"), F.lit(10)) == 0
    known, held = ratings.where(~apart), ratings.where(apart).select("reviewerID", "asin").distinct()
    hits = game_recommendations(known, k=10).join(held, ["reviewerID", "asin"]).count()
    # The most popular games that a person has not rated, without regard to taste.
    alike = game_recommendations(known, k=10, keep=0).join(held, ["reviewerID", "asin"]).count()
    assert hits > 1.2 * alike > 0


def test_co_reviewed_games_with_split_reviewers(spark, sf001):
    from reviewlake.operators.graph import co_reviewed_games

    # Tiny blocks force every active reviewer through the split path.
    split = co_reviewed_games(reviews(spark, sf001), block=3)
    assert_matches(split, graphs.CO_REVIEWED_GAMES_SQL, sf001)


def test_tasks_make_few_pairs_each(spark):
    from reviewlake.operators.graph import pairs_per_key

    # Ten people with 40 games each, made up: 7800 pairs.
    links = spark.range(400).selectExpr("id % 10 AS who", "id DIV 10 AS game")
    pairs, tasks = pairs_per_key(links, "who", "game", block=8, per_task=200)
    made = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert tasks == 39 and sum(made) == 7800 and max(made) < 1500


def test_recommendations_equal_the_formula(spark):
    from reviewlake.operators.recommend import game_recommendations

    # Made-up ratings: u0 to u3 share g0 to g2, the others have one or two games.
    rated = {(f"u{u}", f"g{g}"): float(1 + (u + g) % 5) for u in range(4) for g in range(3) if (u, g) != (3, 2)}
    rated |= {(f"u{u}", f"g{3 + u % 4}"): 4.0 for u in range(4, 12)} | {("u4", "g0"): 2.0}
    readers = {}
    for who, game in rated:
        readers.setdefault(game, set()).add(who)
    people = {who for who, _ in rated}
    expected = {}
    for who in people:
        own = {game for person, game in rated if person == who}
        for other in readers.keys() - own:
            p = len(readers[other]) / len(people)
            score = len(own) * p
            for game in own:
                shared, n = len(readers[game] & readers[other]), len(readers[game])
                if shared >= 2 and shared > n * p:
                    score += (shared - n * p) / (n + 10) * rated[who, game] / 5
            expected[who, other] = score
    rows = spark.createDataFrame([(*k, v) for k, v in rated.items()], "reviewerID string, asin string, overall double")
    found = game_recommendations(rows, k=10)
    assert {(r.reviewerID, r.asin): r.score for r in found.collect()} == pytest.approx(expected)


def test_companions_travel_as_lists(spark):
    from reviewlake.operators.recommend import game_recommendations

    rows = spark.createDataFrame([("u", "a", 5.0), ("u", "b", 4.0), ("v", "a", 3.0)], "reviewerID string, asin string, overall double")
    plan = game_recommendations(rows)._jdf.queryExecution().executedPlan().toString()
    # Scores are summed and ranked where the ratings of a reviewer have come together once.
    assert "hashpartitioning(reviewerID" in plan and not re.search(r"hashpartitioning\(reviewerID#\d+, (asin|place)#", plan)


def test_texts_are_taken_apart_once(spark, monkeypatch):
    stored = []
    write = learn.scratch.written
    monkeypatch.setattr(learn.scratch, "written", lambda df, name: stored.append(df.columns) or write(df, name))
    # Made-up reviews.
    rows = [(str(i), float(1 + i % 5), None, "good fun" if i % 5 > 2 else "bad luck") for i in range(40)]
    docs = learn.text_documents(spark.createDataFrame(rows, "_id string, overall double, summary string, reviewText string"))
    assert learn.rating_from_text(docs, F.col("_id").endswith("0"), features=64).count() == 4
    assert stored == [["_id", "tf", "stars", "held_out"]]
