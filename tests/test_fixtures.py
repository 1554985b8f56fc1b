"""Edge cases on small invented review rows."""

import json
import os

import pytest
from pyspark.sql import functions as F

from reviewlake.operators import facts, filters, lookup
from reviewlake.schemas import REVIEW
from reviewlake.sources import read_published

RUN = 1709251200  # 2024-03-01T00:00:00Z

# Made-up reviews: each row exercises one rule of the load jobs.
EDGE_ROWS = [
    ("r01", "0000000042", 5.0, 1700000000),
    ("r02", "0000000042", 4.0, 1690000000),
    ("r03", "0000000042", 2.0, 1709251199),
    ("r04", "0000000042", 1.0, 1709251200),
    ("r05", "B10", 4.5, 1600000000),
    ("r06", "B10", 3.5, 1650000000),
    ("r07", "B2", 5.0, 1680000000),
    ("r08", "B2", 5.0, 1680000000),
    ("r09", "A7", 3.0, 1710000000),
    ("r10", "B2", 1.0, None),
    ("r11", "a1", 1.0, 1500000000),
]

EXPECTED_FACTS = sorted(
    [
        (1, 3.6666666666666665, 5, 1709251199, 1690000000),
        (1, 3.6666666666666665, 4, 1709251199, 1690000000),
        (1, 3.6666666666666665, 2, 1709251199, 1690000000),
        (2, 4.0, 4, 1650000000, 1600000000),
        (2, 4.0, 3, 1650000000, 1600000000),
        (3, 5.0, 5, 1680000000, 1680000000),
        (3, 5.0, 5, 1680000000, 1680000000),
        (4, 1.0, 1, 1500000000, 1500000000),
    ]
)


@pytest.fixture()
def edge(spark):
    rows = [(i, a, o, t, None, "U" + i, None, True, None, "s", "t", None, None) for i, a, o, t in EDGE_ROWS]
    return spark.createDataFrame(rows, REVIEW)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_review_facts_on_edge_rows(edge):
    kept = filters.valid_reviews(filters.reviews_before(edge, RUN))
    assert _rows(facts.review_facts(kept, partitions=3)) == EXPECTED_FACTS


def test_best_reviews_encodes_only_surviving_games(edge):
    kept = filters.valid_reviews(filters.reviews_before(edge, RUN))
    assert _rows(facts.best_reviews(kept, k=3)) == sorted(
        [(2, 5.0, 5, 1680000000, 1680000000), (2, 5.0, 5, 1680000000, 1680000000), (1, 4.0, 4, 1650000000, 1600000000)]
    )


def test_review_facts_ignores_partitioning(edge):
    kept = filters.valid_reviews(filters.reviews_before(edge, RUN))
    for parts in (1, 2, 5):
        assert _rows(facts.review_facts(kept.repartition(parts), partitions=parts)) == EXPECTED_FACTS


def test_game_lookup_has_no_time_filter(edge):
    row = lookup.game_lookup(edge, "B2").first()
    assert row["review_count"] == 3 and set(row["sample_ids"]) <= {"r07", "r08", "r10"}


CALENDAR = [
    ("2024-03-15", 1694736000),
    ("2024-07-01", 1704067200),
    ("2024-08-31", 1709164800),
    ("2023-08-31", 1677542400),
    ("2024-03-31", 1696032000),
    ("2024-12-31", 1719705600),
    ("2024-04-30", 1698624000),
    ("2024-02-29", 1693267200),
]


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_months_before_ignores_session_zone(spark, zone):
    from reviewlake.functions import months_before_epoch
    from reviewlake.functions.time import lookback_cutoff

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        import datetime as dt

        epochs = [(int(dt.datetime.fromisoformat(d + "T13:45:00+00:00").timestamp()), e) for d, e in CALENDAR]
        days = spark.createDataFrame(epochs, "s long, e long")
        instants = days.select(F.timestamp_seconds("s").alias("ts"), "e")
        got = instants.select(months_before_epoch("ts", 6).alias("c"), "e").collect()
        assert all(r["c"] == r["e"] for r in got), got
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    import datetime as dt

    for d, e in CALENDAR:
        t = int(dt.datetime.fromisoformat(d + "T13:45:00+00:00").timestamp())
        assert lookback_cutoff(t, 6) == e


def test_flagship_plan_shape(spark, sf001):
    from reviewlake.jobs.common import CUTOFF, valid_before
    from reviewlake.jobs.reports import review_facts

    def formatted(df):
        return spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")

    grouping = formatted(valid_before(spark, sf001, CUTOFF).groupBy("asin", "overall").count())
    assert f"PushedFilters: [IsNotNull(unixReviewTime), LessThan(unixReviewTime,{CUTOFF})" in grouping
    assert "ReadSchema: struct<asin:string,overall:double,unixReviewTime:bigint>" in grouping

    df = review_facts(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    # The reviews were read once, into the checkpointed (game, rating) table,
    # so nothing below is a review row.
    assert "parquet" not in plan.lower()


def test_review_facts_expand_large_groups_in_chunks(edge, monkeypatch):
    monkeypatch.setattr(facts, "EXPANSION_CHUNK", 1)
    kept = filters.valid_reviews(filters.reviews_before(edge, RUN))
    assert _rows(facts.review_facts(kept, partitions=3)) == EXPECTED_FACTS


def test_distributed_numbering_plan(spark, sf001):
    from reviewlake.jobs.common import CUTOFF, valid_before
    from reviewlake.operators.ranking import dense_ids

    keys = valid_before(spark, sf001, CUTOFF).select("asin").distinct()
    df = dense_ids(keys, "asin", "game_id")
    df.write.format("noop").mode("overwrite").save()
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    for i, line in enumerate(lines):
        if "SinglePartition" in line:
            below = "\n".join(lines[i : i + 4])
            assert "_range_part" in below, below


def test_command_line_runs_a_job(spark, sf0001, tmp_path):
    from reviewlake.__main__ import main

    out = str(tmp_path / "top")
    main(["top_games", sf0001, "--output", out, "--set", "k=3"])
    assert spark.read.parquet(out).count() == 3


def test_unfinished_version_is_never_read(spark, tmp_path):
    from reviewlake.sources import replace_table
    from reviewlake.sources.publish import published_version

    root = str(tmp_path / "table")
    first = replace_table(spark.createDataFrame([(1,)], "v int"), root)
    # A newer version whose writer stopped before committing: files, no marker.
    unfinished = os.path.join(root, "version=99999999999999999999")
    spark.createDataFrame([(2,)], "v int").write.parquet(unfinished)
    os.remove(os.path.join(unfinished, "_SUCCESS"))
    assert published_version(spark, root).endswith(os.path.basename(first))
    assert [r["v"] for r in read_published(spark, root).collect()] == [1]
    replace_table(spark.createDataFrame([(3,)], "v int"), root)
    assert [r["v"] for r in read_published(spark, root).collect()] == [3]
