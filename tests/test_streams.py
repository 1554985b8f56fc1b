import pytest

from reviewlake.jobs import changes as change_jobs
from reviewlake.jobs import exports as export_jobs
from reviewlake.jobs import streams
from tests.oracle import assert_matches

CASES = [
    ("stream_apply_changes", change_jobs.APPLY_REVIEW_CHANGES_SQL),
    ("hourly_change_counts", change_jobs.HOURLY_CHANGE_COUNTS_SQL),
    ("weekly_game_inserts", change_jobs.WEEKLY_GAME_INSERTS_SQL),
    ("stream_export_ingest", export_jobs.PARSE_REVIEW_EXPORT_SQL),
    ("stream_game_stats", streams.STREAM_GAME_STATS_SQL),
    ("stream_reviewer_sessions", streams.REVIEWER_SESSIONS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_stream_job_matches_sql(spark, sf001, name, sql):
    assert_matches(getattr(streams, name)(spark, sf001), sql, sf001)


def _split_into_files(spark, df, folder, parts):
    # Test input: the feed cut into arrival-ordered files, plus a redelivered slice.
    import os

    ordered = df.repartitionByRange(parts, "change_id")
    ordered.write.parquet(os.path.join(folder, "parts"))
    names = sorted(n for n in os.listdir(os.path.join(folder, "parts")) if n.endswith(".parquet"))
    for i, name in enumerate(names):
        os.rename(os.path.join(folder, "parts", name), os.path.join(folder, f"part-{i:03d}.parquet"))
    again = df.orderBy("change_id").limit(50)
    again.coalesce(1).write.parquet(os.path.join(folder, "again"))
    name = next(n for n in os.listdir(os.path.join(folder, "again")) if n.endswith(".parquet"))
    os.rename(os.path.join(folder, "again", name), os.path.join(folder, f"part-{len(names):03d}.parquet"))


def test_document_stream_survives_restarts_and_redelivery(spark, sf001, tmp_path):
    from reviewlake.jobs.common import changes, reviews
    from reviewlake.operators.changes import apply_changes
    from reviewlake.streaming import runs
    from reviewlake.streaming.sources import table_stream

    feed_dir = str(tmp_path / "feed")
    _split_into_files(spark, changes(spark, sf001), feed_dir, 4)
    root = str(tmp_path / "run")

    def start(trigger):
        feed = table_stream(spark, feed_dir, "review_changes", file_glob="*.parquet", max_files_per_trigger=1)
        return [
            runs.start_document_log(feed, root + "/docs", trigger=trigger),
            runs.start_game_stats(feed, reviews(spark, sf001), root + "/stats", trigger=trigger),
        ]

    import time

    first = start({"processingTime": "1 second"})
    deadline = time.time() + 60
    while any(q.lastProgress is None for q in first) and time.time() < deadline:
        time.sleep(0.5)
    for q in first:
        q.stop()
    for q in start({"availableNow": True}):
        q.awaitTermination()
    expected = apply_changes(reviews(spark, sf001), changes(spark, sf001))
    got = runs.current_documents(spark, reviews(spark, sf001), root + "/docs")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    stats = runs.game_stats(spark, root + "/stats")
    from tests.oracle import assert_matches

    assert_matches(stats, streams.STREAM_GAME_STATS_SQL, sf001)


@pytest.mark.parametrize("name,sql", CASES)
def test_stream_job_matches_sql_on_odd_rows(spark, odd, name, sql):
    assert_matches(getattr(streams, name)(spark, odd), sql, odd)


def test_export_ingest_survives_restarts(spark, sf001, tmp_path):
    import os
    import time

    from reviewlake.jobs.common import export_lines
    from reviewlake.streaming import runs
    from reviewlake.streaming.sources import table_stream

    # Test input: the export cut into files that arrive one by one.
    parts = tmp_path / "parts"
    export_lines(spark, sf001).repartitionByRange(4, "line_id").write.parquet(str(parts))
    feed = tmp_path / "feed"
    feed.mkdir()
    for i, name in enumerate(sorted(n for n in os.listdir(parts) if n.endswith(".parquet"))):
        os.rename(parts / name, feed / f"part-{i:03d}.parquet")
    root = str(tmp_path / "run")

    def start(trigger):
        lines = table_stream(spark, str(feed), "review_export_lines", file_glob="*.parquet", max_files_per_trigger=1)
        return runs.start_export_ingest(lines, root, trigger)

    first = start({"processingTime": "1 second"})
    deadline = time.time() + 60
    while first.lastProgress is None and time.time() < deadline:
        time.sleep(0.5)
    first.stop()
    start({"availableNow": True}).awaitTermination()
    start({"availableNow": True}).awaitTermination()
    got = runs.ingested(spark, root, "reviews", "line_id long")
    assert got.count() == got.select("line_id").distinct().count()
    assert_matches(got, export_jobs.PARSE_REVIEW_EXPORT_SQL, sf001)
    bad = runs.ingested(spark, root, "quarantine", "line_id long")
    assert_matches(bad, export_jobs.QUARANTINE_EXPORT_LINES_SQL, sf001)


def test_streams_read_tables_stored_as_folders_and_newest_files_first(spark, sf0001, tmp_path):
    import os

    from reviewlake.jobs import streams
    from reviewlake.jobs.common import changes
    from reviewlake.operators.changes import change_counts, game_inserts

    feed = changes(spark, sf0001)
    target = str(tmp_path / "review_changes.parquet")
    feed.repartitionByRange(4, "change_id").write.parquet(target)
    # The newest events arrive first.
    parts = sorted(n for n in os.listdir(target) if n.endswith(".parquet"))
    for age, name in enumerate(parts):
        os.utime(os.path.join(target, name), (1_600_000_000 - 60 * age,) * 2)
    for job, counted in ((streams.hourly_change_counts, change_counts), (streams.weekly_game_inserts, game_inserts)):
        assert sorted(map(tuple, job(spark, str(tmp_path)).collect())) == sorted(map(tuple, counted(feed).collect()))


def test_a_missing_table_is_not_an_empty_stream(spark, tmp_path):
    import pytest

    from reviewlake.streaming.sources import table_stream

    with pytest.raises(FileNotFoundError):
        table_stream(spark, str(tmp_path), "review_changes")


def test_late_posts_extend_and_join_sessions(spark, tmp_path):
    # Made-up posts, one file per micro-batch; minutes after the epoch.
    from pyspark.sql import functions as F

    from reviewlake.streaming import runs
    from reviewlake.streaming.sources import table_stream

    nan = float("nan")
    arrivals = [
        [(1, 0, "ann", "g1", 5.0), (2, 60, "ann", "g1", 3.0), (3, 60, "bob", None, nan), (4, 0, None, "g1", 1.0)],
        [(2, 60, "ann", "g1", 3.0), (5, 200, "ann", "g2", None), (6, 91, "bob", "g1", None)],
        [(7, 30, "ann", "g2", 4.0)],  # exactly half an hour from both neighbours
        [(7, 30, "ann", "g2", 4.0), (8, -10, "ann", None, 4.0), (9, 60, "bob", "g3", 2.0)],
    ]
    feed, root = str(tmp_path / "feed"), str(tmp_path / "run")

    def minutes(rows):
        return [(who, int(a.timestamp()) // 60, int(b.timestamp()) // 60, *rest) for who, a, b, *rest in rows]

    seen = []
    for rows in arrivals:
        posts = spark.createDataFrame(rows, "post_id long, m long, reviewerID string, asin string, overall double")
        posts = posts.select("post_id", F.timestamp_seconds(F.col("m") * 60).alias("postTime"), "reviewerID", "asin", "overall")
        posts.coalesce(1).write.mode("append").parquet(feed)
        # Each start takes up the saved progress.
        stream = table_stream(spark, feed, "review_posts", file_glob="*.parquet")
        runs.start_reviewer_sessions(stream, root).awaitTermination()
        seen.append(sorted(minutes(runs.reviewer_sessions(spark, root).collect())))
    assert seen[0] == [("ann", 0, 0, 1, 1, 5.0), ("ann", 60, 60, 1, 1, 3.0), ("bob", 60, 60, 1, 0, None)]
    assert seen[1] == [
        ("ann", 0, 0, 1, 1, 5.0), ("ann", 60, 60, 1, 1, 3.0), ("ann", 200, 200, 1, 1, None),
        ("bob", 60, 60, 1, 0, None), ("bob", 91, 91, 1, 1, None),
    ]
    assert seen[2][:2] == [("ann", 0, 60, 3, 2, 4.0), ("ann", 200, 200, 1, 1, None)]
    assert seen[3] == [
        ("ann", -10, 60, 4, 2, 4.0), ("ann", 200, 200, 1, 1, None), ("bob", 60, 60, 2, 1, 2.0), ("bob", 91, 91, 1, 1, None)
    ]


def test_sessions_do_not_depend_on_the_order_of_arrival(spark, sf001, tmp_path):
    import os

    from pyspark.sql import functions as F

    from reviewlake.sources import read_table

    target = str(tmp_path / "review_posts.parquet")
    read_table(spark, sf001, "review_posts").repartition(3, F.hash("post_id")).write.parquet(target)
    first, *later = sorted(n for n in os.listdir(target) if n.endswith(".parquet"))
    aside = tmp_path / "aside"
    aside.mkdir()
    for name in later:
        os.rename(os.path.join(target, name), aside / name)
    for name in [None, *later]:
        if name:
            os.rename(aside / name, os.path.join(target, name))
        result = streams.stream_reviewer_sessions(spark, str(tmp_path), str(tmp_path / "run"))
    assert_matches(result, streams.REVIEWER_SESSIONS_SQL, sf001)
