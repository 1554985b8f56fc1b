import pytest

from reviewlake.jobs import exports
from reviewlake.operators import exports as ops
from tests.oracle import assert_matches

CASES = ["parse_review_export", "quarantine_export_lines", "infer_export_schema", "export_review_facts"]


@pytest.mark.parametrize("name", CASES)
def test_export_job_matches_sql(spark, sf001, name):
    job = getattr(exports, name)
    assert_matches(job(spark, sf001), getattr(exports, name.upper() + "_SQL"), sf001)


@pytest.mark.parametrize("name", CASES)
def test_export_job_matches_sql_on_odd_rows(spark, odd, name):
    job = getattr(exports, name)
    assert_matches(job(spark, odd), getattr(exports, name.upper() + "_SQL"), odd)


def test_every_line_is_parsed_or_quarantined(spark, sf001):
    lines = exports.export_lines(spark, sf001) if hasattr(exports, "export_lines") else None
    from reviewlake.jobs.common import export_lines

    lines = export_lines(spark, sf001)
    good, bad = ops.split_export(lines)
    ids_good = {r[0] for r in good.select("line_id").collect()}
    ids_bad = {r[0] for r in bad.select("line_id").collect()}
    assert not ids_good & ids_bad
    assert ids_good | ids_bad == {r[0] for r in lines.select("line_id").collect()}


def test_mixed_encodings(spark):
    # Invented export lines covering each encoding of the review time and rating.
    rows = [
        (1, "f", 1, '{"_id": {"$oid": "a1"}, "asin": "B1", "overall": 4, "unixReviewTime": 1500000000}'),
        (2, "f", 2, '{"_id": "a2", "asin": "B1", "overall": "4.0", "unixReviewTime": 1500000000.7}'),
        (3, "f", 3, '{"_id": "a3", "asin": "B1", "overall": 3.5, "unixReviewTime": {"$numberLong": "1400000000"}}'),
        (4, "f", 4, '{"_id": "a4", "asin": 7, "unixReviewTime": "1500000000", "verified": "yes"}'),
        (5, "f", 5, '{"_id": "a5", "summary": "caf\\u00e9 \\ud83d\\ude00", "unixReviewTime": null}'),
        (6, "f", 6, '{"_id": "a6", "asin": "B1", "overall": 5.0, "unixRevi'),
        (7, "f", 7, "   "),
        (8, "f", 8, "[1, 2]"),
        (9, "f", 9, '{"a": 1} trailing'),
    ]
    lines = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, line string")
    got = {r["line_id"]: r for r in ops.parse_review_export(lines).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[1]["_id"] == "a1" and got[1]["overall"] == 4.0 and got[1]["unixReviewTime"] == 1500000000
    assert got[2]["overall"] is None and got[2]["unixReviewTime"] == 1500000000
    assert got[3]["overall"] == 3.5 and got[3]["unixReviewTime"] == 1400000000
    assert got[4]["asin"] is None and got[4]["unixReviewTime"] is None and got[4]["verified"] is None
    assert got[5]["summary"] == "café \U0001F600" and got[5]["unixReviewTime"] is None
    bad = {r["line_id"]: r["reason"] for r in ops.quarantine_export_lines(lines).collect()}
    assert bad == {6: "invalid_json", 7: "empty", 8: "invalid_json", 9: "invalid_json"}


def test_only_lines_with_one_json_object_become_reviews(spark):
    from reviewlake.operators.exports import parse_review_export, quarantine_export_lines

    # Invented lines, some deliberately broken.
    texts = [
        '{"asin":"B1","unixReviewTime":1e300}',
        '{"asin":"B1","unixReviewTime":99999999999999999999}',
        '{"asin":"B1"} {"asin":"B2"}',
        '{"asin":"B1"}}',
        '{"asin":"B1"},{"asin":"B2"}',
        "　",
        ' {"asin":"B1"} ',
        '{"asin":"B1","asin":"B3"}',
    ]
    lines = spark.createDataFrame([(i, "f", i, t) for i, t in enumerate(texts)], "line_id long, file_name string, line_no long, line string")
    assert sorted((r.line_id, r.unixReviewTime) for r in parse_review_export(lines).collect()) == [(0, None), (1, None), (6, None), (7, None)]
    assert parse_review_export(lines).where("line_id = 7").first().asin == "B3"
    bad = {r.line_id: r.reason for r in quarantine_export_lines(lines).collect()}
    assert bad == {2: "invalid_json", 3: "invalid_json", 4: "invalid_json", 5: "empty"}
