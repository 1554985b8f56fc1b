"""Jobs over the raw exported JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlake.jobs.common import CUTOFF, export_lines
from reviewlake.operators import exports, facts, filters
from reviewlake.session import run_dir
from reviewlake.sources import read_published, replace_table


def parse_review_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed review rows from exported JSON lines; lines that are not JSON
    objects are written to a quarantine table instead of failing the job."""
    parsed, bad = exports.split_export(export_lines(spark, tables_dir))
    replace_table(bad, f"{run_dir(spark, 'parse_review_export')}/quarantine")
    return parsed


# DuckDB: a line counts when it is valid JSON whose top level is an object.
_IS_OBJECT_SQL = "CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END"


def _string_sql(path: str) -> str:
    return f"CASE WHEN json_type(line, '{path}') = 'VARCHAR' THEN json_extract_string(line, '{path}') END"


PARSE_REVIEW_EXPORT_SQL = f"""
SELECT line_id,
       coalesce({_string_sql('$._id')}, {_string_sql('$._id."$oid"')}) AS _id,
       {_string_sql('$.asin')} AS asin,
       CASE WHEN json_type(line, '$.overall') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN CAST(json_extract(line, '$.overall') AS DOUBLE) END AS overall,
       CASE WHEN json_type(line, '$.unixReviewTime') IN ('BIGINT', 'UBIGINT')
                 THEN CAST(json_extract(line, '$.unixReviewTime') AS BIGINT)
            WHEN json_type(line, '$.unixReviewTime') = 'DOUBLE'
                 THEN CAST(trunc(CAST(json_extract(line, '$.unixReviewTime') AS DOUBLE)) AS BIGINT)
            WHEN json_type(line, '$.unixReviewTime') = 'OBJECT'
                 THEN TRY_CAST({_string_sql('$.unixReviewTime."$numberLong"')} AS BIGINT) END AS unixReviewTime,
       {_string_sql('$.reviewerID')} AS reviewerID,
       CASE WHEN json_type(line, '$.verified') = 'BOOLEAN'
            THEN CAST(json_extract(line, '$.verified') AS BOOLEAN) END AS verified,
       {_string_sql('$.summary')} AS summary,
       {_string_sql('$.reviewText')} AS reviewText
FROM (SELECT * FROM review_export_lines WHERE {_IS_OBJECT_SQL})
"""


def quarantine_export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported lines that cannot become reviews, with the reason."""
    return exports.quarantine_export_lines(export_lines(spark, tables_dir))


QUARANTINE_EXPORT_LINES_SQL = f"""
SELECT line_id, file_name, line_no,
       CASE WHEN trim(line, E' \\t\\n\\r') = '' THEN 'empty' ELSE 'invalid_json' END AS reason
FROM review_export_lines WHERE NOT coalesce({_IS_OBJECT_SQL}, false)
"""


def infer_export_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union of the exported documents' top-level fields, with occurrence counts."""
    return exports.infer_export_schema(export_lines(spark, tables_dir))


INFER_EXPORT_SCHEMA_SQL = f"""
SELECT field, count(*) AS documents
FROM (SELECT DISTINCT line_id, unnest(json_keys(line)) AS field
      FROM (SELECT * FROM review_export_lines WHERE {_IS_OBJECT_SQL}))
GROUP BY field
"""


def export_review_facts(spark: SparkSession, tables_dir: str, cutoff: int = CUTOFF) -> DataFrame:
    """Per-review facts computed from the raw exported lines and published;
    unusable lines go to a quarantine table."""
    root = run_dir(spark, "export_review_facts")
    parsed, bad = exports.split_export(export_lines(spark, tables_dir))
    replace_table(bad, f"{root}/quarantine")
    kept = filters.valid_reviews(filters.reviews_before(parsed, cutoff))
    replace_table(facts.review_facts(kept), f"{root}/published")
    return read_published(spark, f"{root}/published")


EXPORT_REVIEW_FACTS_SQL = f"""
WITH parsed AS ({PARSE_REVIEW_EXPORT_SQL})
SELECT CAST(dense_rank() OVER (ORDER BY asin) AS BIGINT) AS game_id,
       avg(overall) OVER (PARTITION BY asin) AS avg_note,
       CAST(trunc(overall) AS BIGINT) AS user_note,
       max(unixReviewTime) OVER (PARTITION BY asin) AS latest_note,
       min(unixReviewTime) OVER (PARTITION BY asin) AS oldest_note
FROM parsed
WHERE unixReviewTime < {CUTOFF} AND asin IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)
"""
