"""Raw exported JSON lines: typed parsing, quarantine and schema discovery.

Each line is parsed once into Spark's VARIANT type, which keeps the JSON type
of every value.  That matters because the export mixes encodings: a review
time may be an integer, a float, a string, ``{"$numberLong": "..."}`` or
null, and the source's numeric filter treats these differently (a string
never matches, a float does).  Reading the fields as strings would make
``"1600000000"`` and ``1600000000`` indistinguishable.  Everything runs as
built-in expressions; no Python touches the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A JSON object on one line, possibly padded with white space.
_OBJECT_TEXT = r"(?s)^\s*\{.*\}\s*$"
_BLANK = r"(?U)^\s*$"  # any Unicode white space
_NUMBER = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
_INTEGER = r"^(TINYINT|SMALLINT|INT|BIGINT)$"


def _doc(line: Column) -> Column:
    """The parsed document, or null when the line is not a JSON object."""
    # Parsing stops after the first value; as the only item of an array the line must hold just one.
    alone = F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1
    return F.when(F.regexp_like(line, F.lit(_OBJECT_TEXT)) & alone, F.try_parse_json(line))


def _kind(doc: Column, path: str) -> Column:
    """JSON type of the value at ``path`` ('STRING', 'BIGINT', 'OBJECT<...>', 'VOID'
    for null), or null when the key is missing."""
    return F.schema_of_variant(F.variant_get(doc, path, "variant"))


def _string(doc: Column, path: str) -> Column:
    return F.when(_kind(doc, path) == "STRING", F.variant_get(doc, path, "string"))


def _number(doc: Column, path: str) -> Column:
    return F.when(_kind(doc, path).rlike(_NUMBER), F.try_variant_get(doc, path, "double"))


def _epoch_seconds(doc: Column, path: str) -> Column:
    """Integer as is, float truncated toward zero, ``{"$numberLong": s}`` as an
    integer; strings, nulls and anything else give null."""
    kind = _kind(doc, path)
    wrapped = f"{path}.$numberLong"
    return (
        F.when(kind.rlike(_INTEGER), F.try_variant_get(doc, path, "bigint"))
        .when(kind.rlike(_NUMBER), F.try_variant_get(doc, path, "double").try_cast("long"))
        .when(
            kind.startswith("OBJECT") & (_kind(doc, wrapped) == "STRING"),
            F.variant_get(doc, wrapped, "string").try_cast("long"),
        )
    )


def _object_id(doc: Column) -> Column:
    return F.coalesce(_string(doc, "$._id"), _string(doc, "$._id.$oid"))


def _boolean(doc: Column, path: str) -> Column:
    return F.when(_kind(doc, path) == "BOOLEAN", F.variant_get(doc, path, "boolean"))


def with_documents(lines: DataFrame) -> DataFrame:
    """Add ``doc``: the parsed JSON object of each line, null when it is not one."""
    return lines.withColumn("doc", _doc(F.col("line")))


def parse_review_export(lines: DataFrame) -> DataFrame:
    """One typed review row per line that holds a JSON object."""
    docs = with_documents(lines).where(F.col("doc").isNotNull())
    d = F.col("doc")
    return docs.select(
        "line_id",
        _object_id(d).alias("_id"),
        _string(d, "$.asin").alias("asin"),
        _number(d, "$.overall").alias("overall"),
        _epoch_seconds(d, "$.unixReviewTime").alias("unixReviewTime"),
        _string(d, "$.reviewerID").alias("reviewerID"),
        _boolean(d, "$.verified").alias("verified"),
        _string(d, "$.summary").alias("summary"),
        _string(d, "$.reviewText").alias("reviewText"),
    )


def quarantine_export_lines(lines: DataFrame) -> DataFrame:
    """The lines that cannot become reviews, with where they came from and why."""
    reason = F.when(F.regexp_like(F.col("line"), F.lit(_BLANK)), F.lit("empty")).otherwise(
        F.lit("invalid_json")
    )
    return (
        with_documents(lines)
        .where(F.col("doc").isNull())
        .select("line_id", "file_name", "line_no", reason.alias("reason"))
    )


def split_export(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(reviews, quarantine)``: every line lands in exactly one of the two."""
    return parse_review_export(lines), quarantine_export_lines(lines)


def infer_export_schema(lines: DataFrame) -> DataFrame:
    """Union of the top-level keys of the exported objects, with how many contain each."""
    keys = F.array_distinct(F.json_object_keys(F.col("line")))
    return (
        with_documents(lines)
        .where(F.col("doc").isNotNull())
        .select(F.explode(keys).alias("field"))
        .groupBy("field")
        .agg(F.count(F.lit(1)).alias("documents"))
    )
