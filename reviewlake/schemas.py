"""Declared schemas of the review collection, its change feed and its exports."""

from pyspark.sql import types as T

STYLE = T.StructType(
    [
        T.StructField("Format", T.StringType()),
        T.StructField("Platform", T.StringType()),
        T.StructField("Edition", T.StringType()),
    ]
)

# One review document as the collection stores it.
REVIEW = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("reviewTime", T.StringType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("vote", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("reviewText", T.StringType()),
        T.StructField("style", STYLE),
        T.StructField("image", T.ArrayType(T.StringType())),
    ]
)

# Fields the extract step leaves out of every snapshot.
EXCLUDED_FIELDS = ("_id", "summary", "verified", "reviewText", "reviewTime")

# A snapshot holds every review field except the excluded ones.
SNAPSHOT = T.StructType([f for f in REVIEW.fields if f.name not in EXCLUDED_FIELDS])

# The document image a change event carries.
CHANGE_DOCUMENT = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("vote", T.StringType()),
        T.StructField("summary", T.StringType()),
        T.StructField("reviewText", T.StringType()),
    ]
)

# Fields of a document in the current-state table that the change feed maintains.
DOCUMENT_FIELDS = tuple(f.name for f in CHANGE_DOCUMENT.fields)

CHANGE = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("clusterTime", T.TimestampType()),
        T.StructField("operationType", T.StringType()),
        T.StructField("documentKey", T.StringType()),
        T.StructField("updatedFields", T.ArrayType(T.StringType())),
        T.StructField("fullDocument", CHANGE_DOCUMENT),
    ]
)

EXPORT_LINE = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

RUN_DATE = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("dag_id", T.StringType()),
        T.StructField("logical_date", T.TimestampType()),
        T.StructField("run_type", T.StringType()),
        T.StructField("lookback_months", T.IntegerType()),
    ]
)

# A review as it was posted, event by event.
POST = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("postTime", T.TimestampType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("overall", T.DoubleType()),
    ]
)

# The published table: one row per kept review.
FACTS = T.StructType(
    [
        T.StructField("game_id", T.LongType()),
        T.StructField("avg_note", T.DoubleType()),
        T.StructField("user_note", T.LongType()),
        T.StructField("latest_note", T.LongType()),
        T.StructField("oldest_note", T.LongType()),
    ]
)

FACT_COLUMNS = tuple(f.name for f in FACTS.fields)

# Typed review rows parsed from exported JSON lines.
PARSED_EXPORT = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("_id", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("reviewerID", T.StringType()),
        T.StructField("verified", T.BooleanType()),
        T.StructField("summary", T.StringType()),
        T.StructField("reviewText", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "game_reviews": REVIEW,
    "review_changes": CHANGE,
    "review_export_lines": EXPORT_LINE,
    "run_dates": RUN_DATE,
    "review_posts": POST,
}
