"""Reports over the review collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlake.functions.time import lookback_cutoff
from reviewlake.jobs.common import CUTOFF, VALID_SQL, reviews, valid, valid_before
from reviewlake.operators import facts, filters, reports, terms
from reviewlake.sources import read_table


def review_facts(spark: SparkSession, tables_dir: str, cutoff: int = CUTOFF) -> DataFrame:
    """Per-review facts (game id, game mean, truncated rating, game time range)
    over the valid reviews before ``cutoff``."""
    return facts.review_facts(valid_before(spark, tables_dir, cutoff))


REVIEW_FACTS_SQL = f"""
SELECT CAST(dense_rank() OVER (ORDER BY asin) AS BIGINT) AS game_id,
       avg(overall) OVER (PARTITION BY asin) AS avg_note,
       CAST(trunc(overall) AS BIGINT) AS user_note,
       max(unixReviewTime) OVER (PARTITION BY asin) AS latest_note,
       min(unixReviewTime) OVER (PARTITION BY asin) AS oldest_note
FROM game_reviews
WHERE unixReviewTime < {CUTOFF} AND {VALID_SQL}
"""


def game_window_stats(spark: SparkSession, tables_dir: str, cutoff: int = CUTOFF) -> DataFrame:
    """Every review before ``cutoff`` with its game's mean rating and time range."""
    kept = reviews(spark, tables_dir).where(F.col("unixReviewTime") < F.lit(cutoff))
    return facts.game_window_stats(
        kept.select("_id", "asin", "overall", "unixReviewTime")
    )


GAME_WINDOW_STATS_SQL = f"""
SELECT _id, asin, overall, unixReviewTime,
       CASE WHEN asin IS NOT NULL THEN avg(overall) OVER (PARTITION BY asin) END AS game_avg_rating,
       CASE WHEN asin IS NOT NULL THEN max(unixReviewTime) OVER (PARTITION BY asin) END AS game_latest_review,
       CASE WHEN asin IS NOT NULL THEN min(unixReviewTime) OVER (PARTITION BY asin) END AS game_oldest_review
FROM game_reviews
WHERE unixReviewTime < {CUTOFF}
"""


def best_reviews(spark: SparkSession, tables_dir: str, cutoff: int = CUTOFF, k: int = 15) -> DataFrame:
    """The ``k`` best review rows by game mean, ids numbering only the surviving games."""
    return facts.best_reviews(valid_before(spark, tables_dir, cutoff), k)


BEST_REVIEWS_SQL = f"""
WITH kept AS (
  SELECT asin, overall,
         avg(overall) OVER (PARTITION BY asin) AS avg_note,
         max(unixReviewTime) OVER (PARTITION BY asin) AS latest_note,
         min(unixReviewTime) OVER (PARTITION BY asin) AS oldest_note
  FROM game_reviews WHERE unixReviewTime < {CUTOFF} AND {VALID_SQL}
), top AS (
  SELECT * FROM kept ORDER BY avg_note DESC, asin ASC, overall DESC LIMIT 15
)
SELECT CAST(dense_rank() OVER (ORDER BY asin) AS BIGINT) AS game_id, avg_note,
       CAST(trunc(overall) AS BIGINT) AS user_note, latest_note, oldest_note
FROM top
"""


def game_id_dictionary(spark: SparkSession, tables_dir: str, cutoff: int = CUTOFF) -> DataFrame:
    """The key-to-id mapping that the published table at ``cutoff`` implies."""
    return facts.game_dictionary(valid_before(spark, tables_dir, cutoff)).select(
        "asin", "game_id", "review_count"
    )


GAME_ID_DICTIONARY_SQL = f"""
SELECT asin, CAST(dense_rank() OVER (ORDER BY asin) AS BIGINT) AS game_id, count(*) AS review_count
FROM game_reviews WHERE unixReviewTime < {CUTOFF} AND {VALID_SQL}
GROUP BY asin
"""


def game_stats(spark: SparkSession, tables_dir: str, cutoff: int = CUTOFF) -> DataFrame:
    """One row per game as of ``cutoff``: the collapsed form of the published table."""
    return reports.game_stats(valid_before(spark, tables_dir, cutoff))


GAME_STATS_SQL = f"""
SELECT asin, CAST(dense_rank() OVER (ORDER BY asin) AS BIGINT) AS game_id,
       count(*) AS review_count, avg(overall) AS avg_rating,
       min(unixReviewTime) AS first_review, max(unixReviewTime) AS last_review
FROM game_reviews WHERE unixReviewTime < {CUTOFF} AND {VALID_SQL}
GROUP BY asin
"""


def top_games(spark: SparkSession, tables_dir: str, cutoff: int = CUTOFF, k: int = 15) -> DataFrame:
    """The ``k`` best-rated games as of ``cutoff``."""
    return reports.top_games(valid_before(spark, tables_dir, cutoff), k)


TOP_GAMES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, review_count DESC, asin) AS BIGINT) AS rank,
       asin, avg_rating, review_count
FROM (SELECT asin, avg(overall) AS avg_rating, count(*) AS review_count
      FROM game_reviews WHERE unixReviewTime < {CUTOFF} AND {VALID_SQL} GROUP BY asin)
ORDER BY rank LIMIT 15
"""


def verified_game_stats(spark: SparkSession, tables_dir: str, cutoff: int = CUTOFF) -> DataFrame:
    """Mean rating of verified purchases against all reviews, per game."""
    return reports.verified_game_stats(valid_before(spark, tables_dir, cutoff))


VERIFIED_GAME_STATS_SQL = f"""
SELECT asin, count(*) AS reviews, count(*) FILTER (WHERE verified) AS verified_reviews,
       avg(overall) AS avg_rating, avg(overall) FILTER (WHERE verified) AS verified_avg_rating
FROM game_reviews WHERE unixReviewTime < {CUTOFF} AND {VALID_SQL}
GROUP BY asin
"""


def platform_stats(spark: SparkSession, tables_dir: str, cutoff: int = CUTOFF) -> DataFrame:
    """Review count, mean rating and games per product platform."""
    return reports.platform_stats(valid_before(spark, tables_dir, cutoff))


PLATFORM_STATS_SQL = f"""
SELECT style.Platform AS platform, count(*) AS reviews, avg(overall) AS avg_rating,
       count(DISTINCT asin) AS games
FROM game_reviews WHERE unixReviewTime < {CUTOFF} AND {VALID_SQL}
GROUP BY 1
"""


def game_rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews per game and whole-star rating, at all times."""
    return reports.game_rating_histogram(valid(spark, tables_dir))


GAME_RATING_HISTOGRAM_SQL = f"""
SELECT asin, CAST(trunc(overall) AS BIGINT) AS stars, count(*) AS reviews
FROM game_reviews WHERE {VALID_SQL} GROUP BY 1, 2
"""

# SQL fragment: UTC calendar date of an epoch-seconds review time.
_UTC_DATE_SQL = "(DATE '1970-01-01' + CAST(floor(unixReviewTime / 86400) AS INTEGER))"


def monthly_game_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review count and mean rating per game and UTC month."""
    return reports.monthly_game_reviews(valid(spark, tables_dir))


MONTHLY_GAME_REVIEWS_SQL = f"""
SELECT asin, strftime({_UTC_DATE_SQL}, '%Y-%m') AS month, count(*) AS reviews, avg(overall) AS avg_rating
FROM game_reviews WHERE {VALID_SQL} AND unixReviewTime IS NOT NULL GROUP BY 1, 2
"""

# 2018-08-31T00:00:00Z, the run instant of the recent-versus-all-time report.
RECENT_AS_OF = 1535673600


def recent_game_stats(
    spark: SparkSession, tables_dir: str, as_of: int = RECENT_AS_OF, months: int = 6
) -> DataFrame:
    """Per game, mean rating over the ``months`` calendar months before ``as_of``
    against the mean over all earlier time."""
    lower = lookback_cutoff(as_of, months)
    return reports.recent_game_stats(valid_before(spark, tables_dir, as_of), lower)


RECENT_GAME_STATS_SQL = f"""
SELECT asin, recent_reviews, recent_avg, all_time_avg, recent_avg - all_time_avg AS delta
FROM (SELECT asin,
             count(*) FILTER (WHERE unixReviewTime >= 1519776000) AS recent_reviews,
             avg(overall) FILTER (WHERE unixReviewTime >= 1519776000) AS recent_avg,
             avg(overall) AS all_time_avg
      FROM game_reviews WHERE unixReviewTime < {RECENT_AS_OF} AND {VALID_SQL} GROUP BY asin)
WHERE recent_reviews > 0
"""


def reviewer_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer activity at all times."""
    return reports.reviewer_stats(reviews(spark, tables_dir))


REVIEWER_STATS_SQL = f"""
SELECT reviewerID, count(*) AS reviews, count(DISTINCT asin) AS games, avg(overall) AS avg_rating,
       min(unixReviewTime) AS first_review, max(unixReviewTime) AS last_review
FROM game_reviews WHERE reviewerID IS NOT NULL AND {VALID_SQL} GROUP BY reviewerID
"""


def top_reviewers(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most prolific reviewers by distinct documents."""
    return reports.top_reviewers(reviews(spark, tables_dir), k)


TOP_REVIEWERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY reviews DESC, reviewerID) AS BIGINT) AS rank, reviewerID, reviews
FROM (SELECT reviewerID, count(DISTINCT _id) AS reviews FROM game_reviews
      WHERE reviewerID IS NOT NULL GROUP BY reviewerID)
ORDER BY rank LIMIT 20
"""


def game_helpful_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Helpful votes per game from each document's vote text."""
    return reports.game_helpful_votes(reviews(spark, tables_dir))


GAME_HELPFUL_VOTES_SQL = """
WITH docs AS (SELECT DISTINCT _id, asin, vote FROM game_reviews WHERE asin IS NOT NULL),
v AS (SELECT asin, vote, coalesce(TRY_CAST(replace(vote, ',', '') AS BIGINT), 0) AS votes FROM docs)
SELECT asin, count(*) AS reviews, count(vote) AS voted_reviews,
       CAST(sum(votes) AS BIGINT) AS total_votes, CAST(max(votes) AS BIGINT) AS max_votes
FROM v GROUP BY asin
"""


def invalid_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation report: stored rows the load jobs would reject or lose, with the reason."""
    return reports.invalid_reviews(reviews(spark, tables_dir))


INVALID_REVIEWS_SQL = """
SELECT _id, CASE WHEN asin IS NULL THEN 'null_asin'
                 WHEN overall IS NULL THEN 'null_overall'
                 WHEN isnan(overall) THEN 'nan_overall'
                 ELSE 'null_time' END AS reason
FROM game_reviews
WHERE asin IS NULL OR overall IS NULL OR isnan(overall) OR unixReviewTime IS NULL
"""


def review_length_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review text length at each whole-star rating."""
    return reports.review_length_by_rating(reviews(spark, tables_dir))


REVIEW_LENGTH_BY_RATING_SQL = """
SELECT CAST(trunc(overall) AS BIGINT) AS stars, count(*) AS reviews, count(reviewText) AS with_text,
       avg(length(reviewText)) AS avg_chars, CAST(max(length(reviewText)) AS BIGINT) AS max_chars
FROM game_reviews WHERE overall IS NOT NULL AND NOT isnan(overall) GROUP BY 1
"""


def yearly_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review count, mean rating and active games per UTC year."""
    return reports.yearly_rating_trend(valid(spark, tables_dir))


YEARLY_RATING_TREND_SQL = f"""
SELECT CAST(year({_UTC_DATE_SQL}) AS INTEGER) AS year, count(*) AS reviews, avg(overall) AS avg_rating,
       count(DISTINCT asin) AS games
FROM game_reviews WHERE {VALID_SQL} AND unixReviewTime IS NOT NULL GROUP BY 1
"""


def game_cohorts_by_first_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Games grouped by the year of their first review, with lifetime volume and mean."""
    return reports.game_cohorts_by_first_year(valid(spark, tables_dir))


GAME_COHORTS_BY_FIRST_YEAR_SQL = f"""
WITH rows AS (SELECT * FROM game_reviews WHERE {VALID_SQL} AND unixReviewTime IS NOT NULL),
firsts AS (SELECT asin, min(unixReviewTime) AS unixReviewTime FROM rows GROUP BY asin),
cohort AS (SELECT asin, CAST(year({_UTC_DATE_SQL}) AS INTEGER) AS first_year FROM firsts)
SELECT first_year, count(DISTINCT rows.asin) AS games, count(*) AS reviews, avg(overall) AS avg_rating
FROM rows JOIN cohort USING (asin) GROUP BY first_year
"""


def dedupe_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored document once."""
    return reports.documents(reviews(spark, tables_dir))


DEDUPE_REVIEWS_SQL = "SELECT DISTINCT * FROM game_reviews"


def duplicate_review_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews posted more than once under different document ids."""
    return reports.duplicate_review_groups(reviews(spark, tables_dir))


DUPLICATE_REVIEW_GROUPS_SQL = """
WITH docs AS (SELECT DISTINCT _id, reviewerID, asin, unixReviewTime, summary, reviewText FROM game_reviews
              WHERE reviewerID IS NOT NULL AND asin IS NOT NULL AND unixReviewTime IS NOT NULL
                AND summary IS NOT NULL AND reviewText IS NOT NULL)
SELECT min(_id) AS first_id, reviewerID, asin, unixReviewTime, count(*) AS copies
FROM docs GROUP BY reviewerID, asin, unixReviewTime, summary, reviewText HAVING count(*) >= 2
"""


def late_arrivals(spark: SparkSession, tables_dir: str, min_lag_days: int = 30) -> DataFrame:
    """Documents that reached the collection at least ``min_lag_days`` after they were written."""
    return reports.late_arrivals(reviews(spark, tables_dir), min_lag_days * 86400)


LATE_ARRIVALS_SQL = """
WITH docs AS (SELECT DISTINCT _id, asin, unixReviewTime,
                     CAST(('0x' || substr(_id, 1, 8)) AS BIGINT) AS inserted_at
              FROM game_reviews WHERE unixReviewTime IS NOT NULL)
SELECT _id, asin, unixReviewTime, inserted_at,
       CAST(floor((inserted_at - unixReviewTime) / 86400) AS BIGINT) AS lag_days
FROM docs WHERE inserted_at - unixReviewTime >= 2592000
"""


def reviewer_repeat_games(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviewers who reviewed one game more than once under distinct documents."""
    return reports.reviewer_repeat_games(reviews(spark, tables_dir))


REVIEWER_REPEAT_GAMES_SQL = """
WITH docs AS (SELECT DISTINCT _id, reviewerID, asin, unixReviewTime FROM game_reviews
              WHERE reviewerID IS NOT NULL AND asin IS NOT NULL)
SELECT reviewerID, asin, count(*) AS reviews, min(unixReviewTime) AS first_review,
       max(unixReviewTime) AS last_review
FROM docs GROUP BY reviewerID, asin HAVING count(*) >= 2
"""


def game_review_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game, the longest quiet spell between consecutive reviews and when it began."""
    return reports.game_review_gaps(reviews(spark, tables_dir))


GAME_REVIEW_GAPS_SQL = """
WITH t AS (SELECT asin, unixReviewTime AS t,
                  lead(unixReviewTime) OVER (PARTITION BY asin ORDER BY unixReviewTime) AS nxt
           FROM game_reviews WHERE asin IS NOT NULL AND unixReviewTime IS NOT NULL),
g AS (SELECT asin, t, nxt - t AS gap FROM t),
best AS (SELECT asin, max(gap) AS longest_gap FROM g GROUP BY asin)
SELECT best.asin, (SELECT count(*) FROM g WHERE g.asin = best.asin) AS reviews, longest_gap,
       (SELECT min(t) FROM g WHERE g.asin = best.asin AND g.gap = best.longest_gap) AS gap_start
FROM best
"""


def _window_stat(spark: SparkSession, tables_dir: str, cutoff: int, column: str) -> DataFrame:
    return game_window_stats(spark, tables_dir, cutoff).select("_id", "asin", column)


def game_avg_rating(spark: SparkSession, tables_dir: str, cutoff: int = CUTOFF) -> DataFrame:
    """Each review before ``cutoff`` with its game's mean rating."""
    return _window_stat(spark, tables_dir, cutoff, "game_avg_rating")


def game_latest_review(spark: SparkSession, tables_dir: str, cutoff: int = CUTOFF) -> DataFrame:
    """Each review before ``cutoff`` with its game's newest review time."""
    return _window_stat(spark, tables_dir, cutoff, "game_latest_review")


def game_oldest_review(spark: SparkSession, tables_dir: str, cutoff: int = CUTOFF) -> DataFrame:
    """Each review before ``cutoff`` with its game's oldest review time."""
    return _window_stat(spark, tables_dir, cutoff, "game_oldest_review")


GAME_AVG_RATING_SQL = f"SELECT _id, asin, game_avg_rating FROM ({GAME_WINDOW_STATS_SQL})"
GAME_LATEST_REVIEW_SQL = f"SELECT _id, asin, game_latest_review FROM ({GAME_WINDOW_STATS_SQL})"
GAME_OLDEST_REVIEW_SQL = f"SELECT _id, asin, game_oldest_review FROM ({GAME_WINDOW_STATS_SQL})"


def truncate_to_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable rating with its whole-star value, truncated toward zero."""
    from reviewlake.functions import has_valid_rating, truncate_to_long

    rows = reviews(spark, tables_dir).where(has_valid_rating())
    return rows.select("_id", "overall", truncate_to_long("overall").alias("stars"))


TRUNCATE_TO_INT_SQL = """
SELECT _id, overall, CAST(trunc(overall) AS BIGINT) AS stars
FROM game_reviews WHERE overall IS NOT NULL AND NOT isnan(overall)
"""


def alias_columns(spark: SparkSession, tables_dir: str, cutoff: int = CUTOFF) -> DataFrame:
    """The staged reviews with the published column names added as copies of their sources."""
    staged = filters.drop_fields(valid_before(spark, tables_dir, cutoff))
    with_mean = facts.game_window_stats(staged).withColumnRenamed("game_avg_rating", "average_overall")
    return filters.alias_columns(
        with_mean.drop("game_latest_review", "game_oldest_review"),
        {"game_id": "asin", "avg_note": "average_overall", "user_note": "overall"},
    )


ALIAS_COLUMNS_SQL = f"""
SELECT asin, overall, unixReviewTime, reviewerID, reviewerName, vote, style, image,
       avg(overall) OVER (PARTITION BY asin) AS average_overall, asin AS game_id,
       avg(overall) OVER (PARTITION BY asin) AS avg_note, overall AS user_note
FROM game_reviews WHERE unixReviewTime < {CUTOFF} AND {VALID_SQL}
"""


def keep_columns(spark: SparkSession, tables_dir: str, cutoff: int = CUTOFF) -> DataFrame:
    """The reviews with their statistics, reduced to the published columns."""
    stats = facts.game_window_stats(valid_before(spark, tables_dir, cutoff))
    named = {"game_id": "asin", "avg_note": "game_avg_rating", "user_note": "overall"}
    times = {"latest_note": "game_latest_review", "oldest_note": "game_oldest_review"}
    return filters.keep_columns(filters.alias_columns(stats, named | times))


KEEP_COLUMNS_SQL = f"""
SELECT asin AS game_id, avg(overall) OVER w AS avg_note, overall AS user_note,
       max(unixReviewTime) OVER w AS latest_note, min(unixReviewTime) OVER w AS oldest_note
FROM game_reviews WHERE unixReviewTime < {CUTOFF} AND {VALID_SQL} WINDOW w AS (PARTITION BY asin)
"""


def game_review_surges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per game, the seven days that drew the most reviews, and how those rated it against all others."""
    return reports.game_review_surges(reviews(spark, tables_dir))


GAME_REVIEW_SURGES_SQL = f"""
WITH r AS (SELECT DISTINCT _id, asin, overall, unixReviewTime FROM game_reviews WHERE {VALID_SQL} AND unixReviewTime IS NOT NULL),
spans AS (SELECT asin, unixReviewTime AS t, count(*) OVER span AS n, sum(overall) OVER span AS s FROM r
          WINDOW span AS (PARTITION BY asin ORDER BY unixReviewTime RANGE BETWEEN CURRENT ROW AND 604799 FOLLOWING)),
fullest AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY n DESC, t) AS place FROM spans),
games AS (SELECT asin, count(*) AS reviews, sum(overall) AS stars FROM r GROUP BY asin)
SELECT asin, reviews, t AS surge_start, n AS surge_reviews, s / n AS surge_avg,
       CASE WHEN reviews > n THEN (stars - s) / (reviews - n) END AS other_avg
FROM fullest JOIN games USING (asin) WHERE place = 1
"""


def rating_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings by platform, year and verified purchase, with every subtotal."""
    return reports.rating_cube(reviews(spark, tables_dir))


RATING_CUBE_SQL = f"""
WITH r AS (SELECT style.Platform AS platform, CAST(year(to_timestamp(unixReviewTime)) AS INTEGER) AS year, verified, overall
           FROM game_reviews WHERE {VALID_SQL} AND unixReviewTime IS NOT NULL)
SELECT grouping(platform) = 1 AS all_platforms, platform, grouping(year) = 1 AS all_years, year,
       grouping(verified) = 1 AS all_verified, verified, count(*) AS reviews, avg(overall) AS avg_rating
FROM r GROUP BY CUBE (platform, year, verified)
"""


def combined_game_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Game ratings from written reviews and star-only ratings together."""
    return reports.combined_game_ratings(reviews(spark, tables_dir), read_table(spark, tables_dir, "star_ratings"))


COMBINED_GAME_RATINGS_SQL = f"""
WITH opinions AS (SELECT asin, reviewerID, unixReviewTime AS t, overall, 1 AS written FROM (SELECT DISTINCT _id, asin, reviewerID, unixReviewTime, overall FROM game_reviews)
                  UNION ALL SELECT asin, reviewerID, unixReviewTime, overall, 0 FROM star_ratings),
usable AS (SELECT *, max(t) OVER (PARTITION BY asin, reviewerID) AS latest FROM opinions
           WHERE {VALID_SQL} AND reviewerID IS NOT NULL AND t IS NOT NULL),
people AS (SELECT asin, reviewerID, avg(overall) AS stars, max(written) AS written FROM usable WHERE t = latest GROUP BY ALL)
SELECT asin, count(*) AS people, avg(stars) AS avg_rating, CAST(sum(written) AS BIGINT) AS reviewers FROM people GROUP BY asin
"""


def rating_before_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each review, its game's and its reviewer's earlier ratings."""
    return reports.rating_before_review(reviews(spark, tables_dir))


RATING_BEFORE_REVIEW_SQL = f"""
WITH r AS (SELECT DISTINCT _id, asin, reviewerID, overall, unixReviewTime AS t FROM game_reviews WHERE {VALID_SQL} AND unixReviewTime IS NOT NULL)
SELECT _id, overall, count(*) OVER game AS game_reviews_before, avg(overall) OVER game AS game_avg_before,
       CASE WHEN reviewerID IS NULL THEN 0 ELSE count(*) OVER person END AS reviewer_reviews_before,
       CASE WHEN reviewerID IS NOT NULL THEN avg(overall) OVER person END AS reviewer_avg_before
FROM r WINDOW game AS (PARTITION BY asin ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
              person AS (PARTITION BY reviewerID ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def game_key_terms(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per game, the words that set its reviews apart from those of all other games."""
    return terms.key_terms(reviews(spark, tables_dir), k)


GAME_KEY_TERMS_SQL = r"""
WITH docs AS (SELECT DISTINCT ON (_id) _id, asin, reviewText FROM game_reviews WHERE asin IS NOT NULL AND reviewText IS NOT NULL),
uses AS (SELECT DISTINCT _id, asin, lower(unnest(regexp_extract_all(reviewText, '[\p{L}\p{M}\p{Nd}]+'))) AS word FROM docs),
a AS (SELECT asin, word, count(*)::DOUBLE AS x FROM uses GROUP BY ALL),
cells AS (SELECT *, sum(x) OVER (PARTITION BY word) AS w, (SELECT count(*) FROM docs)::DOUBLE AS n FROM a
          JOIN (SELECT asin, count(*)::DOUBLE AS g FROM docs GROUP BY asin) USING (asin)),
scored AS (SELECT asin, word, x, 2 * list_reduce(list_sort([x * ln(x * n / (g * w)),
                  CASE WHEN g > x THEN (g - x) * ln((g - x) * n / (g * (n - w))) ELSE 0 END,
                  CASE WHEN w > x THEN (w - x) * ln((w - x) * n / ((n - g) * w)) ELSE 0 END,
                  CASE WHEN n - g - w + x > 0 THEN (n - g - w + x) * ln((n - g - w + x) * n / ((n - g) * (n - w))) ELSE 0 END]),
                  lambda total, cell: total + cell) AS score
           FROM cells WHERE x * n > g * w),
ranked AS (SELECT *, row_number() OVER (PARTITION BY asin ORDER BY score DESC, word) AS rank FROM scored)
SELECT asin, rank, word, score, CAST(x AS BIGINT) AS reviews FROM ranked WHERE rank <= 10
"""
