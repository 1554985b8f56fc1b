"""Star ratings learned from review texts, with Spark ML so that training is distributed.

Hashed term frequencies of the summary and body, scaled by inverse document
frequency, feed a multinomial logistic regression over the star ratings; the
prediction is the median of the predicted rating distribution, which minimises
the expected absolute error.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlake.functions import has_valid_rating
from reviewlake.sources import scratch

# Letters and digits in any script form tokens; apostrophes stay inside words.
_TOKEN_GAP = r"[^\p{L}\p{N}']+"


def text_documents(reviews: DataFrame) -> DataFrame:
    """One row per distinct ``_id`` with a usable rating and a non-blank body."""
    docs = reviews.select("_id", "overall", "summary", "reviewText").dropDuplicates(["_id"])
    return docs.where(
        has_valid_rating() & F.col("reviewText").isNotNull() & ~F.col("reviewText").rlike(r"^\s*$")
    ).withColumn("text", F.concat_ws(" ", F.col("summary"), F.col("reviewText")))


def _median_class(probabilities: F.Column) -> F.Column:
    """The class at which the running sum of a row's ``probabilities`` reaches one half."""
    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("below"))

    def add(so_far, p):
        total = so_far["sum"] + p
        return F.struct(total.alias("sum"), (so_far["below"] + (total < 0.5).cast("int")).alias("below"))

    return F.aggregate(probabilities, start, add, lambda end: end["below"].cast("double"))


def rating_from_text(
    documents: DataFrame, held_out: F.Column, features: int = 1 << 16
) -> DataFrame:
    """Train on the documents outside ``held_out`` and predict a rating in [1, 5]
    for each held-out document.  Returns ``_id`` and ``predicted_rating``.

    Every step of the training reads the documents again, so they are taken apart once
    and stored as the term frequencies that the steps work on."""
    stars = F.least(F.greatest(F.round("overall"), F.lit(1.0)), F.lit(5.0)).alias("stars")
    tokenizer = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=_TOKEN_GAP, toLowercase=True)
    counter = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features)
    counted = counter.transform(tokenizer.transform(documents.select("_id", "text", stars, held_out.alias("held_out"))))
    labelled = scratch.written(counted.select("_id", "tf", "stars", "held_out"), "rated-terms")
    train = labelled.where("NOT held_out")
    test = labelled.where("held_out")
    pipeline = Pipeline(
        stages=[
            IDF(inputCol="tf", outputCol="features", minDocFreq=2),
            LogisticRegression(
                featuresCol="features", labelCol="stars", family="multinomial",
                regParam=0.02, elasticNetParam=0.0, maxIter=25,
            ),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(test)
    prediction = F.least(F.greatest(_median_class(vector_to_array("probability")), F.lit(1.0)), F.lit(5.0))
    return scored.select("_id", prediction.alias("predicted_rating"))
