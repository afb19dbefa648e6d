"""Star ratings of reviews that came without one, estimated from their words."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.words import words
from revlens.sources.tables import written

#: Weights that the words share; fixed, so the model's size doesn't grow with the reviews.
WEIGHTS = 1 << 18
#: Reviews that must hold a word before it is half trusted.
HALF_TRUSTED = 50
#: One review text in so many only tells how far the learned weights can be trusted as a whole.
CHECKED = 5
#: Estimate when no review has a rating.
MIDDLE = 3.0


def estimate_missing_ratings(reviews: DataFrame) -> DataFrame:
    """``reviewerID, asin, unixReviewTime, reviewText, estimated_rating`` of every review without a rating.

    A linear model gives each word of a summary or text a weight, learned from all
    rated reviews but a fifth. On that fifth the estimates are set against the ratings:
    where words tell nothing about ratings, the estimates shrink to the mean rating.
    Reviews without words get nearly the mean, and equal reviews equal estimates.
    """
    said = F.array_distinct(words(F.concat_ws(" ", "summary", "reviewText")))
    hashed = HashingTF(numFeatures=WEIGHTS, binary=True, inputCol="words", outputCol="features").transform(reviews.withColumn("words", said))
    missing = hashed.where(F.col("overall").isNull())
    # Texts are split into words once; every pass of the learner reads their hashes.
    stars = F.greatest(F.lit(1.0), F.least(F.lit(5.0), "overall")).alias("overall")
    rated = hashed.where(F.col("overall").isNotNull() & ~F.isnan("overall"))
    rated = written(rated.select("features", stars, F.pmod(F.xxhash64("words"), F.lit(CHECKED)).alias("part")), "rated-words")
    kept = ["reviewerID", "asin", "unixReviewTime", "reviewText"]

    n, mean = rated.agg(F.count(F.when(F.col("part") > 0, 1)), F.avg("overall")).first()
    if n == 0:
        return missing.select(*kept, F.lit(MIDDLE if mean is None else mean).alias("estimated_rating"))
    learner = LinearRegression(labelCol="overall", predictionCol="by_words", regParam=HALF_TRUSTED / n, standardization=False, maxIter=50, solver="l-bfgs")
    model = learner.fit(rated.where(F.col("part") > 0).select("features", "overall"))
    checked = model.transform(rated.where(F.col("part") == 0).select("features", "overall"))
    together, spread, middle = checked.agg(F.covar_pop("by_words", "overall"), F.var_pop("by_words"), F.avg("by_words")).first()
    trust = max(together / spread, 0.0) if spread else 0.0
    estimate = F.lit(mean) + F.lit(trust) * (F.col("by_words") - F.lit(middle or 0.0))
    return model.transform(missing).select(*kept, F.greatest(F.lit(1.0), F.least(F.lit(5.0), estimate)).alias("estimated_rating"))
