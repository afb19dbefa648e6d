"""Lists of products for shop pages: best sellers, also reviewed, recommendations."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.best_fits import best_fits
from revlens.operators.shared_pairs import BLOCK, numbered, shared_pairs
from revlens.sources.tables import written

#: Ratings from which a review counts as liking the product.
LIKED = 4.0
#: Tastes that reviewers and products are described by.
TASTES = 16
#: How much more a liked product counts in learning than one that was not reviewed.
CONFIDENCE = 20.0
#: Groups in which codes are numbered, each by a task of its own.
NUMBERED_APART = 1024


def best_sellers(products: DataFrame, k: int = 5) -> DataFrame:
    """``category, position, asin, sales_rank``: the k products that sell best in each sales category.

    A product that several catalog rows rank in a category has its lowest rank.
    """
    ranked = (
        products.select(F.col("salesRank.category").alias("category"), "asin", F.col("salesRank.rank").alias("sales_rank"))
        .where(F.col("category").isNotNull() & F.col("asin").isNotNull() & F.col("sales_rank").isNotNull())
        .groupBy("category", "asin")
        .agg(F.min("sales_rank").alias("sales_rank"))
    )
    order = Window.partitionBy("category").orderBy("sales_rank", "asin")
    numbered = ranked.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    return numbered.select("category", "position", "asin", "sales_rank")


def best_seller_ratings(products: DataFrame, reviews: DataFrame, k: int = 5) -> DataFrame:
    """The best sellers of each sales category with their review counts and mean ratings.

    Reviews are totalled per product before the join; a best seller without
    reviews stays, with a count of 0.
    """
    rated = reviews.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_count"), F.avg("overall").alias("rating")
    )
    return best_sellers(products, k).join(rated, "asin", "left").select(
        "category", "position", "asin", "sales_rank", F.coalesce("review_count", F.lit(0)).alias("review_count"), "rating"
    )


def shared_reviewers(reviews: DataFrame, block: int = BLOCK, k: int | None = None) -> DataFrame:
    """``asin, other_asin, shared_reviewers`` for all products with a reviewer in common.

    Repeated reviews count once. Products are dealt into blocks of about ``block``
    reviewed products, and the pairs between two blocks are counted by one task, so that
    the pairs of very active reviewers are never shuffled. With ``k``, at least the k
    others are there that most of a product's reviewers share, the smaller code first.
    """
    reviewed = reviews.select("reviewerID", "asin").dropna().distinct()
    products = numbered(reviewed, "asin", "thing")
    held = reviewed.join(products, "asin").join(numbered(reviewed, "reviewerID", "held"), "reviewerID")
    held = written(held.select("thing", "held", F.lit(0).cast("long").alias("time")), "reviewed-products")
    other = products.select(F.col("asin").alias("other_asin"), F.col("thing").alias("other"))
    pairs = shared_pairs(held, most=k, block=block)
    if k is not None:  # Only the best of all blocks are given their codes.
        best = Window.partitionBy("thing").orderBy(F.desc("shared"), "other")
        pairs = pairs.withColumn("best", F.row_number().over(best)).where(F.col("best") <= k)
    return pairs.join(products, "thing").join(other, "other").select("asin", "other_asin", F.col("shared").alias("shared_reviewers"))


def also_reviewed(reviews: DataFrame, k: int = 5) -> DataFrame:
    """For each product, the k others that most of its reviewers also reviewed."""
    order = Window.partitionBy("asin").orderBy(F.desc("shared_reviewers"), "other_asin")
    return shared_reviewers(reviews, k=k).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _numbered(codes: DataFrame, column: str, number: str) -> DataFrame:
    """Each code with a small whole number of its own, as the factorisation wants them."""
    part = F.pmod(F.xxhash64(column), F.lit(NUMBERED_APART))
    place = F.row_number().over(Window.partitionBy("part").orderBy(column)) - 1
    numbered = codes.distinct().withColumn("part", part).withColumn(number, (place * NUMBERED_APART + F.col("part")).cast("int"))
    return written(numbered.drop("part"), f"numbered-{number}")


def recommend_products(reviews: DataFrame, k: int = 5) -> DataFrame:
    """``reviewerID, asin, score, rank``: up to k products that each reviewer has not reviewed yet.

    The table of who likes what (rates it ``LIKED`` or better) is factorised into a few
    tastes, learned by alternating least squares in time proportional to the likes. A
    product's score is how well its tastes fit the reviewer's; those are scored that can
    be among the reviewer's best. As many are ranked for a reviewer as they have
    reviewed and k more, so that k new ones are left if there are any. Products that
    one person likes say nothing about others, and reviewers who like no others get no rows.
    """
    liked = F.coalesce(F.col("overall") >= LIKED, F.lit(False))
    reviewed = reviews.select("reviewerID", "asin", liked.alias("liked")).dropna().groupBy("reviewerID", "asin").agg(F.max("liked").alias("liked"))
    reviewed = written(reviewed, "reviewed-products")
    likes = reviewed.where("liked")
    shared = likes.groupBy("asin").agg(F.count(F.lit(1)).alias("fans")).where(F.col("fans") > 1)
    likes = likes.join(shared, "asin", "left_semi")
    reviewers, products = _numbered(likes.select("reviewerID"), "reviewerID", "reviewer"), _numbered(likes.select("asin"), "asin", "product")
    if products.isEmpty():
        return reviewed.select("reviewerID", "asin", F.lit(0.0).alias("score"), F.lit(0).alias("rank")).where(F.lit(False))
    learner = ALS(rank=TASTES, implicitPrefs=True, alpha=CONFIDENCE, regParam=0.05, seed=1, userCol="reviewer", itemCol="product", ratingCol="liked")
    model = learner.fit(likes.join(reviewers, "reviewerID").join(products, "asin").select("reviewer", "product", F.lit(1.0).alias("liked")))

    most = reviewed.groupBy("reviewerID").agg((F.count(F.lit(1)) + k).alias("most")).join(reviewers, "reviewerID")
    tastes = model.userFactors.withColumnRenamed("id", "reviewer").join(most.select("reviewer", "most"), "reviewer")
    scored = best_fits(tastes, model.itemFactors).join(reviewers, "reviewer").join(products, "product")
    new = scored.select("reviewerID", "asin", "score").join(reviewed, ["reviewerID", "asin"], "left_anti")
    best = Window.partitionBy("reviewerID").orderBy(F.desc("score"), "asin")
    return new.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
