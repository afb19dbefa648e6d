"""How prices and review lengths spread in each category, from mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.categories import all_labels
from revlens.operators.labels import product_labels

SHARES = {"q10": 0.1, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q90": 0.9, "q99": 0.99}
#: Size of a sketch: its quantiles then lie within about 0.3 % of all values from their shares.
SIZE = 1000


def price_and_length_quantiles(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Quantiles of product prices and review lengths: ``category, measure, value_count, q10 ... q99``.

    ``measure`` is ``price`` (of catalog rows; null and NaN are no price) or
    ``review_length`` (characters of a review's text; an empty one has 0). Repeated
    rows and labels weigh again, and the null category is left out. Review lengths
    are sketched per product where they are read, so what meets the labels is one
    small sketch a product, never its reviews.
    """
    prices = (
        products.where(F.col("asin").isNotNull() & F.col("price").isNotNull() & ~F.isnan("price"))
        .select(F.explode(all_labels("categories")).alias("category"), "price")
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("value_count"), F.kll_sketch_agg_double("price", F.lit(SIZE)).alias("sketch"))
    )
    lengths = (
        reviews.select("asin", F.char_length("reviewText").cast("double").alias("length")).dropna()
        .groupBy("asin")
        .agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double("length", F.lit(SIZE)).alias("sketch"))
        .join(product_labels(products), "asin")
        .select(F.explode("labels").alias("category"), "n", "sketch")
        .groupBy("category")
        .agg(F.sum("n").alias("value_count"), F.kll_merge_agg_double("sketch", F.lit(SIZE)).alias("sketch"))
    )
    both = prices.withColumn("measure", F.lit("price")).unionByName(lengths.withColumn("measure", F.lit("review_length")))
    return both.where(F.col("category").isNotNull()).select(
        "category", "measure", "value_count", *[F.kll_sketch_get_quantile_double("sketch", F.lit(p)).alias(q) for q, p in SHARES.items()]
    )
