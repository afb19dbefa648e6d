"""Monthly category statistics, rankings and the top categories per month.

Reviews are aggregated per product and month *before* they meet the catalog.
Partial aggregation then collapses a heavily reviewed product inside each scan
task, so neither the join nor the final aggregation sees a hot key, and the
join multiplies a few rows per product and month instead of every review.
Counts and rating sums are additive, so the result equals aggregating the
many-to-many join row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.dates import text_date, utc_date, utc_month, utc_year

from revlens.operators.labels import first_path_product_labels, product_labels

MONTH_KEYS = ["year", "month"]
GROUP_KEYS = ["year", "month", "category"]
ORDERS = ("most", "least")


def dated_by_epoch(reviews: DataFrame) -> DataFrame:
    """Reviews with the UTC ``year`` and ``month`` of ``unixReviewTime``; undated rows dropped."""
    return reviews.where(F.col("unixReviewTime").isNotNull() & utc_date("unixReviewTime").isNotNull()).withColumns(
        {"year": utc_year("unixReviewTime"), "month": utc_month("unixReviewTime")}
    )


def dated_by_text(reviews: DataFrame) -> DataFrame:
    """Reviews with ``year`` and ``month`` of their date text; rows without one dropped."""
    day = text_date("reviewTime")
    return (
        reviews.withColumn("_day", day)
        .where(F.col("_day").isNotNull())
        .withColumns({"year": F.year("_day").cast("int"), "month": F.month("_day").cast("int")})
        .drop("_day")
    )


def product_month_totals(dated: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Per product and group keys: rows, rated rows and the rating sum."""
    keys = MONTH_KEYS if keys is None else keys
    return (
        dated.where(F.col("asin").isNotNull())
        .groupBy("asin", *keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count("overall").alias("rated"),
            F.sum("overall").alias("total"),
        )
    )


def category_totals(totals: DataFrame, labels: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Join product totals to label arrays and sum them per keys and category."""
    keys = MONTH_KEYS if keys is None else keys
    return (
        totals.join(labels, "asin")
        .select(*keys, F.explode("labels").alias("category"), "n", "rated", "total")
        .groupBy(*keys, "category")
        .agg(
            F.sum("n").alias("review_count"),
            F.sum("rated").alias("rated"),
            F.sum("total").alias("total"),
        )
    )


def mean_rating(total: Column | str = "total", rated: Column | str = "rated") -> Column:
    """Unrounded mean of non-null ratings; null when none is rated."""
    total = F.col(total) if isinstance(total, str) else total
    rated = F.col(rated) if isinstance(rated, str) else rated
    return F.when(rated > 0, total / rated)


def monthly_category_ratings(dated: DataFrame, labels: DataFrame) -> DataFrame:
    """``year, month, category, review_count, rating`` for every group, null label included."""
    return category_totals(product_month_totals(dated), labels).select(
        *GROUP_KEYS, "review_count", mean_rating().alias("rating")
    )


def rank_order(order: str, count_col: str = "review_count") -> list[Column]:
    """Sort order inside a month: by count, then category by code point, null last."""
    if order not in ORDERS:
        raise ValueError(f"order must be one of {ORDERS}, got {order!r}")
    by_count = F.col(count_col).desc() if order == "most" else F.col(count_col).asc()
    return [by_count, F.col("category").asc_nulls_last()]


def number_categories(stats: DataFrame, order: str = "most", name: str = "rank",
                      partition: list[str] | None = None) -> DataFrame:
    """Number each month's groups from 1; numbers are consecutive and never shared."""
    partition = MONTH_KEYS if partition is None else partition
    window = Window.partitionBy(*partition).orderBy(*rank_order(order))
    return stats.withColumn(name, F.row_number().over(window))


def top_categories(stats: DataFrame, k: int = 5, order: str = "most",
                   partition: list[str] | None = None) -> DataFrame:
    """Keep numbers 1 to k, then drop the null category, which still used a number.

    ``row_number() <= k`` is planned as a per-partition group limit before the
    shuffle, so only k rows per month and task cross the network.
    """
    ranked = number_categories(stats, order, partition=partition)
    return ranked.where(F.col("rank") <= F.lit(k)).where(F.col("category").isNotNull())


TOP_COLUMNS = ["year", "month", "category", "review_count", "rating", "rank"]


def sorted_by_month(top: DataFrame) -> DataFrame:
    """A report's rows in month order, by rank within a month.

    The sort runs on the final result only (k rows per month), never on the
    rows that feed it.
    """
    return top.orderBy("year", "month", "rank")


def top_category_ratings(reviews: DataFrame, products: DataFrame, k: int = 5,
                         order: str = "most", month_source: str = "epoch",
                         first_path_only: bool = False) -> DataFrame:
    """Each month's k most (or least) reviewed categories with counts and mean ratings.

    ``month_source`` is ``epoch`` (UTC month of ``unixReviewTime``) or ``text``
    (month of the ``reviewTime`` text). ``first_path_only`` limits a product's
    labels to its first category path.
    """
    dated = dated_by_epoch(reviews) if month_source == "epoch" else dated_by_text(reviews)
    labels = first_path_product_labels(products) if first_path_only else product_labels(products)
    stats = monthly_category_ratings(dated, labels)
    return top_categories(stats, k, order).select(*TOP_COLUMNS)


def category_rating_trend(stats: DataFrame) -> DataFrame:
    """Each category's month against the category's previous month with reviews.

    The window runs over one row per category and month (never over reviews),
    so a partition holds at most the number of months in the data.
    """
    by_category = Window.partitionBy("category").orderBy("year", "month")
    previous = {
        "prev_year": F.lag("year").over(by_category),
        "prev_month": F.lag("month").over(by_category),
        "prev_review_count": F.lag("review_count").over(by_category),
        "prev_rating": F.lag("rating").over(by_category),
    }
    return (
        stats.where(F.col("category").isNotNull())
        .withColumns(previous)
        .select(
            *GROUP_KEYS, "review_count", "rating", "prev_year", "prev_month",
            (F.col("review_count") - F.col("prev_review_count")).alias("review_count_change"),
            (F.col("rating") - F.col("prev_rating")).alias("rating_change"),
        )
    )
