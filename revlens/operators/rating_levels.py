"""Periods in which a category's ratings keep one level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators import ratings as R
from revlens.operators.labels import product_labels

#: What one more period costs, in squared stars times reviews.
PENALTY = 10.0
#: Costs this close count as equal.
EQUAL = 1e-6


def steady_periods(n: np.ndarray, total: np.ndarray, penalty: float = PENALTY) -> list[int]:
    """First months of the cheapest division of a series into periods.

    ``n`` and ``total`` are each month's reviews and the sum of their ratings. A
    period costs ``penalty`` and, for each month, its reviews times the squared
    difference between its mean and the period's. Of equally cheap divisions the
    one with fewest periods wins, then the one whose last period starts first, then
    the one before it. Starts that could not win even if a later period were free are
    no longer tried (pruned exact linear time), so long series cost little more than short ones.
    """
    counts, sums = np.append(0, np.cumsum(n)), np.append(0, np.cumsum(total))
    squares = np.append(0, np.cumsum(total * total / n))
    best, periods, before = np.zeros(len(n) + 1), np.zeros(len(n) + 1, int), np.zeros(len(n) + 1, int)
    best[0] = -penalty
    starts = np.zeros(1, int)
    for end in range(1, len(n) + 1):
        spread = squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (counts[end] - counts[starts])
        cost = best[starts] + spread + penalty
        near = starts[cost <= cost.min() + EQUAL]
        start = near[np.lexsort((near, periods[near]))[0]]
        best[end], periods[end], before[end] = cost.min(), periods[start] + 1, start
        starts = np.append(starts[cost - penalty <= best[end] + EQUAL * len(n)], end)
    firsts, end = [], len(n)
    while end:
        end = int(before[end])
        firsts.append(end)
    return firsts[::-1]


def rating_level_changes(reviews: DataFrame, products: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """The periods of steady rating that fit each category's months best.

    Returns ``category, first_month, last_month, review_count, rating``; months are
    written ``yyyy-MM``. Only ratings from 1 to 5 of non-null categories count, and
    repeated rows count again. Reviews are totalled per product and month before they
    meet the labels, so one category's group holds a row a month, however many its reviews.
    """
    rated = R.dated_by_epoch(reviews.where(F.col("overall").between(1.0, 5.0)))
    months = R.category_totals(R.product_month_totals(rated), product_labels(products)).where(F.col("category").isNotNull())

    def divide(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(["year", "month"])
        firsts = steady_periods(series["review_count"].to_numpy(float), series["total"].to_numpy(), penalty)
        sums = np.add.reduceat(series[["review_count", "total"]].to_numpy(), firsts)
        names = [f"{y:04d}-{m:02d}" for y, m in zip(series["year"], series["month"])]
        lasts = [*(f - 1 for f in firsts[1:]), len(series) - 1]
        return pd.DataFrame({
            "category": series["category"].iloc[0], "first_month": [names[i] for i in firsts], "last_month": [names[i] for i in lasts],
            "review_count": sums[:, 0].astype("int64"), "rating": sums[:, 1] / sums[:, 0],
        })

    return months.select("category", *R.MONTH_KEYS, "review_count", "total").groupBy("category").applyInPandas(
        divide, "category string, first_month string, last_month string, review_count long, rating double"
    )
