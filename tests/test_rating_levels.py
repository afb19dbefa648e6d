"""Divisions into steady periods against trying all of them."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import numpy as np

from revlens.functions.dates import utc_date
from revlens.operators.labels import review_category_rows
from revlens.operators.rating_levels import EQUAL, PENALTY, rating_level_changes, steady_periods
from revlens.sources.tables import read_products, read_reviews
from tests.fixtures import frames


def cost(n, total, firsts):
    ends = [*firsts[1:], len(n)]
    means = total / n
    return sum(PENALTY + sum(n[a:b] * (means[a:b] - total[a:b].sum() / n[a:b].sum()) ** 2) for a, b in zip(firsts, ends))


def test_periods_equal_trying_all():
    rng = random.Random(1)
    for _ in range(150):
        size = rng.randint(1, 9)
        n = np.array([rng.choice([1, 5, 20, 60]) for _ in range(size)], float)
        total = np.array([x * rng.choice([1, 2, 3, 4.5, 5]) for x in n])
        divisions = [[0, *rest] for k in range(size) for rest in combinations(range(1, size), k)]
        least = min(cost(n, total, d) for d in divisions)
        want = min((d for d in divisions if cost(n, total, d) <= least + EQUAL), key=lambda d: (len(d), d[::-1]))
        assert steady_periods(n, total) == want


def test_equally_cheap_divisions():
    # The middle month may join either side at the same cost: the last period starts first.
    assert steady_periods(np.array([30.0, 2, 30]), np.array([30.0, 6, 150])) == [0, 1]


def test_every_category_is_divided(spark, small_dir):
    rows = review_category_rows(read_reviews(spark, small_dir), read_products(spark, small_dir)).where("category is not null and overall between 1 and 5")
    months = defaultdict(lambda: defaultdict(list))
    for r in rows.select("category", utc_date("unixReviewTime").alias("day"), "overall").dropna().collect():
        months[r.category][f"{r.day:%Y-%m}"].append(r.overall)
    found = defaultdict(list)
    for r in rating_level_changes(read_reviews(spark, small_dir), read_products(spark, small_dir)).collect():
        found[r.category].append(r)
    assert found.keys() == months.keys()
    for category, periods in found.items():
        names = sorted(months[category])
        periods.sort(key=lambda r: r.first_month)
        at = 0
        for r in periods:
            end = names.index(r.last_month) + 1
            ratings = [x for m in names[at:end] for x in months[category][m]]
            assert (r.first_month, r.review_count) == (names[at], len(ratings)) and abs(r.rating - sum(ratings) / len(ratings)) < 1e-9
            at = end
        assert at == len(names)
    reviews, products, _ = frames(spark)
    assert rating_level_changes(reviews.limit(0), products).count() == 0
