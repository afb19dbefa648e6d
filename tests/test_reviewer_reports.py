"""Reviewer reliability and category quantiles against plain Python."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from revlens.operators.quantiles import SHARES, price_and_length_quantiles
from revlens.operators.reliability import reviewer_reliability
from revlens.sources.tables import read_products, read_raw_reviews
from tests.helpers import norm


@pytest.fixture(params=["odd", "small"])
def data_dir(request, odd_dir, small_dir):
    return odd_dir if request.param == "odd" else small_dir


def test_reliability_solves_its_equations(spark, data_dir):
    reviews = read_raw_reviews(spark, data_dir)
    ratings = defaultdict(list)
    for r in {norm(tuple(r)): r for r in reviews.collect()}.values():
        if r.asin is not None and r.overall is not None and 1 <= r.overall <= 5:
            ratings[r.reviewerID, r.asin].append(r.overall)
    ratings = {k: sum(v) / len(v) for k, v in ratings.items()}
    weight = {u: 1.0 for u, _ in ratings}
    for _ in range(300):
        sums, far = defaultdict(lambda: [0.0, 0.0]), defaultdict(list)
        for (u, p), x in ratings.items():
            sums[p][0] += weight[u] * x
            sums[p][1] += weight[u]
        for (u, p), x in ratings.items():
            far[u].append((x - sums[p][0] / sums[p][1]) ** 2)
        weight = {u: 1 / math.sqrt(1 + sum(d) / len(d)) for u, d in far.items()}
    got = {r.reviewerID: r for r in reviewer_reliability(reviews).collect()}
    assert got.keys() == weight.keys()
    assert all(abs(r.reliability / weight[u] - 1) < 1e-4 and r.product_count == len(far[u]) for u, r in got.items())
    assert reviewer_reliability(reviews.limit(0)).count() == 0


def test_quantiles_keep_their_rank_error(spark, data_dir):
    reviews, products = read_raw_reviews(spark, data_dir), read_products(spark, data_dir)
    values, labels = defaultdict(list), defaultdict(list)
    for r in products.collect():
        own = [x for path in r.categories or [] for x in path or [] if x is not None]
        labels[r.asin] += own
        for x in own:
            if r.price is not None and not math.isnan(r.price):
                values[x, "price"].append(r.price)
    for r in reviews.select("asin", "reviewText").collect():
        for x in labels.get(r.asin, []) if r.reviewText is not None else []:
            values[x, "review_length"].append(len(r.reviewText))
    got = {(r.category, r.measure): r for r in price_and_length_quantiles(reviews, products).collect()}
    assert got.keys() == values.keys()
    for key, held in values.items():
        held.sort()
        assert got[key].value_count == len(held)
        for q, p in SHARES.items():
            x = got[key][q]
            assert x in held
            assert bisect_left(held, x) <= (p + 0.01) * len(held) and bisect_right(held, x) >= (p - 0.01) * len(held)
