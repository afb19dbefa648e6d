"""Products with reviewers in common, counted in plain Python."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import pytest

from revlens.operators.product_lists import shared_reviewers


@pytest.mark.parametrize("block", [3, 1000])
def test_shared_reviewers_equal_all_pairs(spark, block):
    """One reviewer has most products; blocks of any size give the same pairs."""
    rng = random.Random(1)
    rows = [("busy", f"p{i}") for i in range(60)] + [(f"r{rng.randrange(30)}", f"p{rng.randrange(60)}") for _ in range(200)]
    rows += rows[:20] + [("busy", None), (None, "p1")]
    products = {}
    for reviewer, asin in rows:
        if reviewer and asin:
            products.setdefault(reviewer, set()).add(asin)
    want = Counter(pair for held in products.values() for pair in permutations(held, 2))
    found = shared_reviewers(spark.createDataFrame(rows, "reviewerID string, asin string"), block)
    assert {(r.asin, r.other_asin): r.shared_reviewers for r in found.collect()} == want


def test_best_shared_products_of_many_blocks(spark):
    """The k best are the same from many blocks as from all pairs; equal counts go by code."""
    rng = random.Random(2)
    reviews = spark.createDataFrame([(f"r{rng.randrange(40)}", f"p{rng.randrange(50)}") for _ in range(500)], "reviewerID string, asin string")
    key = lambda r: (-r.shared_reviewers, r.other_asin)
    want = {}
    for r in shared_reviewers(reviews).collect():
        want.setdefault(r.asin, []).append(r)
    found = {}
    for r in shared_reviewers(reviews, block=40, k=2).collect():
        found.setdefault(r.asin, []).append(r)
    assert {p: sorted(rows, key=key) for p, rows in found.items()} == {p: sorted(rows, key=key)[:2] for p, rows in want.items()}
