"""Rings of reviewers and the importance of products against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from revlens.operators.co_purchases import co_purchase_importance
from revlens.operators.rings import WEEK, review_rings
from revlens.sources.tables import read_raw_products, read_reviews


def rings_by_all_pairs(rows):
    """Count every pair of reviewers over every product, then walk from partner to partner."""
    times = defaultdict(lambda: defaultdict(set))
    for reviewer, asin, time in rows:
        if asin is not None and time is not None:
            times[asin][reviewer].add(time)
    shared = defaultdict(int)
    for held in times.values():
        for a, b in combinations(sorted(held), 2):
            shared[a, b] += any(abs(x - y) <= WEEK for x in held[a] for y in held[b])
    partners = defaultdict(set)
    for (a, b), n in shared.items():
        if n >= 3:
            partners[a].add(b)
            partners[b].add(a)
    rings, seen = {}, set()
    for start in sorted(partners):
        ring, todo = set(), [start] if start not in seen else []
        while todo:
            if (x := todo.pop()) not in ring:
                ring.add(x)
                todo += partners[x]
        seen |= ring
        rings |= {x: (start, len(ring), len(partners[x])) for x in ring}
    return rings


def found_rings(reviews):
    return {r.reviewerID: (r.ring, r.ring_size, r.partner_count) for r in review_rings(reviews).collect()}


@pytest.mark.parametrize("seed", range(3))
def test_rings_equal_all_pairs(spark, seed):
    """One product has most of the reviews; some reviewers follow one another along a chain."""
    rng = random.Random(seed)
    rows = [(f"r{rng.randrange(60):02}", rng.choice(["hot", f"p{rng.randrange(25)}"]), rng.randrange(40) * WEEK // 4) for _ in range(900)]
    rows += [(f"c{n + side:02}", f"chain{n}-{k}", k * 50 * WEEK + side * WEEK) for n in range(20) for k in range(3) for side in (0, 1)]
    rows += [(f"near{side}", f"far{k}", side * (WEEK + 1)) for k in range(3) for side in (0, 1)]  # a second too far apart
    rows += rows[:30] + [("r01", None, 5), ("r01", "p1", None)]
    want = rings_by_all_pairs(rows)
    assert len({ring for ring, _, _ in want.values()}) > 1 and "near0" not in want
    assert found_rings(spark.createDataFrame(rows, "reviewerID string, asin string, unixReviewTime long")) == want


def test_rings_of_the_tables(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        reviews = read_reviews(spark, folder)
        assert found_rings(reviews) == rings_by_all_pairs(reviews.select("reviewerID", "asin", "unixReviewTime").collect())
    assert found_rings(reviews.limit(0)) == {}


def importance_by_iteration(rows):
    links, codes = defaultdict(set), set()
    for asin, related in rows:
        named = [x for name in ("also_bought", "bought_together") for x in (related and related[name]) or [] if x is not None]
        codes |= {asin, *named}
        links[asin] |= set(named) - {asin}
    sources = defaultdict(set)
    for asin, named in links.items():
        for x in named:
            sources[x].add(asin)
    value = dict.fromkeys(codes, 1 / len(codes)) if codes else {}
    for _ in range(200):
        unlinked = sum(v for x, v in value.items() if not links.get(x))
        value = {x: (0.15 + 0.85 * unlinked) / len(codes) + 0.85 * sum(value[s] / len(links[s]) for s in sources[x]) for x in codes}
    return {x: (len(sources[x]), v) for x, v in value.items()}


def test_importance_solves_its_equations(spark, small_dir, odd_dir):
    # Made up: two products that only link to each other, one that everything links to, one with no links.
    made_up = [("A", (["B", "B", None], None)), ("B", (["A"], ["A", "B"])), ("C", (["hub", "A"], [])), ("D", (["hub"], ["new"])), ("A", None), ("E", None)]
    schema = "asin string, related struct<also_bought: array<string>, bought_together: array<string>>"
    for products in (spark.createDataFrame(made_up, schema), read_raw_products(spark, small_dir), read_raw_products(spark, odd_dir)):
        want = importance_by_iteration(products.select("asin", "related").collect())
        got = {r.asin: r for r in co_purchase_importance(products).collect()}
        assert got.keys() == want.keys()
        assert all(got[x].linked_from == n and abs(got[x].importance / v - 1) < 1e-3 for x, (n, v) in want.items())
    assert co_purchase_importance(products.limit(0)).count() == 0
