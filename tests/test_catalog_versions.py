"""Catalog history and reviews at their time against a plain replay of the messages, and the category tree."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from revlens.operators import messages as M
from revlens.plans import catalog
from revlens.sources.tables import read_messages, read_products
from tests.conftest import duck
from tests.helpers import assert_same, norm, rows_of


def replay(spark, data_dir):
    """Versions and reviews, found by applying one message after the other."""
    decoded = M.decode_envelopes(read_messages(spark, data_dir)).persist()
    times = {(r.partition, r.offset): r.timestamp for r in decoded.collect()}
    in_force = defaultdict(set)
    for r in read_products(spark, data_dir).collect():
        in_force[r.asin].add((norm(tuple(r)[1:]), None))
    products, reviews = defaultdict(dict), defaultdict(list)
    for r in sorted(M.message_products(decoded).collect(), key=lambda r: r.row_index):
        if r.asin is not None and not r.categories_bad:
            products[r.partition, r.offset][r.asin] = norm((r.title, r.price, r.categories))
    for r in M.message_reviews(decoded).collect():
        reviews[r.partition, r.offset].append(r)
    ended, met = [], []
    for time, place in sorted((t, p) for p, t in times.items()):
        for asin, values in products[place].items():
            if {v for v, _ in in_force[asin]} != {values}:
                ended += [(asin, *v, start, time) for v, start in in_force[asin]]
                in_force[asin] = {(values, time)}
        met += [(*norm(tuple(r)), *v, start) for r in reviews[place] if r.asin is not None for v, start in in_force.get(r.asin, ())]
    history = ended + [(asin, *v, start, None) for asin, versions in in_force.items() for v, start in versions]
    return Counter(history), Counter(met)


@pytest.mark.parametrize("which", ["odd", "small"])
def test_versions_equal_a_replay(spark, odd_dir, small_dir, which):
    data_dir = odd_dir if which == "odd" else small_dir
    history, met = replay(spark, data_dir)
    assert rows_of(catalog.catalog_history(spark, data_dir)) == history
    assert rows_of(catalog.reviews_with_catalog_at_time(spark, data_dir)) == met


@pytest.mark.parametrize("which", ["odd", "small"])
def test_tree_equals_sql(spark, odd_dir, small_dir, which):
    data_dir = odd_dir if which == "odd" else small_dir
    assert_same(catalog.category_tree_ratings(spark, data_dir), duck(data_dir), catalog.CATEGORY_TREE_RATINGS_SQL)
