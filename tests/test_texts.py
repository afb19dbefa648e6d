"""Catalog matches and category phrases against comparing everything in plain Python."""

from __future__ import annotations

import random
import unicodedata
from itertools import combinations

import pytest

from revlens.operators.catalog_matches import catalog_matches, meeting_titles
from revlens.sources.schemas import PRODUCT_SCHEMA
from revlens.sources.tables import read_products
from tests.helpers import norm


def words(text):
    kept = "".join(c if unicodedata.category(c)[0] in "LM" or unicodedata.category(c) == "Nd" else " " for c in (text or "").lower())
    return kept.split()


def matches(rows):
    best = {}
    titles = {(r[0], frozenset(words(r[1]))) for r in rows if r[0] is not None and words(r[1])}
    for (a, x), (b, y) in combinations(sorted(titles, key=lambda t: t[0]), 2):
        if a != b and 5 * len(x & y) >= 4 * len(x | y):
            best[a, b] = max(best.get((a, b), 0), len(x & y) / len(x | y))
    return best


def test_matches_equal_comparing_all_titles(spark, odd_dir):
    # Made up for the test: one title under many codes, titles a word apart, and titles without words.
    base = "Red steel garden hose with brass nozzle and wall mount"
    rows = [(f"a{i}", base.upper() + "!" * i) for i in range(12)] + [("b1", base + " new"), ("b2", base.replace("Red ", "")), ("b3", base[:20])]
    rows += [("c1", None), ("c2", " - "), ("c3", "Hose"), ("c4", "hose."), ("c4", "Étui ２ x"), ("c5", "x étui ２"), ("a1", "Hose")]
    made = spark.createDataFrame([(a, t, None, None) for a, t in rows], PRODUCT_SCHEMA)
    for products in (made, read_products(spark, odd_dir)):
        got = {(r.asin, r.other_asin): r.similarity for r in catalog_matches(products).collect()}
        want = matches([(r.asin, r.title) for r in products.collect()])
        assert got == pytest.approx(want)
    assert catalog_matches(made.limit(0)).count() == 0


def test_matches_of_titles_of_any_length(spark):
    """Short and long titles are looked up differently, and must meet across the limit too."""
    rng = random.Random(1)
    rows = []
    for i, n in enumerate([*range(1, 50), 120] * 2):
        title = [f"w{x}" for x in rng.sample(range(200), n)]
        changed = [w for w in title if rng.random() > 0.12] + [f"v{x}" for x in range(rng.randrange(1 + n // 12))]
        rows += [(f"a{i}", " ".join(title), None, None), (f"b{i}", " ".join(changed), None, None)]
    want = matches([r[:2] for r in rows])
    assert len(want) > 40
    got = catalog_matches(spark.createDataFrame(rows, PRODUCT_SCHEMA)).collect()
    assert {(r.asin, r.other_asin): r.similarity for r in got} == pytest.approx(want) and len(got) == len(want)


def test_titles_with_one_common_word_do_not_meet(spark):
    """What is compared must not grow with the square of the titles that hold a word."""
    ranked = [(i, [(300, "case")] + [(400, f"{x}{i % m}") for x, m in zip("abcd", (7, 11, 13, 17))]) for i in range(300)]
    assert meeting_titles(spark.createDataFrame(ranked, "id long, ranked array<struct<uses: long, word: string>>")).count() < 3000
