"""The best products of each reviewer against scoring every product."""

from __future__ import annotations

import numpy as np
import pytest

from revlens.operators.best_fits import best_fits, meeting_blocks


@pytest.fixture(scope="module")
def tastes(spark):
    """Reviewers and products with made-up tastes; few products have long ones."""
    rng = np.random.default_rng(1)
    reviewers = rng.normal(size=(150, 4)).astype("f4")
    products = (rng.normal(size=(400, 4)) / np.arange(1, 401)[:, None]).astype("f4")
    reviewers[0] = 0
    most = [3 + i % 5 for i in range(149)] + [90]
    left = [(i, x.tolist(), n) for i, (x, n) in enumerate(zip(reviewers, most))]
    right = [(i, x.tolist()) for i, x in enumerate(products)]
    tables = spark.createDataFrame(left, "reviewer int, features array<float>, most long"), spark.createDataFrame(right, "id int, features array<float>")
    return *tables, reviewers @ products.T, most


@pytest.mark.parametrize("block", [20, 1000])
def test_best_fits_equal_scoring_all(tastes, block):
    reviewers, products, scores, most = tastes
    found = {}
    for r in best_fits(reviewers, products, block).collect():
        assert r.score == pytest.approx(scores[r.reviewer, r.product], abs=1e-5)
        found.setdefault(r.reviewer, set()).add(r.product)
    for reviewer in range(1, len(most)):
        assert found[reviewer] >= set(np.argsort(-scores[reviewer])[: most[reviewer]].tolist())
    assert len(found[0]) >= most[0]


def test_most_products_are_never_scored(tastes):
    """Cost must not grow with reviewers times products."""
    reviewers, products, *_ = tastes
    met = meeting_blocks(reviewers.where("reviewer > 0 and most < 90"), products, 20)
    assert met.count() < 0.5 * (150 / 20) * (400 / 20)
