"""Product lists, the refreshed catalog, and ratings over files and messages together."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from revlens.operators import messages as M
from revlens.operators.product_lists import recommend_products
from revlens.plans import product_lists, streams
from revlens.plans.messages import DECODE_MESSAGE_REVIEWS_SQL
from revlens.plans.ratings import TOP_CATEGORY_RATINGS_SQL
from revlens.sources.tables import read_messages, read_products
from revlens.sources.topic import Topic
from revlens.streaming.catalog import CatalogRefresh, seed_catalog
from revlens.streaming.common import AVAILABLE_NOW, run_to_end
from tests.conftest import duck
from tests.helpers import assert_same, rows_of

LISTS = [
    (product_lists.best_seller_ratings, product_lists.BEST_SELLER_RATINGS_SQL),
    (product_lists.also_reviewed_products, product_lists.ALSO_REVIEWED_PRODUCTS_SQL),
    (streams.stream_product_ratings, streams.PRODUCT_RATINGS_SQL),
]


@pytest.mark.parametrize("job,sql", LISTS, ids=[c[0].__name__ for c in LISTS])
def test_product_jobs_match_sql(spark, small_dir, odd_dir, job, sql):
    for folder in (small_dir, odd_dir):
        assert_same(job(spark, folder), duck(folder), sql)


def newest_catalog(spark, folder):
    """The refreshed catalog by a plain loop over all product rows in topic order."""
    messages = read_messages(spark, folder)
    times = {(r.partition, r.offset): r.timestamp for r in messages.collect()}
    rows = M.message_products(M.decode_envelopes(messages)).collect()
    newest = {}
    for r in sorted(rows, key=lambda r: (times[r.partition, r.offset], r.partition, r.offset, r.row_index)):
        if r.asin is not None and not r.categories_bad:
            newest[r.asin] = (r.asin, r.title, r.price, r.categories)
    first = read_products(spark, folder)
    kept = [tuple(r) for r in first.collect() if r.asin not in newest]
    return spark.createDataFrame(kept + list(newest.values()), first.schema)


def test_catalog_takes_the_newest_versions_in_any_order_of_batches(spark, odd_dir, scratch_dir):
    expected = rows_of(newest_catalog(spark, odd_dir))
    assert rows_of(streams.stream_catalog_refresh(spark, odd_dir)) == expected
    read_messages(spark, odd_dir).repartition(3).write.parquet(f"{scratch_dir}/topic")
    catalog = seed_catalog(spark, read_products(spark, odd_dir), f"{scratch_dir}/catalog")
    for checkpoint in ("first", "again"):  # a lost checkpoint replays every message
        job = CatalogRefresh(catalog, f"{scratch_dir}/quarantine", f"{scratch_dir}/{checkpoint}")
        run_to_end(job.start(spark, Topic.captured(f"{scratch_dir}/topic"), AVAILABLE_NOW, max_per_trigger=1))
        assert rows_of(job.read(spark)) == expected


def test_combined_ratings_count_each_review_once(spark, odd_dir):
    con = duck(odd_dir)
    columns = "reviewerID, asin, overall, unixReviewTime, reviewTime"
    con.execute(f"CREATE TABLE history AS SELECT {columns} FROM reviews UNION SELECT {columns} FROM ({DECODE_MESSAGE_REVIEWS_SQL})")
    catalog = newest_catalog(spark, odd_dir).toArrow()
    con.execute("CREATE OR REPLACE VIEW reviews AS SELECT * FROM history")
    con.execute("DROP VIEW products")
    con.register("products", catalog)
    assert_same(streams.combined_ratings_job(spark, odd_dir), con, TOP_CATEGORY_RATINGS_SQL)


def test_recommendations_follow_shared_taste(spark):
    # Two made-up groups of readers; each reader has yet to review one of their group's four books.
    books = {"sea": ["S1", "S2", "S3", "S4"], "war": ["W1", "W2", "W3", "W4"]}
    missing = {f"{group}{n}": codes[n % 4] for group, codes in books.items() for n in range(12)}
    rows = [(who, code, 5.0) for who, gap in missing.items() for code in books[who[:3]] if code != gap]
    rows += [("sea0", "W1", 1.0), ("odd", "X", 5.0), ("odd", None, 5.0), ("none", "S1", None)]
    found = recommend_products(spark.createDataFrame(rows, "reviewerID string, asin string, overall double")).collect()
    assert {r.reviewerID: r.asin for r in found if r["rank"] == 1} == missing
    assert not {(r.reviewerID, r.asin) for r in found} & {r[:2] for r in rows}


def test_recommendations_reach_beyond_what_was_reviewed(spark):
    # Made up: 30 books that the same people like best together, all reviewed by "avid", and one further book.
    books = [f"B{n:02}" for n in range(30)]
    rows = [(f"fan{n}", code, 5.0) for n in range(6) for code in books] + [("avid", code, 5.0) for code in books]
    rows += [("fan0", "Z", 5.0), ("other", "Z", 5.0)]
    found = recommend_products(spark.createDataFrame(rows, "reviewerID string, asin string, overall double")).collect()
    assert [r.asin for r in found if r.reviewerID == "avid"] == ["Z"]


def test_recommendations_find_hidden_likes_more_often_than_best_sellers(spark):
    """One liked product of each reader is hidden; made-up readers mostly like books of their own genre."""
    rng = random.Random(5)
    rows, hidden = [], {}
    for n in range(600):
        own = [f"g{n % 12}-{b}" for b in rng.sample(range(20), 8)] + [f"g{rng.randrange(12)}-{rng.randrange(20)}", "everyone"]
        own = list(dict.fromkeys(own))
        hidden[f"r{n}"] = own.pop(0)
        rows += [(f"r{n}", code, 5.0) for code in own]
    found = recommend_products(spark.createDataFrame(rows, "reviewerID string, asin string, overall double")).collect()
    hits = sum(hidden[r.reviewerID] == r.asin for r in found)
    sold = [code for code, _ in Counter(code for _, code, _ in rows).most_common()]
    held = {r[:2] for r in rows}
    best_sellers = sum(code in [x for x in sold if (who, x) not in held][:5] for who, code in hidden.items())
    assert len(found) == 5 * len(hidden) and hits > 3 * best_sellers and hits > len(hidden) / 4
