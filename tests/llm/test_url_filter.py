from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from revlens.llm.url_filter import judge_urls, match_rules, train_url_filter

# Made up for the test.
RULES = [
    ("com", "/", "allow"), ("shop.com", "/en/", "block"), ("www.shop.com", "/en/", "allow"), ("net", "/es/", "block"), ("a.net", "/e", "allow"),
    ("net", "/es/", "allow"), ("x.org", "", "block"),
]
URLS = [
    None, "", "no address", "http://", "http://com/", "https://WWW.Shop.com/en/1", "https://m.shop.com/en/1", "https://eshop.com/en/1", "http://shop.com/en?x=/en/",
    "http://b.net/es/", "http://a.net/es/", "http://a.net/e", "http://net.es/net/es/", "http://x.org", "http://x.org?q", "http://y.x.org#top", "http://xx.org/",
    "a://b.com/c://shop.com/en/", "http://b.net/es/1?a=1&b=2#c", "http://b.net/es/1?a=1&b=2#c", "http://é.com/" + "9" * 20_000, "http://" + "a." * 3000 + "com/",
]


def plain(url):
    """Host, path, rule and verdict of an address, trying every rule."""
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if ("." + host).endswith("." + h) and path.startswith(p)]
    return host, path, *(max(fits)[2:] if fits else (None, None))


def tables(spark, urls):
    pages = spark.createDataFrame([(i, u, None, None) for i, u in enumerate(urls)], "page_id long, url string, verdict string, host string")
    return pages, spark.createDataFrame(RULES, "host string, path string, verdict string")


def test_rules_equal_a_plain_search(spark):
    pages, rules = tables(spark, URLS)
    got = Counter(tuple(r) for r in match_rules(pages.unionByName(pages.limit(3)), rules).select("page_id", "host", "path", "rule", "verdict").collect())
    want = Counter((i, *plain(u)) for i, u in enumerate(URLS)) + Counter((i, *plain(u)) for i, u in enumerate(URLS[:3]))
    assert got == want


def test_every_page_gets_a_verdict(spark):
    pages, rules = tables(spark, URLS)
    rows = judge_urls(pages, rules).collect()
    assert len(rows) == len(URLS) and {r.verdict for r in rows} == {"allow", "block"}
    assert all(r.verdict == plain(URLS[r.page_id])[3] for r in rows if r.rule)
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_addresses_to_block_are_told_on_held_out_ones(spark):
    # Made up for the test: bad addresses have many digits and parameters, or lie in one domain.
    rng = random.Random(1)

    def address(bad):
        name = "".join(rng.choices("abcdefgh", k=8))
        if bad and rng.random() < 0.3:
            return f"http://{name}.spam.example/{name}"
        return f"http://{name}.example/{name}" + (f"/{rng.randrange(10**12)}?a={rng.randrange(10**9)}&b=1&c=2" if bad else "/about")

    rows = [(address(i % 3 == 0), i % 3 == 0) for i in range(1500)]
    known = spark.createDataFrame(rows[:1000], "url string, block boolean")
    held_out = spark.createDataFrame(rows[1000:], "url string, block boolean")
    judged = train_url_filter(known).blocked(held_out)
    assert judged.where(F.col("block") == F.col("blocked")).count() >= 480
