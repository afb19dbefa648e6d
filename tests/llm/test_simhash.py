from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash

from revlens.llm.components import connected_components
from revlens.llm.simhash import close_fingerprints, drop_near_duplicates, simhash, simhash_components


def plain_simhash(text: str, size: int = 4) -> int:
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def smallest_reachable(links, nodes):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_simhash_equals_plain_version(prose):
    for text in ["", " \n", "One", "A b c d", "É é x Y", prose(1, 300), "same words " * 200]:
        assert simhash(text, 4) == plain_simhash(text)


def test_spark_hash_is_the_same(spark):
    text = "some words in a row"
    value = spark.createDataFrame([(text,)], "t string").selectExpr("xxhash64(t) AS h").first().h
    assert value % (1 << 64) == xxhash.xxh64_intdigest(text.encode(), 42)


@pytest.mark.parametrize("dense_bucket", [4096, 5])
def test_links_connect_what_brute_force_connects(spark, dense_bucket):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(40)]
    prints = set(centres)
    for c in centres[:8]:
        for _ in range(40):
            x = c
            for b in rng.sample(range(64), rng.randint(1, 5)):
                x ^= 1 << b
            prints.add(x)
    signed = [x - (1 << 64) if x >> 63 else x for x in prints]
    near = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) % (1 << 64)).bit_count() <= 4]
    links = close_fingerprints(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), 4, dense_bucket)
    found = [tuple(r) for r in links.collect()]
    assert all(((a ^ b) % (1 << 64)).bit_count() <= 4 for a, b in found)
    assert smallest_reachable(found, signed) == smallest_reachable(near, signed)
    if dense_bucket == 4096:
        assert {tuple(sorted(x)) for x in found} == {tuple(sorted(x)) for x in near}


def test_components_of_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, x) for x in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    got = dict(tuple(r) for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    nodes = {x for a, b in links if a != b for x in (a, b)}
    assert got == smallest_reachable(links, nodes)


def test_odd_rows_have_defined_groups(table, prose):
    text = prose(5, 200)
    rows = [(9, text), (4, text), (4, text), (7, None), (8, ""), (3, prose(6, 200)), (20, text + " end")]
    got = defaultdict(list)
    for r in simhash_components(table(rows)).collect():
        got[r.doc_id].append((r.fingerprint, r.component_id))
    assert len(got[4]) == 2 and got[4][0] == got[4][1]
    assert got[9][0][1] == got[4][0][1] == 4 and got[3][0][1] == 3
    assert got[7] == got[8] == [(0, 7)]
    kept = drop_near_duplicates(table(rows))
    assert kept.columns == table(rows).columns
    assert {3, 4, 7} <= {r.doc_id for r in kept.collect()} <= {3, 4, 7, 20}
    assert simhash_components(table([])).count() == 0
