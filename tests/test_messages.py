"""Envelope decoding against a plain-Python decoder, packing, and the message stream jobs."""

from __future__ import annotations

import ast
import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revlens.operators import messages as M
from revlens.sources.schemas import MESSAGE_SCHEMA, PRODUCT_SCHEMA, RATING_SCHEMA, REVIEW_SCHEMA
from revlens.sources.store import Store
from revlens.sources.tables import read_messages, read_products, read_reviews
from revlens.sources.topic import Topic
from revlens.streaming.common import AVAILABLE_NOW, run_to_end
from revlens.streaming.message_ratings import MessageRatingsJob
from tests.helpers import norm

# --- a plain-Python statement of the decoding rules -------------------------


def _table(text):
    try:
        payload = json.loads(text)
    except ValueError:
        return None
    if isinstance(payload, dict) and isinstance(payload.get("columns"), list) \
            and isinstance(payload.get("data"), list) \
            and all(isinstance(r, list) and len(r) == len(payload["columns"]) for r in payload["data"]):
        cols = payload["columns"]
        return [{c: row[i] for i, c in reversed(list(enumerate(cols)))} for row in payload["data"]]
    if isinstance(payload, list) and all(isinstance(r, dict) for r in payload):
        return payload
    return None


def _number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def _string(v):
    return v if isinstance(v, str) else None


def _code(v):
    if isinstance(v, str):
        return v
    if _number(v) and float(v).is_integer():
        return str(int(v))
    return None


def _whole(v):
    return int(v) if _number(v) and float(v).is_integer() else None


def _categories(v):
    if v is None:
        return None, False
    if not isinstance(v, str):
        return None, True
    if v.strip() == "nan":
        return None, False
    try:
        value = ast.literal_eval(v.strip())
    except (ValueError, SyntaxError):
        return None, True
    ok = isinstance(value, list) and all(
        p is None or (isinstance(p, list) and all(x is None or isinstance(x, str) for x in p)) for p in value
    )
    return (value, False) if ok else (None, True)


def decode_value(value):
    """(reason, review rows, product rows) of one message value."""
    if value is None:
        return "null_value", [], []
    try:
        env = json.loads(value)
    except ValueError:
        return "bad_envelope", [], []
    if not isinstance(env, dict) or not isinstance(env.get("metadata"), str) \
            or not isinstance(env.get("review"), str):
        return "bad_envelope", [], []
    reviews, products = _table(env["review"]), _table(env["metadata"])
    if reviews is None:
        return "bad_review", [], []
    if products is None:
        return "bad_metadata", [], []
    review_rows = [
        (i, _string(r.get("reviewerID")), _code(r.get("asin")),
         float(r["overall"]) if _number(r.get("overall")) else None,
         _whole(r.get("unixReviewTime")), _string(r.get("reviewTime")))
        for i, r in enumerate(reviews)
    ]
    product_rows = []
    for i, p in enumerate(products):
        cats, bad = _categories(p.get("categories"))
        product_rows.append((i, _code(p.get("asin")), _string(p.get("title")),
                             float(p["price"]) if _number(p.get("price")) else None, cats, bad))
    return None, review_rows, product_rows


def _expected(messages):
    reasons, reviews, products = Counter(), Counter(), Counter()
    for m in messages.collect():
        reason, rs, ps = decode_value(m.value)
        if reason:
            reasons[(m.partition, m.offset, reason)] += 1
        for r in rs:
            reviews[norm((m.partition, m.offset, *r))] += 1
        for p in ps:
            products[norm((m.partition, m.offset, *p))] += 1
    return reasons, reviews, products


@pytest.mark.parametrize("which", ["odd", "small"])
def test_decoding_matches_plain_python(spark, odd_dir, small_dir, which):
    data_dir = odd_dir if which == "odd" else small_dir
    messages = read_messages(spark, data_dir)
    reasons, reviews, products = _expected(messages)
    decoded = M.decode_envelopes(messages)
    got_reasons = Counter((r.partition, r.offset, r.reason) for r in M.malformed_messages(decoded).collect())
    got_reviews = Counter(norm(tuple(r)) for r in M.message_reviews(decoded).collect())
    got_products = Counter(norm(tuple(r)) for r in M.message_products(decoded).collect())
    assert got_reasons == reasons
    assert got_reviews == reviews
    assert got_products == products


def _messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def test_decoding_edge_cases(spark):
    # Made-up message values covering each reason and each cell type.
    t = dt.datetime(2014, 7, 24, 12, 0, 0)
    good_review = json.dumps({"columns": ["Unnamed: 0", "asin", "overall", "unixReviewTime", "extra"],
                              "data": [[0, 486, 5, 1404950400.0, "x"], [1, "0042", "5.0", 1.5, None]]})
    records = json.dumps([{"asin": "0001", "reviewerID": "R1", "overall": 4.0}])
    meta = json.dumps({"columns": ["asin", "categories"], "data": [["0001", "nan"], ["0002", None],
                                                                  ["0003", "[['Books', \"Kid's\"], None, [None]]"],
                                                                  ["0004", "[['Bo"], ["0005", 7]]})
    rows = [
        (0, 1, t, None, None),
        (0, 2, t, None, '{"metadata": "x", "review": '),
        (0, 3, t, None, json.dumps({"metadata": meta, "review": 5})),
        (0, 4, t, None, json.dumps({"metadata": meta, "review": json.dumps({"columns": ["a"], "data": [[1, 2]]})})),
        (0, 5, t, None, json.dumps({"metadata": "[1]", "review": good_review})),
        (0, 6, t, None, json.dumps({"metadata": meta, "review": good_review})),
        (0, 7, t, None, json.dumps({"metadata": "[]", "review": records})),
    ]
    messages = _messages(spark, rows)
    reasons, reviews, products = _expected(messages)
    assert sorted(r for _, _, r in reasons) == ["bad_envelope", "bad_envelope", "bad_metadata", "bad_review",
                                                "null_value"]
    decoded = M.decode_envelopes(messages)
    assert Counter(norm(tuple(r)) for r in M.message_reviews(decoded).collect()) == reviews
    assert Counter(norm(tuple(r)) for r in M.message_products(decoded).collect()) == products
    by_asin = {r.asin: (r.unixReviewTime, r.overall) for r in M.message_reviews(decoded).collect()}
    assert by_asin["486"] == (1404950400, 5.0) and by_asin["0042"] == (None, None)
    cats = {r.asin: (r.categories, r.categories_bad) for r in M.message_products(decoded).collect()}
    assert cats["0001"] == (None, False) and cats["0002"] == (None, False)
    assert cats["0003"] == ([["Books", "Kid's"], None, [None]], False)
    assert cats["0004"] == (None, True) and cats["0005"] == (None, True)


def test_packed_envelopes_round_trip_and_fit(spark, odd_dir):
    reviews, products = read_reviews(spark, odd_dir), read_products(spark, odd_dir)
    values = M.pack_review_envelopes(reviews, products, max_bytes=20_000, buckets=4)
    sizes = [len(r.value.encode()) for r in values.collect()]
    assert max(sizes) <= 20_000
    messages = values.selectExpr("0 AS partition", "monotonically_increasing_id() AS offset",
                                 "CAST(NULL AS TIMESTAMP) AS timestamp", "value")
    decoded = M.decode_envelopes(messages).persist()
    assert M.malformed_messages(decoded).count() == 0
    got = Counter(norm(tuple(r)[3:]) for r in M.message_reviews(decoded).collect())
    assert got == Counter(norm(tuple(r)) for r in reviews.collect())
    # Each message carries exactly the catalog rows its reviews name.
    per_message = M.message_reviews(decoded).where(F.col("asin").isNotNull()).select("offset", "asin").distinct()
    carried = M.message_products(decoded, json_categories=True).select("offset", "asin", "title", "price", "categories")
    expected = per_message.join(products.select("asin", "title", "price", "categories"), "asin")
    assert Counter(norm(tuple(r)) for r in carried.collect()) == \
        Counter(norm(tuple(r)) for r in expected.select(carried.columns).collect())
    decoded.unpersist()
    # Any JSON reader gets the nested lists back, null paths and labels included.
    tables = [json.loads(json.loads(r.value)["metadata"]) for r in values.collect()]
    lists = {norm((row[0], None if row[3] is None else json.loads(row[3]))) for t in tables for row in t["data"]}
    named = products.join(reviews.select("asin").distinct(), "asin", "left_semi")
    assert lists == {norm((r.asin, r.categories)) for r in named.collect()}


def test_packed_messages_fit_with_escaped_titles(spark):
    # Made up for the test: titles that double in size each time they are written into a string.
    products = spark.createDataFrame([(str(i), '"' * (900 + 40 * i), 1.0, [["a", None], None]) for i in range(40)], PRODUCT_SCHEMA)
    reviews = spark.createDataFrame([("r", str(i), 5.0, i, "x") for i in range(40)] * 3, REVIEW_SCHEMA)
    sizes = [len(r.value.encode()) for r in M.pack_review_envelopes(reviews, products, max_bytes=20_000, buckets=2).collect()]
    assert max(sizes) <= 20_000


def test_only_one_json_value_decodes(spark):
    # Made up for the test: values with text after them, and numbers beyond their columns.
    code = "1234567890123456789012345"
    review = f'{{"columns": ["asin", "unixReviewTime"], "data": [[{code}, 99999999999999999999]]}}'
    texts = [(review, "[]"), (review + " xyz", "[]"), (review + ', "x"', "[]"), (review, "[] []")]
    values = [json.dumps({"review": r, "metadata": m}) for r, m in texts]
    rows = [(0, i, T0, None, v) for i, v in enumerate([*values, values[0] + " xyz"])]
    decoded = M.decode_envelopes(_messages(spark, rows))
    reasons = {r.offset: r.reason for r in M.malformed_messages(decoded).collect()}
    assert reasons == {1: "bad_review", 2: "bad_review", 3: "bad_metadata", 4: "bad_envelope"}
    assert [(r.asin, r.unixReviewTime) for r in M.message_reviews(decoded).collect()] == [(code, None)]


# --- stream jobs on hand-made messages ---------------------------------------

# Made-up envelope values: M1 rates product 0001 (Books, Maps) 5.0; M2 rates it 1.0 under Books only.
def _envelope(rating, categories):
    meta = {"columns": ["Unnamed: 0", "asin", "categories"], "data": [[0, "0001", categories]]}
    review = {"columns": ["Unnamed: 0", "asin", "overall", "unixReviewTime"],
              "data": [[0, "0001", rating, 1389744000]]}
    return json.dumps({"metadata": json.dumps(meta), "review": json.dumps(review)})


M1 = _envelope(5.0, "[['Books', 'Maps']]")
M2 = _envelope(1.0, "[['Books']]")
T0 = dt.datetime(2014, 7, 24, 12, 0, 1)


def _write_batches(spark, folder, batches, first=0):
    offset = first * 100
    for i, batch in enumerate(batches, start=first):
        rows = []
        for value, seconds in batch:
            rows.append((0, offset, T0 + dt.timedelta(seconds=seconds), None, value))
            offset += 1
        _messages(spark, rows).coalesce(1).write.parquet(f"{folder}/batch={i:03d}")


def _run(spark, scratch, batches, policy, restart_after=None):
    topic_dir = f"{scratch}/topic"
    store = Store(f"{scratch}/store", partition_by=("year", "month"))
    job = MessageRatingsJob(store, f"{scratch}/state", f"{scratch}/checkpoint", policy)
    if restart_after is not None:
        _write_batches(spark, topic_dir + "/a", batches[:restart_after])
        run_to_end(job.start(spark, Topic.captured(topic_dir + "/a"), AVAILABLE_NOW, max_per_trigger=1))
        _write_batches(spark, topic_dir + "/a", batches[restart_after:], first=restart_after)
    else:
        _write_batches(spark, topic_dir + "/a", batches)
    run_to_end(job.start(spark, Topic.captured(topic_dir + "/a"), AVAILABLE_NOW, max_per_trigger=1))
    return {(r.category, r.rating) for r in store.read(spark).collect()}


CASES = [
    ([[(M1, 0)]], {("Books", 5.0), ("Maps", 5.0)}, {("Books", 5.0), ("Maps", 5.0)}),
    ([[(M1, 0), (M1, 1)]], {("Books", 5.0), ("Maps", 5.0)}, {("Books", 5.0), ("Maps", 5.0)}),
    ([[(M1, 0)], [(M2, 40)]], {("Books", 1.0), ("Maps", 5.0)}, {("Books", 1.0), ("Maps", 5.0)}),
    ([[(M1, 0), (M2, 1)]], {("Books", 1.0), ("Maps", 5.0)}, {("Books", 1.0)}),
    # Both windows end in a message that does not decode, so none of their ratings may stay.
    ([[(M1, 0)], [("cut off", 1)], [(M2, 40)], [("cut off", 41)]], {("Books", 1.0), ("Maps", 5.0)}, set()),
    ([[(M1, 0), ("cut off", 1), (M2, 40), ("cut off", 41)]], {("Books", 1.0), ("Maps", 5.0)}, set()),
]


@pytest.mark.parametrize("policy", ["all", "last"])
@pytest.mark.parametrize("case", range(len(CASES)))
def test_message_ratings_job(spark, scratch_dir, policy, case):
    batches, expect_all, expect_last = CASES[case]
    expected = expect_all if policy == "all" else expect_last
    assert _run(spark, scratch_dir, batches, policy) == expected


def test_half_a_character_stops_no_stream(spark, scratch_dir):
    # Made up for the test: a category escape that names half of a character.
    odd = _envelope(5.0, r"[['\ud83d']]")
    assert _run(spark, scratch_dir, [[(odd, 0)], [(M2, 40)]], "all") == _run(spark, scratch_dir + "/plain", [[(M2, 40)]], "all")


@pytest.mark.parametrize("policy", ["all", "last"])
def test_message_ratings_job_out_of_order_and_restart(spark, scratch_dir, policy):
    # The later message arrives first; a restart from the checkpoint sits between the batches.
    batches = [[(M2, 40)], [(M1, 0)]]
    assert _run(spark, scratch_dir, batches, policy, restart_after=1) == {("Books", 1.0), ("Maps", 5.0)}


def test_message_ratings_job_leaves_store_alone_without_messages(spark, scratch_dir):
    store = Store(f"{scratch_dir}/store")
    store.replace(spark, spark.createDataFrame([(2014, 1, "Toys", 3.0)], RATING_SCHEMA))
    empty = f"{scratch_dir}/topic"
    _messages(spark, []).write.parquet(empty)
    job = MessageRatingsJob(store, f"{scratch_dir}/state", f"{scratch_dir}/checkpoint", "all")
    run_to_end(job.start(spark, Topic.captured(empty), AVAILABLE_NOW))
    assert [tuple(r) for r in store.read(spark).collect()] == [(2014, 1, "Toys", 3.0)]


def _batch_equivalent(spark, data_dir, policy):
    """The stream jobs' final store computed in one batch from the same rules."""
    from revlens.operators.upsert import keyed_upsert
    from revlens.sources.tables import read_stored_ratings

    messages = read_messages(spark, data_dir)
    if policy == "last":
        chosen = M.last_message_per_window(messages)
        messages = messages.join(chosen, M.MESSAGE_ID, "left_semi")
        order = M.batch_window_start("timestamp")
    else:
        order = F.struct("timestamp", "partition", "offset")
    decoded = M.decode_envelopes(messages)
    top = M.per_message_top_categories(M.message_reviews(decoded), M.message_products(decoded))
    stamped = top.join(messages.select(*M.MESSAGE_ID, order.alias("_order")), M.MESSAGE_ID)
    latest = stamped.groupBy("year", "month", "category").agg(F.max_by("rating", "_order").alias("rating"))
    return keyed_upsert(read_stored_ratings(spark, data_dir), latest)


@pytest.mark.parametrize("policy", ["all", "last"])
def test_stream_job_equals_batch_rules(spark, odd_dir, policy):
    from revlens.plans import streams

    job = streams.stream_ratings_job if policy == "all" else streams.stream_ratings_job_last_message
    got = Counter(norm(tuple(r)) for r in job(spark, odd_dir).collect())
    want = Counter(norm(tuple(r)) for r in _batch_equivalent(spark, odd_dir, policy).collect())
    assert got == want


def test_message_landing_equals_decoding(spark, odd_dir):
    from revlens.plans import streams

    landed = Counter(norm(tuple(r)) for r in streams.stream_message_ingest(spark, odd_dir).drop("batch_id").collect())
    decoded = M.message_reviews(M.decode_envelopes(read_messages(spark, odd_dir)))
    assert landed == Counter(norm(tuple(r)) for r in decoded.collect())


M3 = _envelope(3.0, "[['Maps']]")


@pytest.mark.parametrize("policy,expected", [
    ("all", {("Books", 1.0), ("Maps", 5.0)}),
    ("last", {("Books", 1.0), ("Maps", 3.0)}),
])
def test_window_split_across_batches(spark, scratch_dir, policy, expected):
    # M1 and M2 share a window but arrive in separate batches; M2 wins that window and
    # does not rate Maps, which then falls back to M3's earlier window.
    batches = [[(M3, -40)], [(M1, 0)], [(M2, 1)]]
    assert _run(spark, scratch_dir, batches, policy) == expected


def test_message_landing_survives_restart(spark, odd_dir, scratch_dir):
    from revlens.streaming.message_ingest import MessageLanding

    messages = read_messages(spark, odd_dir)
    first = messages.where("partition % 2 = 0")
    second = messages.where("partition % 2 = 1")
    topic = f"{scratch_dir}/topic"
    landing = MessageLanding(f"{scratch_dir}/tables", f"{scratch_dir}/checkpoint")
    first.coalesce(1).write.parquet(f"{topic}/a")
    run_to_end(landing.start(spark, Topic.captured(topic + "/*"), AVAILABLE_NOW, max_per_trigger=1))
    second.coalesce(1).write.parquet(f"{topic}/b")
    run_to_end(landing.start(spark, Topic.captured(topic + "/*"), AVAILABLE_NOW, max_per_trigger=1))
    run_to_end(landing.start(spark, Topic.captured(topic + "/*"), AVAILABLE_NOW, max_per_trigger=1))
    decoded = M.decode_envelopes(messages)
    for table, expected in [(landing.reviews, M.message_reviews(decoded)),
                            (landing.products, M.message_products(decoded)),
                            (landing.quarantine, M.malformed_messages(decoded))]:
        got = landing.read(spark, table).select(*expected.columns)
        assert Counter(norm(tuple(r)) for r in got.collect()) == Counter(norm(tuple(r)) for r in expected.collect())


def _plain_top_five(reviews, products):
    """Top five categories per UTC month over one message's rows, in plain Python."""
    labels = {}
    for _, asin, _, _, cats, _ in products:
        if asin is None or cats is None:
            continue
        labels.setdefault(asin, []).extend(x for path in cats if path is not None for x in path)
    groups = {}
    for _, _, asin, overall, epoch, _ in reviews:
        if epoch is None or asin not in labels:
            continue
        day = dt.datetime.fromtimestamp(epoch, dt.timezone.utc)
        for label in labels[asin]:
            g = groups.setdefault((day.year, day.month, label), [0, 0, 0.0])
            g[0] += 1
            if overall is not None:
                g[1] += 1
                g[2] += overall
    out = []
    months = {(y, m) for y, m, _ in groups}
    for y, m in months:
        keys = [k for k in groups if k[:2] == (y, m)]
        keys.sort(key=lambda k: (-groups[k][0], k[2] is None, k[2] or ""))
        for rank, k in enumerate(keys[:5], start=1):
            n, rated, total = groups[k]
            if k[2] is not None:
                out.append((y, m, k[2], n, total / rated if rated else None, rank))
    return out


def test_per_message_ratings_match_plain_python(spark, odd_dir):
    messages = read_messages(spark, odd_dir)
    expected = Counter()
    for m in messages.collect():
        reason, reviews, products = decode_value(m.value)
        if reason is None:
            for row in _plain_top_five(reviews, products):
                expected[norm((m.partition, m.offset, *row))] += 1
    decoded = M.decode_envelopes(messages)
    got = M.per_message_top_categories(M.message_reviews(decoded), M.message_products(decoded))
    assert Counter(norm(tuple(r)) for r in got.collect()) == expected


def test_messages_and_categories_are_parsed_once(spark, odd_dir):
    decoded = M.decode_envelopes(read_messages(spark, odd_dir))
    rated = M.per_message_top_categories(M.message_reviews(decoded), M.message_products(decoded))
    plan = rated._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2  # one for the reviews, one for the products
    assert plan.count("ArrowEvalPython") == 1


def test_job_runs_on_its_default_interval_trigger(spark, scratch_dir):
    from revlens.streaming.common import BATCH_INTERVAL, Trigger

    topic = f"{scratch_dir}/topic"
    _messages(spark, [(0, 0, T0, None, M1)]).write.parquet(topic)
    store = Store(f"{scratch_dir}/store")
    job = MessageRatingsJob(store, f"{scratch_dir}/state", f"{scratch_dir}/checkpoint", "all")
    assert Trigger().interval == BATCH_INTERVAL == "20 seconds"
    query = job.start(spark, Topic.captured(topic))
    try:
        query.processAllAvailable()
        assert {(r.category, r.rating) for r in store.read(spark).collect()} == {("Books", 5.0), ("Maps", 5.0)}
    finally:
        query.stop()
    assert query.exception() is None
