"""CSV round trips, the product extract, and streams over arriving review files."""

from __future__ import annotations

import ast
from collections import Counter

from pyspark.sql import functions as F

from revlens.operators import labels as L
from revlens.operators import ratings as R
from revlens.sources import csv as C
from revlens.sources.schemas import PRODUCT_EXTRACT_SCHEMA, PRODUCT_SCHEMA, RAW_REVIEW_SCHEMA, REVIEW_SCHEMA
from revlens.sources.store import Store
from revlens.sources.tables import read_product_extract, read_products, read_reviews
from revlens.streaming import review_files as RF
from revlens.streaming.common import AVAILABLE_NOW, Trigger, run_to_end
from tests.helpers import norm

# Made-up catalog rows with text that CSV tends to damage.
AWKWARD_PRODUCTS = [
    ("0001", '  Quote "inside", comma  ', 1.5, [["Books", "Kid's"], None, [None], []]),
    ("0002", "line\nbreak\r\nand\ttab", None, None),
    ("0003", "", 1e-7, []),
    ("0004", None, 12345678.25, [[]]),
    ("0004", None, 12345678.25, [[]]),
    ("0005", "Crème brûlée ÜBER", 0.1, [["Größen Mix", " Books "]]),
    ("0006", "null", -0.0, [["NULL", ""]]),
]


def test_product_csv_round_trip(spark, scratch_dir):
    products = spark.createDataFrame(AWKWARD_PRODUCTS, PRODUCT_SCHEMA)
    C.export_products_csv(products, f"{scratch_dir}/csv")
    back = C.read_products_csv(spark, f"{scratch_dir}/csv")
    assert Counter(norm(tuple(r)) for r in back.collect()) == Counter(norm(r) for r in AWKWARD_PRODUCTS)
    header = spark.read.text(f"{scratch_dir}/csv").first().value
    assert header == "asin,title,price,categories"


def test_product_csv_round_trip_on_catalog(spark, odd_dir, scratch_dir):
    products = read_products(spark, odd_dir)
    C.export_products_csv(products, f"{scratch_dir}/csv")
    back = C.read_products_csv(spark, f"{scratch_dir}/csv")
    assert Counter(norm(tuple(r)) for r in back.collect()) == Counter(norm(tuple(r)) for r in products.collect())


def _plain_categories(text):
    if text is None or text.strip() == "nan":
        return None, False
    try:
        value = ast.literal_eval(text.strip())
    except (ValueError, SyntaxError):
        return None, True
    ok = isinstance(value, list) and all(
        p is None or (isinstance(p, list) and all(x is None or isinstance(x, str) for x in p)) for p in value
    )
    return (value, False) if ok else (None, True)


def test_extract_scan_matches_plain_python(spark, odd_dir):
    extract = read_product_extract(spark, odd_dir)
    got = {r.row_id: (r.asin, r.title, r.price, r.categories, r.categories_bad)
           for r in C.type_extract(extract).collect()}
    for r in extract.collect():
        cats, bad = _plain_categories(r.categories)
        text = (r.price or "").strip()
        price = float(text) if text and text.lower() != "nan" else None
        assert got[int(r._c0)] == (r.asin, r.title, price, cats, bad)


def test_extract_scan_edge_cases(spark):
    # Made-up extract rows: escapes, None, nan, cut-off and JSON-quoted lists.
    rows = [
        ("0", "A", "T", "1.50", "[['Books', \"Kid's\"], None, [None, 'x\\'y']]"),
        ("1", "B", "", "", "nan"),
        ("2", "C", "x", "nan", "[['Bo"),
        ("3", "D", "y", " 2 ", "\"[['Books']]\""),
        ("4", "E", "z", "abc", " [] "),
        ("5", "F", None, None, None),
    ]
    typed = {r.row_id: tuple(r)[1:] for r in
             C.type_extract(spark.createDataFrame(rows, PRODUCT_EXTRACT_SCHEMA)).collect()}
    assert typed[0] == ("A", "T", 1.5, [["Books", "Kid's"], None, [None, "x'y"]], False)
    assert typed[1] == ("B", "", None, None, False)
    assert typed[2] == ("C", "x", None, None, True)
    assert typed[3] == ("D", "y", 2.0, None, True)
    assert typed[4] == ("E", "z", None, [], False)
    assert typed[5] == ("F", None, None, None, False)


def _split_into_files(spark, df, folder, parts):
    """Write ``df`` as ``parts`` separate files, one folder each, in a stable order."""
    numbered = df.withColumn("_part", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    for i in range(parts):
        numbered.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/f{i:02d}")


def test_refresh_equals_batch_ranking_across_files_and_restart(spark, odd_dir, scratch_dir):
    reviews, products = read_reviews(spark, odd_dir), read_products(spark, odd_dir)
    folder = f"{scratch_dir}/arriving"
    _split_into_files(spark, reviews, folder, 4)
    results = Store(f"{scratch_dir}/results", schema=RF.TOP_SCHEMA)
    checkpoint = f"{scratch_dir}/checkpoint"
    files = RF.ReviewFiles(folder + "/*", max_files_per_trigger=1)
    # Two runs from the same checkpoint: the second sees nothing new and changes nothing.
    for _ in range(2):
        run_to_end(RF.start_category_refresh(spark, files, products, results, checkpoint,
                                             trigger=AVAILABLE_NOW))
        got = Counter(norm(tuple(r)) for r in results.read(spark).collect())
        want = Counter(norm(tuple(r)) for r in R.top_category_ratings(reviews, products).collect())
        assert got == want


def test_review_category_rows_multiply_repeats(spark):
    # Made-up rows: a repeated review, a repeated catalog row and a repeated label.
    reviews = spark.createDataFrame([("R1", "P", 5.0, 1, "x"), ("R1", "P", 5.0, 1, "x")], REVIEW_SCHEMA)
    products = spark.createDataFrame([("P", "t", 1.0, [["A", "A"]]), ("P", "t", 1.0, [["B"]])], PRODUCT_SCHEMA)
    rows = Counter(r.category for r in L.review_category_rows(reviews, products).collect())
    assert rows == {"A": 4, "B": 2}


def test_extract_csv_scan(spark, scratch_dir):
    # A made-up extract as written by a CSV export: index column, quoted text, list text.
    text = (
        ',asin,title,price,categories\n'
        '0,0001,"Atlas, ""deluxe""",10.5,"[[\'Books\', \'Maps\']]"\n'
        '1,0002,"two\nlines",,nan\n'
        '2,0003,"",nan,"[[\'Bo"\n'
    ).replace(",asin", "_c0,asin", 1)
    folder = f"{scratch_dir}/extract"
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.text(folder)
    typed = {r.row_id: tuple(r)[1:] for r in C.type_extract(C.read_extract_csv(spark, folder)).collect()}
    assert typed[0] == ("0001", 'Atlas, "deluxe"', 10.5, [["Books", "Maps"]], False)
    assert typed[1] == ("0002", "two\nlines", None, None, False)
    assert typed[2] == ("0003", "", None, None, True)


def test_salted_refresh_equals_unsalted(spark, odd_dir, scratch_dir):
    reviews, products = read_reviews(spark, odd_dir), read_products(spark, odd_dir)
    folder = f"{scratch_dir}/arriving"
    _split_into_files(spark, reviews, folder, 2)
    results = Store(f"{scratch_dir}/results", schema=RF.MONTHLY_SCHEMA)
    run_to_end(RF.start_category_refresh(spark, RF.ReviewFiles(folder + "/*"), products, results,
                                         f"{scratch_dir}/checkpoint", ranked=False, trigger=AVAILABLE_NOW,
                                         salt=4))
    stats = R.monthly_category_ratings(R.dated_by_epoch(reviews), L.product_labels(products))
    assert Counter(norm(tuple(r)) for r in results.read(spark).collect()) == \
        Counter(norm(tuple(r)) for r in stats.collect())


def test_refresh_runs_on_an_interval_trigger(spark, odd_dir, scratch_dir):
    reviews, products = read_reviews(spark, odd_dir), read_products(spark, odd_dir)
    folder = f"{scratch_dir}/arriving"
    reviews.coalesce(1).write.parquet(folder)
    results = Store(f"{scratch_dir}/results", schema=RF.TOP_SCHEMA)
    query = RF.start_category_refresh(spark, RF.ReviewFiles(folder), products, results, f"{scratch_dir}/cp",
                                      trigger=Trigger("5 seconds"))
    try:
        query.processAllAvailable()
        got = Counter(norm(tuple(r)) for r in results.read(spark).collect())
        assert got == Counter(norm(tuple(r)) for r in R.top_category_ratings(reviews, products).collect())
    finally:
        query.stop()
    assert query.exception() is None
