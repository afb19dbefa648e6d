"""Small hand-made tables for golden tests. All rows are made up for the tests."""

from __future__ import annotations

from revlens.sources.schemas import PRODUCT_SCHEMA, RATING_SCHEMA, REVIEW_SCHEMA

# Products: A1 repeats a label, A5 to A7 have no labels, A8 has no reviews,
# B1 has a null path and null labels.
PRODUCTS = [
    ("A1", "Atlas", 10.0, [["Books", "Travel"], ["Books", "Maps"]]),
    ("A2", "Blocks", 20.0, [["Toys"]]),
    ("A3", "Cable", None, [["Electronics", "Audio"]]),
    ("A4", "Drill", 40.0, [["Tools"]]),
    ("A5", "Easel", 5.0, None),
    ("A6", "Flask", 6.0, []),
    ("A7", "Globe", 7.0, [[]]),
    ("A8", "Hose", 8.0, [["Garden"]]),
    ("A9", "Novel", 9.0, [["Books"]]),
    ("B1", "Leash", 3.0, [["Pets"], None, [None, None]]),
]

# Reviews: R08 and R09 straddle a UTC month boundary, R13 and R15 match no
# product, R14 has no time and R16 reaches B1's null labels.
REVIEWS = [
    ("R01", "A1", 5.0, 1389744000, "01 15, 2014"),
    ("R02", "A1", 3.0, 1389744000, "01 15, 2014"),
    ("R03", "A9", 1.0, 1389744000, "01 15, 2014"),
    ("R04", "A2", 4.0, 1389744000, "01 15, 2014"),
    ("R05", "A2", 2.0, 1389744000, "01 15, 2014"),
    ("R06", "A2", None, 1389744000, "01 15, 2014"),
    ("R07", "A3", 5.0, 1389744000, "01 15, 2014"),
    ("R08", "A4", 2.0, 1391212799, "01 31, 2014"),
    ("R09", "A4", 4.0, 1391212800, "02 1, 2014"),
    ("R10", "A5", 3.0, 1389744000, "01 15, 2014"),
    ("R11", "A6", 3.0, 1389744000, "01 15, 2014"),
    ("R12", "A7", 3.0, 1389744000, "01 15, 2014"),
    ("R13", "ZZ", 1.0, 1389744000, "01 15, 2014"),
    ("R14", "A2", 5.0, None, None),
    ("R15", None, 2.0, 1389744000, "01 15, 2014"),
    ("R16", "B1", 2.0, 1393632000, "03 1, 2014"),
]

STORED = [
    (2013, 12, "Toys", 3.5),
    (2014, 1, "Books", 2.0),
    (2014, 1, "Garden", 4.5),
]

# Expected top five per month, most reviewed first: (year, month, category, count, rating, rank).
TOP_MOST = {
    (2014, 1, "Books", 5, 3.4, 1),
    (2014, 1, "Toys", 3, 3.0, 2),
    (2014, 1, "Maps", 2, 4.0, 3),
    (2014, 1, "Travel", 2, 4.0, 4),
    (2014, 1, "Audio", 1, 5.0, 5),
    (2014, 2, "Tools", 1, 4.0, 1),
    (2014, 3, "Pets", 1, 2.0, 2),
}

# The five least reviewed per month.
TOP_LEAST = {
    (2014, 1, "Audio", 1, 5.0, 1),
    (2014, 1, "Electronics", 1, 5.0, 2),
    (2014, 1, "Tools", 1, 2.0, 3),
    (2014, 1, "Maps", 2, 4.0, 4),
    (2014, 1, "Travel", 2, 4.0, 5),
    (2014, 2, "Tools", 1, 4.0, 1),
    (2014, 3, "Pets", 1, 2.0, 1),
}


def frames(spark):
    return (
        spark.createDataFrame(REVIEWS, REVIEW_SCHEMA),
        spark.createDataFrame(PRODUCTS, PRODUCT_SCHEMA),
        spark.createDataFrame(STORED, RATING_SCHEMA),
    )
