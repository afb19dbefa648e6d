"""Explicit schemas for every table the jobs read or write.

Reading with a schema skips the inference pass and ignores fields the schema
does not name, so raw records with extra or unknown fields load unchanged.
"""

from pyspark.sql import types as T

#: The five typed review columns the rating jobs use.
REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("reviewTime", T.StringType()),
    ]
)

#: A whole raw review record as delivered.
RAW_REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("reviewerID", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("reviewerName", T.StringType()),
        T.StructField("helpful", T.ArrayType(T.LongType())),
        T.StructField("reviewText", T.StringType()),
        T.StructField("overall", T.DoubleType()),
        T.StructField("summary", T.StringType()),
        T.StructField("unixReviewTime", T.LongType()),
        T.StructField("reviewTime", T.StringType()),
    ]
)

CATEGORIES_TYPE = T.ArrayType(T.ArrayType(T.StringType()))

#: The four typed catalog columns the jobs use.
PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("categories", CATEGORIES_TYPE),
    ]
)

#: A whole raw catalog record.
RAW_PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("brand", T.StringType()),
        T.StructField("categories", CATEGORIES_TYPE),
        T.StructField("description", T.StringType()),
        T.StructField(
            "salesRank",
            T.StructType(
                [
                    T.StructField("category", T.StringType()),
                    T.StructField("rank", T.LongType()),
                ]
            ),
        ),
        T.StructField(
            "related",
            T.StructType(
                [
                    T.StructField("also_bought", T.ArrayType(T.StringType())),
                    T.StructField("bought_together", T.ArrayType(T.StringType())),
                ]
            ),
        ),
    ]
)

#: A message topic as a broker source delivers it.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

#: The CSV product extract, every field as text.
PRODUCT_EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("_c0", T.StringType()),
        T.StructField("asin", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("price", T.StringType()),
        T.StructField("categories", T.StringType()),
    ]
)

#: One stored rating per month and category.
RATING_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("category", T.StringType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

#: Keys of the ratings store.
RATING_KEYS = ["year", "month", "category"]
