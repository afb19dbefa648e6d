"""CSV exports and extracts of the product catalog.

CSV holds no nested values, so ``categories`` travels as JSON text and is
typed again on the way back. Options are chosen so that a written table reads
back unchanged: outer white space is kept, quotes are doubled, records may span
lines, null is an unquoted empty field and empty text a quoted one (the
reader and writer defaults for empty text already agree on that).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.categories import parse_category_text
from revlens.sources import schemas

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}

EXPORT_TEXT_SCHEMA = "asin string, title string, price double, categories string"

# On read, a quoted empty field ("") becomes this marker and an unquoted empty
# field becomes null; the marker is then turned back into empty text.
_EMPTY_MARKER = "\u0000empty\u0000"


def _read_text(spark: SparkSession, path: str, schema) -> DataFrame:
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARKER).csv(path)
    text_columns = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns(
        {c: F.when(F.col(c) == _EMPTY_MARKER, F.lit("")).otherwise(F.col(c)) for c in text_columns}
    )


def export_products_csv(products: DataFrame, path: str) -> None:
    """Write ``asin, title, price, categories`` as a CSV folder with a header row."""
    products.select(
        "asin", "title", "price", F.to_json("categories").alias("categories")
    ).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_products_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a catalog CSV written by :func:`export_products_csv` back into typed rows."""
    text = _read_text(spark, path, EXPORT_TEXT_SCHEMA)
    return text.select(
        "asin", "title", "price",
        F.from_json("categories", schemas.CATEGORIES_TYPE).alias("categories"),
    )


def read_extract_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV product extract (index column first) with every field as text."""
    return _read_text(spark, path, schemas.PRODUCT_EXTRACT_SCHEMA)


_DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def type_extract(extract: DataFrame) -> DataFrame:
    """Restore typed products from an all-text extract.

    ``price`` is decimal text or empty; ``nan`` and empty text give null.
    ``categories`` is Python list text; text that does not parse gives null and
    sets ``categories_bad``.
    """
    price = F.col("price")
    parsed = parse_category_text(F.col("categories"))
    return extract.select(
        F.col("_c0").cast("bigint").alias("row_id"),
        "asin",
        "title",
        F.when(price.rlike(_DECIMAL_TEXT), F.trim(price).cast("double")).alias("price"),
        parsed["categories"].alias("categories"),
        parsed["bad"].alias("categories_bad"),
    )
