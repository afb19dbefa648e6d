"""Scans of the review, catalog, message, extract and store tables.

Every scan takes an explicit schema: no inference pass, unknown fields are
ignored and the scan reads only the named columns. Parquet is the default
format; ``json`` reads (optionally gzipped) JSON lines, as the raw review and
catalog files are delivered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from revlens.sources import schemas
from revlens.sources.locations import new_work_dir


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` in a folder holding one file or folder per table."""
    suffix = {"parquet": ".parquet", "json": ".json"}.get(fmt, "")
    return f"{data_dir.rstrip('/')}/{name}{suffix}"


def scan(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet", **options) -> DataFrame:
    """Read ``path`` with ``schema``; columns outside the schema are never read."""
    reader = spark.read.schema(schema).options(**options)
    if fmt == "json":
        # One record per line; malformed lines keep their row with null fields.
        reader = reader.option("mode", "PERMISSIVE")
    return reader.format(fmt).load(path)


def read_reviews(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The five typed review columns, one row per delivered record."""
    return scan(spark, table_path(data_dir, "reviews", fmt), schemas.REVIEW_SCHEMA, fmt)


def read_raw_reviews(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Whole review records, all nine fields."""
    return scan(spark, table_path(data_dir, "reviews", fmt), schemas.RAW_REVIEW_SCHEMA, fmt)


def read_products(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The four typed catalog columns, one row per catalog record."""
    return scan(spark, table_path(data_dir, "products", fmt), schemas.PRODUCT_SCHEMA, fmt)


def read_raw_products(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Whole catalog records, all eight fields."""
    return scan(spark, table_path(data_dir, "products", fmt), schemas.RAW_PRODUCT_SCHEMA, fmt)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """A captured message topic: partition, offset, timestamp, key, value."""
    return scan(spark, table_path(data_dir, "messages"), schemas.MESSAGE_SCHEMA)


def read_product_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product extract with every field as text."""
    return scan(spark, table_path(data_dir, "product_extract"), schemas.PRODUCT_EXTRACT_SCHEMA)


def read_stored_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ratings store snapshot kept beside the other tables."""
    return scan(spark, table_path(data_dir, "stored_ratings"), schemas.RATING_SCHEMA)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once below the session's checkpoint folder and read back.

    For results that several steps read: a lost executor then costs a re-read,
    never the work before it.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
