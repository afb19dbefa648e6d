"""Keeping the product catalog current with the product rows that messages carry.

The catalog is a store partitioned by a hash of the product code. Each row
remembers its place in the topic (none for rows of the first catalog), so the
newest version wins however messages fall into micro-batches, and a batch that
runs again changes nothing. A batch reads and rewrites only the partitions of
the products it carries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.operators import messages as M
from revlens.sources.schemas import MESSAGE_SCHEMA, PRODUCT_SCHEMA
from revlens.sources.store import Store, seed_store
from revlens.sources.topic import Topic, read_topic_stream
from revlens.streaming.common import Trigger, write_batch_partition

PLACE = T.StructType(
    [
        T.StructField("timestamp", MESSAGE_SCHEMA["timestamp"].dataType),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("row_index", T.IntegerType()),
    ]
)
COLUMNS = PRODUCT_SCHEMA.fieldNames()


def seed_catalog(spark: SparkSession, products: DataFrame, path: str, buckets: int = 16) -> Store:
    """A new catalog store of ``products``; choose ``buckets`` for some 100 MB each."""
    rows = products.select(*COLUMNS, F.lit(None).cast(PLACE).alias("place"), _bucket(buckets))
    return seed_store(spark, rows.repartition("bucket"), path, partition_by=("bucket",))


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("asin"), F.lit(buckets)).cast("int").alias("bucket")


def newest_versions(rows: DataFrame) -> DataFrame:
    """Of each product code the row with the highest ``place``, taken whole."""
    version = F.struct(*[c for c in rows.columns if c not in ("asin", "place")])
    return rows.groupBy("asin").agg(F.max("place").alias("place"), F.max_by(version, "place").alias("v")).select("asin", "place", "v.*")


@dataclass
class CatalogRefresh:
    """The stream job's catalog, its quarantine folders below ``root``, and its checkpoint."""

    catalog: Store
    root: str
    checkpoint: str
    buckets: int = 16

    def refresh(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        decoded = M.decode_envelopes(batch).persist()
        try:
            write_batch_partition(M.malformed_messages(decoded), f"{self.root}/malformed", batch_id)
            times = decoded.select(*M.MESSAGE_ID, "timestamp").distinct()
            rows = M.message_products(decoded).join(times, M.MESSAGE_ID)
            rejected = F.col("asin").isNull() | F.col("categories_bad")
            write_batch_partition(rows.where(rejected).drop("timestamp"), f"{self.root}/rejected", batch_id)
            placed = rows.where(~rejected).select(*COLUMNS, F.struct(*PLACE.fieldNames()).alias("place"), _bucket(self.buckets))
            self._merge(spark, newest_versions(placed).persist())
        finally:
            decoded.unpersist()

    def _merge(self, spark: SparkSession, incoming: DataFrame) -> None:
        touched = incoming.select("bucket").distinct()
        buckets = [row.bucket for row in touched.collect()]  # at most self.buckets rows
        if buckets:
            stored = self.catalog.read(spark).where(F.col("bucket").isin(buckets))
            held = stored.where(F.col("place").isNotNull()).select("asin", F.col("place").alias("held"))
            newer = incoming.join(held, "asin", "left").where(F.col("held").isNull() | (F.col("place") > F.col("held"))).drop("held")
            merged = stored.join(newer.select("asin"), "asin", "left_anti").unionByName(newer)
            self.catalog.replace_partitions(spark, merged.repartition("bucket"), touched)
        incoming.unpersist()

    def start(self, spark: SparkSession, topic: Topic, trigger: Trigger = Trigger(), max_per_trigger: int | None = None):
        writer = (
            read_topic_stream(spark, topic, max_per_trigger)
            .writeStream.foreachBatch(self.refresh)
            .option("checkpointLocation", self.checkpoint)
        )
        return trigger.apply(writer).start()

    def read(self, spark: SparkSession) -> DataFrame:
        """The catalog as it stands."""
        return self.catalog.read(spark).select(*COLUMNS)
