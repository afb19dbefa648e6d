"""Monthly category ratings kept current while both the reviews and the catalog change.

Review files and messages are one stream, and the state is what its batches have
added: the totals of new reviews per product and month, the new product versions,
and the signed changes that both make to the categories' totals. When a message
replaces a product, its earlier totals are taken back from the old labels and given
to the new ones. Each batch reads only what earlier batches wrote and writes its own
partitions, so a batch that runs again after a failure changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.categories import all_labels
from revlens.functions.rows import row_fingerprint
from revlens.operators import messages as M
from revlens.operators import ratings as R
from revlens.operators.labels import REVIEW_COLUMNS, product_labels
from revlens.sources.locations import path_exists
from revlens.sources.store import Store
from revlens.sources.topic import Topic, read_topic_stream
from revlens.streaming.common import Trigger, write_batch_partition
from revlens.streaming.review_files import ReviewFiles

TOTALS = "asin string, year int, month int, n long, rated long, total double"
VERSIONS = "asin string, place struct<timestamp: timestamp, partition: int, offset: long, row_index: int>, labels array<string>"
CHANGES = "year int, month int, category string, n long, rated long, total double"
SUMS = ["n", "rated", "total"]


def new_events(reviews: DataFrame, messages: DataFrame) -> DataFrame:
    """New reviews, product rows and malformed messages as one stream, each event once.

    A review is told by its five columns, whichever way it came; the stream's state
    holds 32 bytes for each.
    """
    decoded = M.decode_envelopes(messages)
    products = M.message_products(decoded, keep=("timestamp",))
    parts = {
        "review": reviews.select(*REVIEW_COLUMNS).unionByName(M.message_reviews(decoded).select(*REVIEW_COLUMNS)),
        "product": products,
        "malformed": M.malformed_messages(decoded),
    }
    events = None
    for kind, rows in parts.items():
        part = rows.select(F.lit(kind).alias("kind"), row_fingerprint(rows.columns).alias("fingerprint"), F.struct(*rows.columns).alias(kind))
        events = part if events is None else events.unionByName(part, allowMissingColumns=True)
    return events.dropDuplicates(["kind", "fingerprint"])


@dataclass
class CategoryView:
    """The stream job: the catalog it starts from, its results table, and its state below ``root``.

    ``products`` must be the same at every restart. ``results`` holds
    ``year, month, category, review_count, rating``.
    """

    products: DataFrame
    results: Store
    root: str
    checkpoint: str

    def _earlier(self, spark: SparkSession, name: str, schema: str, batch_id: int) -> DataFrame:
        """What batches before this one have added to a table of the state."""
        path = f"{self.root}/{name}"
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(f"{schema}, batch_id long").parquet(path).where(F.col("batch_id") < batch_id).drop("batch_id")

    def _added(self, spark: SparkSession, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
        path = f"{self.root}/{name}"
        write_batch_partition(rows, path, batch_id)
        if not path_exists(spark, path):
            return rows.limit(0)
        return spark.read.schema(rows.schema.add("batch_id", "long")).parquet(path).where(F.col("batch_id") == batch_id).drop("batch_id")

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            of_kind = {kind: batch.where(F.col("kind") == kind).select(f"{kind}.*") for kind in ("review", "product", "malformed")}
            write_batch_partition(of_kind["malformed"], f"{self.root}/malformed", batch_id)
            sent = of_kind["product"]
            rejected = F.col("asin").isNull() | F.col("categories_bad")
            write_batch_partition(sent.where(rejected), f"{self.root}/rejected", batch_id)
            totals = self._added(spark, R.product_month_totals(R.dated_by_epoch(of_kind["review"])), "totals", batch_id)
            self._apply(spark, totals, sent.where(~rejected), batch_id)
        finally:
            batch.unpersist()
        sums = self._earlier(spark, "changes", CHANGES, batch_id + 1).groupBy(*R.GROUP_KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])
        current = sums.where(F.col("n") > 0).select(*R.GROUP_KEYS, F.col("n").alias("review_count"), R.mean_rating().alias("rating"))
        self.results.replace(spark, current)

    def _apply(self, spark: SparkSession, totals: DataFrame, sent: DataFrame, batch_id: int) -> None:
        """Write the changes that new totals and new product versions make to the categories."""
        place = F.struct("timestamp", "partition", "offset", "row_index")
        brought = sent.groupBy("asin").agg(F.max(place).alias("place"), F.max_by(all_labels("categories"), place).alias("labels"))
        held = self._earlier(spark, "versions", VERSIONS, batch_id).groupBy("asin").agg(F.max("place").alias("held"), F.max_by("labels", "place").alias("labels"))
        newer = brought.join(held.select("asin", "held"), "asin", "left").where(F.col("held").isNull() | (F.col("place") > F.col("held")))
        new = self._added(spark, newer.select("asin", "place", "labels"), "versions", batch_id).select("asin", "labels")

        first = product_labels(self.products).join(held.select("asin"), "asin", "left_anti")
        before = held.select("asin", "labels").unionByName(first)
        after = before.join(new.select("asin"), "asin", "left_anti").unionByName(new)
        # Earlier reviews of replaced products leave the old labels for the new ones.
        moved = self._earlier(spark, "totals", TOTALS, batch_id).join(new.select("asin"), "asin", "left_semi")
        taken_back = moved.select("asin", *R.MONTH_KEYS, *[(-F.col(c)).alias(c) for c in SUMS])
        changes = None
        for rows, labels in ((totals, after), (moved, new), (taken_back, before)):
            part = rows.join(labels, "asin").select(*R.MONTH_KEYS, F.explode("labels").alias("category"), *SUMS)
            changes = part if changes is None else changes.unionByName(part)
        write_batch_partition(changes.groupBy(*R.GROUP_KEYS).agg(*[F.sum(c).alias(c) for c in SUMS]), f"{self.root}/changes", batch_id)

    def start(self, spark: SparkSession, files: ReviewFiles, topic: Topic, trigger: Trigger = Trigger("1 minute"), max_per_trigger: int | None = None):
        """Follow both streams and bring the results up to date after every batch; returns the running query."""
        events = new_events(files.stream(spark), read_topic_stream(spark, topic, max_per_trigger))
        writer = events.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", self.checkpoint)
        return trigger.apply(writer).start()
