"""Landing decoded messages into review, product and quarantine tables.

Each micro-batch is decoded on the executors and written as its own
``batch_id`` partition of three tables. A replayed batch overwrites exactly
its own partitions, so every message lands once across stops and restarts,
and a resent message lands again under its own offset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import messages as M
from revlens.sources.topic import Topic, read_topic_stream
from revlens.streaming.common import Trigger, write_batch_partition


@dataclass
class MessageLanding:
    """Folders of the three landing tables and the stream checkpoint."""

    root: str
    checkpoint: str

    @property
    def reviews(self) -> str:
        return f"{self.root}/reviews"

    @property
    def products(self) -> str:
        return f"{self.root}/products"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def land(self, batch: DataFrame, batch_id: int) -> None:
        # Decoded once, written three times; lost cached blocks are decoded
        # again from the same files or offsets of this batch.
        decoded = M.decode_envelopes(batch).persist()
        try:
            write_batch_partition(M.message_reviews(decoded), self.reviews, batch_id)
            write_batch_partition(M.message_products(decoded), self.products, batch_id)
            write_batch_partition(M.malformed_messages(decoded), self.quarantine, batch_id)
        finally:
            decoded.unpersist()

    def start(self, spark: SparkSession, topic: Topic, trigger: Trigger = Trigger(),
              max_per_trigger: int | None = None):
        writer = (
            read_topic_stream(spark, topic, max_per_trigger)
            .writeStream.foreachBatch(self.land)
            .option("checkpointLocation", self.checkpoint)
        )
        return trigger.apply(writer).start()

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """A landing table without its batch column."""
        return spark.read.parquet(table).drop("batch_id")
