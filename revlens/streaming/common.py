"""Shared pieces of the streaming jobs: triggers, running to the end, batch writes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

#: Micro-batch interval of the message jobs.
BATCH_INTERVAL = "20 seconds"


@dataclass
class Trigger:
    """How often a stream runs: every ``interval``, or once over what is available."""

    interval: str | None = BATCH_INTERVAL
    available_now: bool = False

    def apply(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.available_now:
            return writer.trigger(availableNow=True)
        return writer.trigger(processingTime=self.interval)


#: Consume everything available, then stop: for back-fills, tests and catch-up runs.
AVAILABLE_NOW = Trigger(None, True)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` and surface its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name or query.id} failed: {error}")


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows as the ``batch_id`` partition of a table.

    A replayed batch overwrites its own partition and nothing else, so each
    batch lands exactly once however often ``foreachBatch`` runs it.
    """
    (
        df.selectExpr(f"CAST({batch_id} AS BIGINT) AS batch_id", "*")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )
