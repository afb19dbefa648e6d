"""Monthly top-category ratings from a stream of envelope messages.

Each micro-batch is decoded on the executors; every decoding message yields
the top five categories per UTC month over its own reviews and products, and
those ratings are upserted into the ratings store. Two policies pick which
message's rating a key keeps:

``all``
    Every message counts, and for each key the latest producing message wins,
    ordered by timestamp, then partition, then offset, however old its month.
``last``
    Messages are grouped into 20-second windows of their timestamp aligned to
    the epoch; only each window's message with the highest partition, then
    offset, counts, and later windows win.

Both policies keep small state tables next to the store (the order of the
message behind each stored key, or each window's chosen message and rows), so
micro-batches that arrive out of order, split a window, or are replayed after
a failure give the same store as one uninterrupted, ordered run. The store is
replaced through a staged copy on every batch that changes it; empty batches
leave it untouched. A store partitioned by ``year`` and ``month`` is updated
month by month instead: a batch rewrites only the months it rates, which pays
off once the store holds many months and categories. Malformed messages are
appended to a quarantine table.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.dates import utc_date
from revlens.operators import messages as M
from revlens.operators.upsert import RATING_COLUMNS, keyed_upsert
from revlens.sources.schemas import RATING_KEYS, RATING_SCHEMA
from revlens.sources.locations import remove_own_folder
from revlens.sources.store import Store
from revlens.sources.topic import Topic, read_topic_stream
from revlens.streaming.common import Trigger, write_batch_partition

POLICIES = ("all", "last")
MONTH_PARTITIONS = ("year", "month")

CLAIM_SCHEMA = T.StructType(
    RATING_SCHEMA.fields[:3]
    + [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)
WINNER_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)
WINNER_DAY_SCHEMA = T.StructType(WINNER_SCHEMA.fields + [T.StructField("window_day", T.DateType())])
WINDOW_ROW_DAY_SCHEMA = T.StructType(
    [T.StructField("window_start", T.TimestampType())] + RATING_SCHEMA.fields
    + [T.StructField("window_day", T.DateType())]
)
WINDOW_CLAIM_SCHEMA = T.StructType(RATING_SCHEMA.fields + [T.StructField("window_start", T.TimestampType())])


@dataclass
class MessageRatingsJob:
    """Where the message ratings job keeps its store, state and checkpoint."""

    store: Store
    state_dir: str
    checkpoint: str
    policy: str = "all"

    def __post_init__(self) -> None:
        if self.policy not in POLICIES:
            raise ValueError(f"policy must be one of {POLICIES}, got {self.policy!r}")

    def _table(self, name: str, schema: T.StructType, partition_by: tuple[str, ...] = ()) -> Store:
        return Store(f"{self.state_dir}/{name}", schema=schema, partition_by=partition_by)

    def _claim_partitions(self) -> tuple[str, ...]:
        """Claims follow the store: partitioned by month exactly when the store is."""
        return MONTH_PARTITIONS if self._by_month(self.store) else ()

    @staticmethod
    def _by_month(table: Store) -> bool:
        return tuple(table.partition_by) == MONTH_PARTITIONS and table.fmt == "parquet"

    def _scoped(self, spark: SparkSession, table: Store, months: DataFrame) -> DataFrame:
        """The rows a month-scoped update must rewrite: touched months, or all rows."""
        rows = table.read(spark)
        return rows.join(months, list(MONTH_PARTITIONS), "left_semi") if self._by_month(table) else rows

    def _put(self, spark: SparkSession, table: Store, rows: DataFrame, months: DataFrame) -> None:
        """Write scoped rows back: only their months when partitioned by month."""
        if self._by_month(table):
            table.replace_partitions(spark, rows, months)
        else:
            table.replace(spark, rows)

    @property
    def quarantine_path(self) -> str:
        return f"{self.state_dir}/quarantine"

    def _written(self, spark: SparkSession, df: DataFrame, scratch: str, name: str) -> DataFrame:
        """``df`` written to this batch's scratch folder and read back.

        The small per-batch results are reused several times; writing them
        cuts their lineage (and the plan text Spark builds from it) and keeps
        them when an executor is lost, which a cache would not.
        """
        path = f"{scratch}/{name}"
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    # -- per micro-batch -------------------------------------------------

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        scratch = f"{self.state_dir}/batch-scratch/{batch_id}-{uuid.uuid4().hex[:8]}"
        # Cached blocks lost with an executor are re-read from the same files or
        # offsets of this batch, so caching the batch and its decoding is safe.
        batch = batch.persist()
        decoded = M.decode_envelopes(batch).persist()
        try:
            if batch.isEmpty():
                return
            write_batch_partition(M.malformed_messages(decoded), self.quarantine_path, batch_id)
            if self.policy == "all":
                self._apply_latest_message(spark, batch, decoded, scratch)
            else:
                self._apply_last_per_window(spark, batch, scratch)
        finally:
            decoded.unpersist()
            batch.unpersist()
            remove_own_folder(spark, scratch)

    def _message_top(self, decoded: DataFrame) -> DataFrame:
        return M.per_message_top_categories(M.message_reviews(decoded), M.message_products(decoded))

    def _apply_latest_message(self, spark: SparkSession, batch: DataFrame, decoded: DataFrame,
                              scratch: str) -> None:
        order = F.struct("timestamp", "partition", "offset")
        stamped = self._message_top(decoded).join(
            batch.select(*M.MESSAGE_ID, "timestamp"), M.MESSAGE_ID
        )
        winners = stamped.groupBy(*RATING_KEYS).agg(
            F.max_by(F.struct(F.col("rating"), order.alias("ord")), order).alias("w")
        )
        winners = winners.select(*RATING_KEYS, "w.rating", "w.ord.timestamp", "w.ord.partition", "w.ord.offset")
        claims = self._table("claims", CLAIM_SCHEMA, self._claim_partitions())
        held = claims.read(spark).select(*RATING_KEYS, order.alias("_held"))
        newer = self._written(
            spark,
            winners.join(held, RATING_KEYS, "left")
            .where(F.col("_held").isNull() | (order > F.col("_held")))
            .drop("_held"),
            scratch, "newer",
        )
        if newer.isEmpty():
            return
        months = newer.select(*MONTH_PARTITIONS).distinct()
        stored = self._scoped(spark, self.store, months)
        self._put(spark, self.store, keyed_upsert(stored, newer.select(*RATING_COLUMNS)), months)
        kept = self._scoped(spark, claims, months).join(newer.select(*RATING_KEYS), RATING_KEYS, "left_anti")
        self._put(spark, claims, kept.unionByName(newer.select(*CLAIM_SCHEMA.fieldNames())), months)

    def _apply_last_per_window(self, spark: SparkSession, batch: DataFrame, scratch: str) -> None:
        """Apply the batch's window winners; state grows with keys, not with stream age.

        ``window_claims`` holds, per stored key, the rating and window of the
        latest window that produced it. Window winners and their rows are kept
        per day; a batch rewrites only the days it touches. History is read
        only for keys whose claiming window got a new winner that no longer
        produces them; such a key falls back to its latest other window, or to
        the store as it stood before the job when no window produced it.
        """
        winners = self._table("window_winners", WINNER_DAY_SCHEMA, ("window_day",))
        window_rows = self._table("window_rows", WINDOW_ROW_DAY_SCHEMA, ("window_day",))
        claims = self._table("window_claims", WINDOW_CLAIM_SCHEMA, self._claim_partitions())
        base = self._table("base_store", RATING_SCHEMA)
        keys = RATING_KEYS
        day = utc_date(F.unix_seconds("window_start"))

        candidates = M.last_message_per_window(batch).withColumn("window_day", day)
        held = (
            winners.read(spark)
            .join(candidates.select("window_day").distinct(), "window_day", "left_semi")
            .select("window_start", F.struct("partition", "offset").alias("_held"))
        )
        changed = self._written(
            spark,
            candidates.join(held, "window_start", "left")
            .where(F.col("_held").isNull() | (F.struct("partition", "offset") > F.col("_held")))
            .drop("_held"),
            scratch, "changed",
        )
        if changed.isEmpty():
            return
        windows = changed.select("window_start", "window_day")
        chosen = batch.join(changed, M.MESSAGE_ID, "left_semi")
        new_rows = self._written(
            spark,
            self._message_top(M.decode_envelopes(chosen))
            .join(changed, M.MESSAGE_ID)
            .select("window_start", *RATING_COLUMNS),
            scratch, "new_rows",
        )
        current = self._written(spark, claims.read(spark), scratch, "claims")
        lost = self._written(
            spark,
            current.join(windows, "window_start", "left_semi")
            .join(new_rows.select(*keys, "window_start"), [*keys, "window_start"], "left_anti")
            .select(*keys),
            scratch, "lost",
        )
        history = (
            window_rows.read(spark)
            .join(lost, keys, "left_semi")
            .join(windows.select("window_start"), "window_start", "left_anti")
            .select("window_start", *RATING_COLUMNS)
        )
        order = F.struct("window_start", "rating")
        proposals = (
            new_rows.unionByName(history)
            .groupBy(*keys)
            .agg(F.max_by(order, "window_start").alias("p"))
            .select(*keys, "p.rating", "p.window_start")
        )
        held_claim = current.select(*keys, F.col("window_start").alias("_claimed"))
        accepted = self._written(
            spark,
            proposals.join(held_claim, keys, "left")
            .join(lost.withColumn("_lost", F.lit(True)), keys, "left")
            .where(
                F.col("_lost").isNotNull()
                | F.col("_claimed").isNull()
                | (F.col("window_start") >= F.col("_claimed"))
            )
            .select(*keys, "rating", "window_start"),
            scratch, "accepted",
        )
        reverted = self._written(spark, lost.join(accepted, keys, "left_anti"), scratch, "reverted")
        touched = accepted.select(*keys).unionByName(reverted)

        # A reverted key can empty a month, which a partition overwrite cannot
        # express; that rare case rewrites the tables whole.
        whole = not reverted.isEmpty()
        months = touched.select(*MONTH_PARTITIONS).distinct()
        restored = base.read(spark).join(reverted, keys, "left_semi").select(*RATING_COLUMNS)
        store_rows = (
            (self.store.read(spark) if whole else self._scoped(spark, self.store, months))
            .join(touched, keys, "left_anti")
            .unionByName(accepted.select(*RATING_COLUMNS))
            .unionByName(restored)
        )
        claim_rows = (
            (current if whole or not self._by_month(claims)
                 else current.join(months, list(MONTH_PARTITIONS), "left_semi"))
            .join(touched, keys, "left_anti")
            .unionByName(accepted)
        )
        if whole:
            self.store.replace(spark, store_rows)
        else:
            self._put(spark, self.store, store_rows, months)
        touched_days = windows.select("window_day").distinct()
        day_rows = (
            window_rows.read(spark)
            .join(touched_days, "window_day", "left_semi")
            .join(windows.select("window_start"), "window_start", "left_anti")
            .unionByName(new_rows.withColumn("window_day", day))
        )
        window_rows.replace_partitions(spark, day_rows, touched_days)
        if whole:
            claims.replace(spark, claim_rows)
        else:
            self._put(spark, claims, claim_rows, months)
        day_winners = (
            winners.read(spark)
            .join(touched_days, "window_day", "left_semi")
            .join(windows.select("window_start"), "window_start", "left_anti")
            .unionByName(changed.select(*WINNER_DAY_SCHEMA.fieldNames()))
        )
        winners.replace_partitions(spark, day_winners, touched_days)

    # -- the stream --------------------------------------------------------

    def start(self, spark: SparkSession, topic: Topic, trigger: Trigger = Trigger(),
              max_per_trigger: int | None = None):
        """Subscribe to ``topic`` and upsert every micro-batch; returns the running query."""
        if self.policy == "last":
            base = self._table("base_store", RATING_SCHEMA)
            if not base.exists(spark):
                base.replace(spark, self.store.read(spark))
        messages = read_topic_stream(spark, topic, max_per_trigger)
        writer = (
            messages.writeStream.foreachBatch(self.apply_batch)
            .option("checkpointLocation", self.checkpoint)
            .queryName(f"message_ratings_{self.policy}")
        )
        return trigger.apply(writer).start()
