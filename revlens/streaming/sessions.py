"""Sessions of each reviewer's reviews, kept from a stream of review files.

A session is a run of reviews with at most a week between one and the next. As
review time moves on, sessions that nothing on time can lengthen any more are
finished and leave the stream's state. Reviews that come later than that are kept in
a table of their own, and the sessions table is corrected by them after each batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.rows import row_fingerprint
from revlens.sources import schemas
from revlens.sources.locations import path_exists
from revlens.sources.store import Store
from revlens.streaming.common import Trigger, write_batch_partition
from revlens.streaming.review_files import ReviewFiles

#: Longest time between two reviews of one session, in seconds.
GAP = 604_800
#: How far review time may lag behind the newest review before a review counts as late.
DELAY = 30 * 86_400

PARTS = "reviewerID string, session_start long, session_end long, review_count long, rated long, total double"
SESSION_SCHEMA = T.StructType(
    [
        T.StructField("reviewerID", T.StringType()),
        T.StructField("session_start", T.LongType()),
        T.StructField("session_end", T.LongType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("rating", T.DoubleType()),
    ]
)


def as_parts(reviews: DataFrame) -> DataFrame:
    """Each dated review as a session of its own."""
    return reviews.select(
        "reviewerID", F.col("unixReviewTime").alias("session_start"), F.col("unixReviewTime").alias("session_end"),
        F.lit(1).cast("long").alias("review_count"), F.col("overall").isNotNull().cast("long").alias("rated"),
        F.coalesce("overall", F.lit(0.0)).alias("total"),
    )


def merged_sessions(parts: DataFrame, gap: int = GAP) -> DataFrame:
    """Join parts of sessions that lie at most ``gap`` seconds apart, in whatever order they came.

    Parts that start in the same stretch of ``gap`` seconds always belong together and
    are combined before the shuffle, so even the busiest reviewer brings only one row a
    week of their history to the step that puts parts in order.
    """
    sums = [F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end")]
    sums += [F.sum(c).alias(c) for c in ("review_count", "rated", "total")]
    weekly = parts.groupBy("reviewerID", F.floor(F.col("session_start") / gap).alias("stretch")).agg(*sums)
    order = Window.partitionBy("reviewerID").orderBy("session_start")
    reach = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    joins = F.coalesce(F.try_subtract("session_start", reach) <= gap, F.lit(False))
    numbered = weekly.withColumn("begins", (~joins).cast("int")).withColumn("session", F.sum("begins").over(order))
    return numbered.groupBy("reviewerID", "session").agg(*sums).drop("session")


@dataclass
class ReviewerSessions:
    """The stream job: its sessions table and its state below ``root``.

    ``root`` holds ``open`` (the sessions that may still grow, one folder a batch),
    ``finished`` and ``late`` (whole review rows). Each batch reads what earlier ones
    wrote and writes its own folders, so one that runs again changes nothing.
    """

    results: Store
    root: str
    checkpoint: str
    delay: int = DELAY

    def _written(self, spark: SparkSession, path: str, schema) -> DataFrame:
        return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = self._written(spark, f"{self.root}/open/{batch_id - 1}", PARTS)
        # The session with the newest review is always open, so the open ones tell how far time has come.
        newest = before.agg(F.max("session_end")).first()[0]
        late = F.lit(False) if newest is None else F.col("unixReviewTime") < newest - self.delay
        batch = batch.persist()
        try:
            write_batch_partition(batch.where(late), f"{self.root}/late", batch_id)
            grown = merged_sessions(before.unionByName(as_parts(batch.where(~late)))).persist()
            newest = grown.agg(F.max("session_end")).first()[0] or 0
            finished = F.col("session_end") < newest - self.delay - GAP
            write_batch_partition(grown.where(finished), f"{self.root}/finished", batch_id)
            grown.where(~finished).write.mode("overwrite").parquet(f"{self.root}/open/{batch_id}")
            grown.unpersist()
        finally:
            batch.unpersist()
        self._correct(spark, batch_id)

    def _correct(self, spark: SparkSession, batch_id: int) -> None:
        """Bring the sessions table up to date: late reviews lengthen finished sessions or join two into one."""
        seen = F.col("batch_id") <= batch_id
        finished = self._written(spark, f"{self.root}/finished", f"{PARTS}, batch_id long").where(seen).drop("batch_id")
        late = self._written(spark, f"{self.root}/late", T.StructType([*schemas.RAW_REVIEW_SCHEMA.fields, T.StructField("batch_id", T.LongType())])).where(seen)
        still_open = self._written(spark, f"{self.root}/open/{batch_id}", PARTS)
        sessions = merged_sessions(finished.unionByName(still_open).unionByName(as_parts(late)))
        rating = F.when(F.col("rated") > 0, F.col("total") / F.col("rated"))
        self.results.replace(spark, sessions.select(*SESSION_SCHEMA.fieldNames()[:4], rating.alias("rating")))

    def start(self, spark: SparkSession, files: ReviewFiles, trigger: Trigger = Trigger("1 hour")):
        """Follow the review files; a record delivered again counts once, however late. Returns the running query."""
        reviews = files.stream(spark, schemas.RAW_REVIEW_SCHEMA).where(F.col("unixReviewTime").isNotNull())
        once = reviews.withColumn("_fingerprint", row_fingerprint(reviews.columns)).dropDuplicates(["_fingerprint"]).drop("_fingerprint")
        writer = once.writeStream.foreachBatch(self.apply_batch).option("checkpointLocation", self.checkpoint)
        return trigger.apply(writer).start()
