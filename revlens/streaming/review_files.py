"""Streaming jobs over arriving review files.

Review files are read as a file stream with an explicit schema. Spark's
checkpoint records which files each micro-batch consumed, and the sinks used
here are exactly-once (the file sink's log, or whole-table replacement from
complete-mode aggregates), so a stop and restart neither loses nor counts a
file twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.functions.rows import row_fingerprint
from revlens.operators import quality as Q
from revlens.operators import ratings as R
from revlens.operators.labels import REVIEW_COLUMNS, product_labels
from revlens.sources import schemas
from revlens.sources.store import Store
from revlens.streaming.common import Trigger

TOP_SCHEMA = T.StructType(
    schemas.RATING_SCHEMA.fields[:3]
    + [
        T.StructField("review_count", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("rank", T.IntegerType()),
    ]
)
MONTHLY_SCHEMA = T.StructType(TOP_SCHEMA.fields[:5])
PRODUCT_RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("asin", T.StringType()),
        T.StructField("review_count", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("last_review_time", T.LongType()),
    ]
)


#: Join keys that each product's reviews are spread over.
SPREAD = 8


@dataclass
class ReviewFiles:
    """A folder that review files arrive in; ``file_glob`` picks the review files."""

    path: str
    fmt: str = "parquet"
    file_glob: str | None = None
    max_files_per_trigger: int | None = None

    def stream(self, spark: SparkSession, schema: T.StructType = schemas.REVIEW_SCHEMA) -> DataFrame:
        reader = spark.readStream.schema(schema).format(self.fmt)
        if self.file_glob:
            reader = reader.option("pathGlobFilter", self.file_glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(self.max_files_per_trigger))
        return reader.load(self.path)


def running_category_totals(reviews: DataFrame, products: DataFrame, salt: int = SPREAD) -> DataFrame:
    """Running rows, rated rows and rating sums per UTC month and category.

    A stream-static join attaches each review's labels; the aggregation state
    holds one row per month and category and never evicts, so reviews of old
    months count whenever they arrive. Adaptive skew handling does not apply
    to micro-batches, so ``salt`` spreads each product's reviews over that many join keys and repeats the
    compact catalog rows once per key; a heavily reviewed product then lands
    on ``salt`` tasks instead of one.
    """
    dated = R.dated_by_epoch(reviews.where(F.col("asin").isNotNull()))
    labels = product_labels(products)
    keys = ["asin"]
    if salt > 1:
        dated = dated.withColumn(
            "_salt", F.pmod(F.xxhash64("asin", "overall", "unixReviewTime", "reviewerID"), F.lit(salt))
        )
        labels = labels.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
        keys = ["asin", "_salt"]
    return (
        dated.select(*keys, "year", "month", "overall")
        .join(labels, keys)
        .select("year", "month", F.explode("labels").alias("category"), "overall")
        .groupBy("year", "month", "category")
        .agg(
            F.count(F.lit(1)).alias("review_count"),
            F.count("overall").alias("rated"),
            F.sum("overall").alias("total"),
        )
    )


def start_category_refresh(spark: SparkSession, files: ReviewFiles, products: DataFrame,
                           results: Store, checkpoint: str, k: int = 5, ranked: bool = True,
                           trigger: Trigger = Trigger("1 minute"), salt: int = SPREAD):
    """Keep monthly category results current as review files arrive.

    The complete aggregate is emitted every trigger; with ``ranked`` each
    month's top k categories are selected from it, otherwise every group is
    kept. The results table is replaced as a whole each time, so a category
    that leaves a month's top k disappears.
    """
    totals = running_category_totals(files.stream(spark), products, salt)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        stats = batch.select(*R.GROUP_KEYS, "review_count", R.mean_rating().alias("rating"))
        rows = R.top_categories(stats, k).select(*R.TOP_COLUMNS) if ranked else stats
        results.replace(batch.sparkSession, rows)

    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()


def start_review_ingest(spark: SparkSession, files: ReviewFiles, table: str, checkpoint: str,
                        trigger: Trigger = Trigger("1 minute")):
    """Land arriving reviews in a validated table partitioned by ``outcome``.

    Clean rows go to ``outcome=clean``; rows failing a rule go to
    ``outcome=quarantine`` with the first failed rule as ``reason``. The file
    sink's log makes each file land exactly once; read the table through its
    root folder to see only committed files.
    """
    checked = Q.validate_reviews(files.stream(spark)).withColumn(
        "outcome", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine")
    )
    writer = (
        checked.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()


def read_ingested(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine) views of a table written by :func:`start_review_ingest`."""
    schema = T.StructType([*schemas.REVIEW_SCHEMA.fields, T.StructField("reason", T.StringType()), T.StructField("outcome", T.StringType())])
    landed = spark.read.schema(schema).parquet(table)
    clean = landed.where(F.col("outcome") == "clean").select(*REVIEW_COLUMNS)
    quarantine = landed.where(F.col("outcome") == "quarantine").select(*REVIEW_COLUMNS, "reason")
    return clean, quarantine


def start_review_dedup(spark: SparkSession, files: ReviewFiles, table: str, checkpoint: str,
                       trigger: Trigger = Trigger("1 minute")):
    """Append each distinct whole review record once, however late a repeat arrives.

    The deduplication state holds a 32-byte fingerprint per distinct record,
    not the record, and has no watermark: no repeat is ever let through and no
    old review is dropped as late.
    """
    reviews = files.stream(spark, schemas.RAW_REVIEW_SCHEMA)
    columns = reviews.columns
    first = (
        reviews.withColumn("_fingerprint", row_fingerprint(columns))
        .dropDuplicates(["_fingerprint"])
        .select(*columns)
    )
    writer = (
        first.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()


def start_product_ratings(spark: SparkSession, files: ReviewFiles, results: Store, checkpoint: str,
                          trigger: Trigger = Trigger("1 minute")):
    """Keep each product's review count, mean rating and latest review time current.

    A review delivered again counts once, however late the repeat arrives: the
    state holds one count per distinct record's fingerprint. The totals of all
    products replace the results table after each trigger.
    """
    reviews = files.stream(spark, schemas.RAW_REVIEW_SCHEMA).where(F.col("asin").isNotNull())
    once = reviews.select(
        "asin", "overall", "unixReviewTime", row_fingerprint(reviews.columns).alias("_fingerprint")
    ).dropDuplicates(["_fingerprint"])
    totals = once.groupBy("asin").agg(
        F.count(F.lit(1)).alias("review_count"),
        F.avg("overall").alias("rating"),
        F.max("unixReviewTime").alias("last_review_time"),
    )
    writer = (
        totals.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, batch_id: results.replace(batch.sparkSession, batch))
        .option("checkpointLocation", checkpoint)
    )
    return trigger.apply(writer).start()
