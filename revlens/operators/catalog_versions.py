"""The catalog's past: every version of a product, and reviews beside the version of their time.

A product's first versions are its rows of the first catalog. Each message that
carries other values begins a new version, which ends all before it. Messages
take effect in order of timestamp, partition and offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.messages import MESSAGE_ID

VALUES = ["title", "price", "categories"]
PLACE = ["timestamp", *MESSAGE_ID]
#: Seconds of messages that are put in order together.
SPAN = 3600


def _last_before(rows: DataFrame, value: str, including: Column | None = None) -> DataFrame:
    """``rows`` with ``last``: the newest non-null ``value`` of the same ``asin`` from an earlier place.

    Rows are ordered by ``asin`` and hour, and each hour's last value is then handed
    on to later hours, so a product that most messages carry is spread over many tasks.
    With ``including``, rows where it holds also see values from their own place.
    """
    place = F.struct(*PLACE)
    hourly = rows.withColumn("_span", F.floor(F.unix_seconds("timestamp") / SPAN))
    spans = hourly.groupBy("asin", "_span").agg(F.max_by(value, F.when(F.col(value).isNotNull(), place)).alias("_newest"))
    earlier = Window.partitionBy("asin").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = spans.select("asin", "_span", F.last("_newest", ignorenulls=True).over(earlier).alias("_handed_on"))
    late = F.lit(False) if including is None else including
    order = Window.partitionBy("asin", "_span").orderBy(*PLACE, late).rowsBetween(Window.unboundedPreceding, -1)
    within = hourly.withColumn("_within", F.last(value, ignorenulls=True).over(order))
    return within.join(handed_on, ["asin", "_span"]).withColumn("last", F.coalesce("_within", "_handed_on")).drop("_span", "_within", "_handed_on")


def first_versions(products: DataFrame) -> DataFrame:
    """The distinct catalog rows of each code."""
    return products.select("asin", *VALUES).distinct()


def later_versions(products: DataFrame, sent: DataFrame) -> DataFrame:
    """``asin``, values and place of each message that begins a new version of a product.

    ``sent`` has typed product rows with their message's place and ``row_index``. The
    last row of a code in a message counts. It changes nothing if it repeats the
    one version in force.
    """
    carried = sent.groupBy("asin", *PLACE).agg(F.max_by(F.struct(*VALUES), "row_index").alias("new"))
    # Of a code with one first version only, that version; a code with several has none to compare with.
    alone = first_versions(products).groupBy("asin").agg(F.count(F.lit(1)).alias("n"), F.first(F.struct(*VALUES)).alias("first")).where("n = 1").drop("n")
    compared = _last_before(carried, "new").join(alone, "asin", "left")
    in_force = F.coalesce("last", "first")
    changed = compared.where(in_force.isNull() | ~F.col("new").eqNullSafe(in_force))
    return changed.select("asin", "new.*", *PLACE)


def catalog_history(products: DataFrame, later: DataFrame) -> DataFrame:
    """Every version with ``valid_from`` (null for the first catalog's) and ``valid_to`` (null while in force)."""
    order = Window.partitionBy("asin").orderBy(*PLACE)
    dated = later.select("asin", *VALUES, F.col("timestamp").alias("valid_from"), F.lead("timestamp").over(order).alias("valid_to"))
    ends = later.groupBy("asin").agg(F.min("timestamp").alias("valid_to"))
    first = first_versions(products).join(ends, "asin", "left").select("asin", *VALUES, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to")
    return first.unionByName(dated)


def reviews_at_their_time(reviews: DataFrame, products: DataFrame, later: DataFrame) -> DataFrame:
    """Message reviews with title, price and categories as they stood once their message had taken effect.

    ``reviews`` has typed rows with their message's place, ``later`` comes from
    :func:`later_versions`. A review of a product that no message has brought yet
    meets the rows of the first catalog, and without any it gives no row.
    """
    review = F.struct(*[c for c in reviews.columns if c not in ("asin", *PLACE)])
    version = F.struct(*VALUES, F.col("timestamp").alias("valid_from"))
    events = reviews.where(F.col("asin").isNotNull()).select("asin", *PLACE, review.alias("review"), F.lit(None).alias("version")).unionByName(
        later.select("asin", *PLACE, F.lit(None).alias("review"), version.alias("version"))
    )
    met = _last_before(events, "version", including=F.col("review").isNotNull()).where(F.col("review").isNotNull())
    first = first_versions(products).select("asin", F.struct(*VALUES, F.lit(None).cast("timestamp").alias("valid_from")).alias("first"))
    # Reviews that met a version take no part in the join with the first catalog.
    dated = met.where(F.col("last").isNotNull()).select("asin", *PLACE, "review.*", "last.*")
    undated = met.where(F.col("last").isNull()).join(first, "asin").select("asin", *PLACE, "review.*", "first.*")
    return dated.unionByName(undated)
