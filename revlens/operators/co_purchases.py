"""Which products stand at the centre of what customers buy together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.sources.tables import written

#: Share of its importance that a product passes on.
PASSED_ON = 0.85
#: Largest relative error of a returned importance.
TOLERANCE = 2e-4


def _bought_with() -> Column:
    """All codes of a catalog row's two purchase lists."""
    lists = [F.coalesce(F.col(f"related.{name}"), F.array().cast("array<string>")) for name in ("also_bought", "bought_together")]
    return F.concat(*lists)


def purchase_links(products: DataFrame) -> DataFrame:
    """``asin, linked``: each product beside the others that any of its catalog rows names as bought with it."""
    named = F.explode(_bought_with())
    return products.select("asin", named.alias("linked")).where("asin != linked").distinct()


def co_purchase_importance(products: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """``asin, linked_from, importance``: a product is important if important products lead to it.

    A product passes 85 % of its importance to those it links to, in equal shares, or
    to all products if it links to none. What goes to all raises every product alike, so
    the shares are found without it (weight = 1 + what the links bring) and scaled to a
    sum of 1 at the end. Weights only grow towards their solution; once no product gains
    more than g in a round, none is more than a share g / (1 - g) below it. Codes that
    only lists name are products too. Each round joins the links to the current
    weights and sums them up per product, combined before the shuffle.
    """
    links = purchase_links(products)
    links = written(links.join(links.groupBy("asin").agg((PASSED_ON / F.count(F.lit(1))).alias("share")), "asin"), "purchase-links")
    named = F.explode(F.concat(F.array("asin"), _bought_with()))
    codes = products.select(named.alias("asin")).where(F.col("asin").isNotNull()).distinct()
    incoming = links.groupBy(F.col("linked").alias("asin")).agg(F.count(F.lit(1)).alias("linked_from"))
    current = codes.join(incoming, "asin", "left").select("asin", F.coalesce("linked_from", F.lit(0)).alias("linked_from"), F.lit(1.0).alias("weight"))
    current, gain = written(current, "product-weights"), 1.0
    while gain > tolerance:
        brought = links.join(current, "asin").groupBy(F.col("linked").alias("asin")).agg(F.sum(F.col("share") * F.col("weight")).alias("brought"))
        following = current.join(brought, "asin", "left").select(
            "asin", "linked_from", (1 + F.coalesce("brought", F.lit(0.0))).alias("weight"), F.col("weight").alias("before")
        )
        following = written(following, "product-weights")
        gain = following.agg(F.max(F.col("weight") - F.col("before"))).first()[0] or 0.0
        current = following.drop("before")
    total = current.agg(F.sum("weight")).first()[0]
    return current.select("asin", "linked_from", (F.col("weight") / F.lit(total)).alias("importance"))
