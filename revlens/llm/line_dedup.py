"""Removal of boilerplate lines by how large a share of a site's pages holds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.tables import stored


def _line_hash(line: Column) -> Column:
    """Hash of a line without white space around it; null for a blank line."""
    bare = F.trim(line, F.lit(" \t\r"))
    return F.when(bare != "", F.xxhash64(bare))


def drop_site_boilerplate(
    pages: DataFrame,
    host_col: str = "host",
    text_col: str = "text",
    max_ratio: float = 0.05,
    min_pages: int = 3,
) -> DataFrame:
    """Cut the lines that more than ``max_ratio`` of their host's pages, and at least ``min_pages``, contain.

    All columns are kept; ``text_col`` loses its boilerplate lines and
    ``lines_dropped`` (replaced if present) counts them. A line counts once a
    page, however often it repeats there, and is compared without white space
    around it; blank lines always stay. Pages with the same lines count as one,
    so copies of a page do not make its own lines boilerplate, while a line that
    is boilerplate goes from every page, whatever else the page holds. Pages
    with null or empty text count towards their host's total too, and pages with
    a null host form a site of their own. Null texts stay null, and an empty
    table gives an empty table.

    Lines travel as 64-bit hashes, and copies of a page are merged per task before
    the shuffle. Each host's boilerplate is short: with a ratio r there can be at
    most 1/r times as many such lines as its pages have on average.
    """
    host = F.coalesce(F.col(host_col).cast("string"), F.lit("\0"))
    lines = F.split(F.col(text_col), "\n", -1)
    hashes = F.array_distinct(F.array_compact(F.transform(lines, _line_hash)))
    distinct = pages.select(host.alias("__host"), hashes.alias("__lines")).distinct()
    hosts = distinct.groupBy("__host").agg(F.count(F.lit(1)).alias("__pages"))
    held = distinct.select("__host", F.explode("__lines").alias("__line")).groupBy("__host", "__line").count()
    boilerplate = (
        held.where(F.col("count") >= min_pages)
        .join(hosts, "__host")
        .where(F.col("count") > max_ratio * F.col("__pages"))
        .groupBy("__host")
        .agg(F.collect_list("__line").alias("__boilerplate"))
    )
    kept = F.filter(lines, lambda x: ~F.coalesce(F.array_contains("__boilerplate", _line_hash(x)), F.lit(False)))
    # Written first, so that its size is known when the join with the texts is planned.
    joined = pages.withColumn("__host", host).join(stored(boilerplate, "boilerplate"), "__host", "left")
    joined = joined.withColumn("__kept", F.when(F.col("__boilerplate").isNotNull(), kept))
    text = F.coalesce(F.array_join("__kept", "\n"), F.col(text_col)).alias(text_col)
    dropped = F.coalesce(F.size(lines) - F.when(F.col("__kept").isNotNull(), F.size("__kept")), F.lit(0)).alias("lines_dropped")
    columns = [text if c == text_col else F.col(c) for c in pages.columns if c != "lines_dropped"]
    return joined.select(*columns, dropped)
