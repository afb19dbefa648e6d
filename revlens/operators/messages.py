"""Decoding, validating, packing and rating envelope messages.

All decoding runs on the executors as column expressions: a message is never
collected to the driver. A message whose envelope or tables do not decode is
quarantined with a reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions import envelopes as E
from revlens.functions.categories import all_labels, parse_category_json, parse_category_text
from revlens.operators import ratings as R

MESSAGE_ID = ["partition", "offset"]
BATCH_SECONDS = 20


def decode_envelopes(messages: DataFrame) -> DataFrame:
    """One row per message: id, timestamp, ``reason`` (null when it decodes) and its tables.

    Each payload table is kept parsed as ``<t>_split`` (true for split form),
    ``<t>_data`` with ``<t>_pos_<field>`` (1-based column positions, 0 when
    absent) for split form, and ``<t>_records`` for a list of records, where
    ``<t>`` is ``review`` or ``product``. Reasons, first that applies:
    ``null_value``, ``bad_envelope``, ``bad_review``, ``bad_metadata``.
    """
    meta_text, review_text, env_ok = E.envelope_texts(F.col("value"))
    texts = messages.select(
        "partition", "offset", "timestamp", "value",
        meta_text.alias("_meta"), review_text.alias("_review"), env_ok.alias("_env_ok"),
    )
    parts = texts.select(
        "partition", "offset", "timestamp", "value", "_env_ok",
        *[c.alias(f"review_{n}") for n, c in E.table_parts(F.col("_review")).items()],
        *[c.alias(f"product_{n}") for n, c in E.table_parts(F.col("_meta")).items()],
    )
    shaped = []
    for table, fields in (("review", E.REVIEW_FIELDS), ("product", E.PRODUCT_FIELDS)):
        columns, data, records = (F.col(f"{table}_{n}") for n in ("columns", "data", "records"))
        split = E.split_form_ok(columns, data)
        shaped += [
            split.alias(f"{table}_split"),
            (split | E.records_ok(records)).alias(f"_{table}_ok"),
            f"{table}_data",
            f"{table}_records",
            *[F.coalesce(F.array_position(columns, name).cast("int"), F.lit(0)).alias(f"{table}_pos_{name}")
              for name in fields],
        ]
    checked = parts.select("partition", "offset", "timestamp", "value", "_env_ok", *shaped)
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(~F.col("_env_ok"), "bad_envelope")
        .when(~F.col("_review_ok"), "bad_review")
        .when(~F.col("_product_ok"), "bad_metadata")
    )
    return checked.withColumn("reason", reason).drop("value", "_env_ok", "_review_ok", "_product_ok")


def _payload_rows(decoded: DataFrame, table: str, fields: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Payload rows of decoding messages as ``partition, offset, row_index, <field> variant``, after the columns ``keep``.

    Split tables and record lists become one array of rows that hold either
    cells or a record, so messages are read and parsed once for both forms.
    Fields are picked by position or by name after the explode.
    """
    no_cells, no_record = F.lit(None).cast("array<variant>"), F.lit(None).cast("map<string,variant>")
    rows = F.when(
        F.col(f"{table}_split"),
        F.transform(f"{table}_data", lambda row: F.struct(row.alias("cells"), no_record.alias("record"))),
    ).otherwise(F.transform(f"{table}_records", lambda row: F.struct(no_cells.alias("cells"), row.alias("record"))))
    positions = [f"{table}_pos_{name}" for name in fields]
    return (
        decoded.where(F.col("reason").isNull())
        .select(*keep, *MESSAGE_ID, *positions, E.evaluate_once(rows).alias("_rows"))
        .select(*keep, *MESSAGE_ID, *positions, F.posexplode("_rows").alias("row_index", "_row"))
        .select(
            *keep, *MESSAGE_ID, "row_index",
            *[F.coalesce(
                F.when(F.col(p) > 0, F.get("_row.cells", F.col(p) - 1)),
                F.try_element_at("_row.record", F.lit(name)),
              ).alias(name) for name, p in zip(fields, positions)],
        )
    )


def malformed_messages(decoded: DataFrame) -> DataFrame:
    """Messages that do not decode, with partition, offset, timestamp and reason."""
    return decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "timestamp", "reason")


def message_reviews(decoded: DataFrame) -> DataFrame:
    """Typed review rows of every decoding message, numbered by payload position."""
    rows = _payload_rows(decoded, "review", E.REVIEW_FIELDS)
    return rows.select(
        *MESSAGE_ID,
        F.col("row_index").cast("int").alias("row_index"),
        E.variant_string(F.col("reviewerID")).alias("reviewerID"),
        E.variant_code(F.col("asin")).alias("asin"),
        E.variant_double(F.col("overall")).alias("overall"),
        E.variant_whole_long(F.col("unixReviewTime")).alias("unixReviewTime"),
        E.variant_string(F.col("reviewTime")).alias("reviewTime"),
    )


def message_products(decoded: DataFrame, json_categories: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed product rows of every decoding message, categories restored from list text.

    A categories cell that is JSON null means no list; a string is parsed as
    Python list notation, or as JSON with ``json_categories``; any
    other JSON type cannot be parsed and is flagged. ``keep`` names columns of the
    message that its rows carry too.
    """
    rows = _payload_rows(decoded, "product", E.PRODUCT_FIELDS, keep)
    cats_cell = F.col("categories")
    cats_is_null = cats_cell.isNull() | F.is_variant_null(cats_cell)
    typed = rows.select(
        *keep, *MESSAGE_ID,
        F.col("row_index").cast("int").alias("row_index"),
        E.variant_code(F.col("asin")).alias("asin"),
        E.variant_string(F.col("title")).alias("title"),
        E.variant_double(F.col("price")).alias("price"),
        E.variant_string(cats_cell).alias("_cats_text"),
        (~cats_is_null & (F.schema_of_variant(cats_cell) != "STRING")).alias("_cats_wrong_type"),
    )
    parse = parse_category_json if json_categories else parse_category_text
    # Pinned, so that later filters on the labels do not parse the text again.
    parsed = typed.withColumn("_parsed", E.evaluate_once(parse(F.col("_cats_text"))))
    return parsed.select(
        *keep, *MESSAGE_ID, "row_index", "asin", "title", "price",
        F.col("_parsed.categories").alias("categories"),
        (F.col("_parsed.bad") | F.coalesce(F.col("_cats_wrong_type"), F.lit(False))).alias("categories_bad"),
    )


def batch_window_start(ts: Column | str = "timestamp", seconds: int = BATCH_SECONDS) -> Column:
    """Start of the epoch-aligned arrival window holding ``ts``."""
    return F.window(ts, f"{seconds} seconds").start


def last_message_per_window(messages: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Per arrival window, the non-null message with the highest partition, then offset."""
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy(batch_window_start("timestamp", seconds).alias("window_start"))
        .agg(F.max(F.struct("partition", "offset")).alias("last"))
        .select("window_start", "last.partition", "last.offset")
    )


def per_message_top_categories(reviews: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Top k categories per UTC month over each message's own reviews and products.

    Reviews join only products of the same message. Messages are bounded in
    size, so every group here is small; totals are still combined per product
    before the join, as in the batch ranking.
    """
    keys = [*MESSAGE_ID, "year", "month"]
    totals = R.product_month_totals(R.dated_by_epoch(reviews), keys)
    labels = (
        products.select(*MESSAGE_ID, "asin", all_labels("categories").alias("labels"))
        .where(F.col("asin").isNotNull() & (F.size("labels") > 0))
    )
    stats = (
        totals.join(labels, [*MESSAGE_ID, "asin"])
        .select(*keys, F.explode("labels").alias("category"), "n", "rated", "total")
        .groupBy(*keys, "category")
        .agg(F.sum("n").alias("review_count"), F.sum("rated").alias("rated"), F.sum("total").alias("total"))
        .select(*keys, "category", "review_count", R.mean_rating().alias("rating"))
    )
    return R.top_categories(stats, k, "most", partition=keys).select(*MESSAGE_ID, *R.TOP_COLUMNS)


def _size_in_message(cell: str) -> Column:
    """Bytes that a row's JSON text takes as part of a string in the envelope."""
    return F.octet_length(F.to_json(F.array(cell))).cast("bigint")


def pack_review_envelopes(reviews: DataFrame, products: DataFrame, max_bytes: int = 1_000_000,
                          buckets: int = 8) -> DataFrame:
    """Pack reviews and the products they name into envelope messages: one ``value`` each.

    Every review lands in exactly one message, repeats included, and each
    message carries every catalog row whose code its reviews name. Reviews are
    grouped by the scan split they were read from (the upper bits of a
    monotonically increasing row id) and, within a split, by one of
    ``buckets`` hashes of that id. The number of groups grows with the input,
    a recomputed split gets the same ids, and small inputs still pack in
    parallel. Within a group, a running byte
    count cuts messages, so no message exceeds ``max_bytes`` and no group
    depends on how skewed the product codes are. A review counts with its
    size in the message and that of every catalog row of its code. One that takes
    more than half a message gets a message of its own; only one that fits no
    message at all is an error. Categories are written as JSON text,
    which ``message_products`` reads with ``json_categories``.
    """
    cells = reviews.select(
        "asin",
        F.monotonically_increasing_id().alias("_seq"),
        E.row_json(*[F.col(c) for c in E.REVIEW_FIELDS]).alias("_cell"),
    )
    catalog = products.select(
        "asin",
        E.row_json(F.col("asin"), F.col("title"), F.col("price"), F.to_json("categories")).alias("_pcell"),
    )
    code_bytes = (
        catalog.where(F.col("asin").isNotNull())
        .groupBy("asin")
        .agg(F.sum(_size_in_message("_pcell")).alias("_pbytes"))
    )
    overhead = 512
    budget = max_bytes - overhead
    sized = cells.join(code_bytes, "asin", "left").withColumn(
        "_bytes", _size_in_message("_cell") + F.coalesce("_pbytes", F.lit(0))
    )
    too_big = F.col("_bytes") > F.lit(budget)
    bucket = F.struct(
        F.shiftright("_seq", 33).alias("split"), F.pmod(F.xxhash64("_seq"), F.lit(buckets)).alias("hash")
    )
    alone = F.col("_bytes") > budget // 2
    window = Window.partitionBy("_bucket").orderBy("_seq").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        sized.withColumn("_bucket", bucket)
        .withColumn("_end", F.sum(F.when(alone, 0).otherwise(F.col("_bytes"))).over(window))
        .withColumn(
            "_message",
            F.when(too_big, F.raise_error(F.lit("a review and its products exceed the message size")))
            .otherwise(F.struct(
                F.col("_bucket").alias("bucket"),
                F.when(~alone, F.floor((F.col("_end") - F.col("_bytes")) / (budget // 2))).alias("chunk"),
                F.when(alone, F.col("_seq")).alias("alone"),
            )),
        )
    )
    review_tables = placed.groupBy("_message").agg(
        F.sort_array(F.collect_list(F.struct("_seq", "_cell"))).alias("_rows")
    )
    codes = placed.where(F.col("asin").isNotNull()).select("_message", "asin").distinct()
    product_tables = (
        codes.join(catalog, "asin")
        .groupBy("_message")
        .agg(F.sort_array(F.collect_list("_pcell")).alias("_prows"))
    )
    joined = review_tables.join(product_tables, "_message", "left")
    review_json = E.split_table_json(E.REVIEW_FIELDS, F.transform("_rows", lambda r: r["_cell"]))
    meta_json = E.split_table_json(E.PRODUCT_FIELDS, F.col("_prows"))
    return joined.select(
        F.to_json(F.struct(meta_json.alias("metadata"), review_json.alias("review"))).alias("value")
    )
