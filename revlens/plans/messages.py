"""Jobs over envelope messages, the product extract and catalog CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revlens.operators import messages as M
from revlens.sources import csv as C
from revlens.sources.locations import new_work_dir
from revlens.sources.tables import read_messages, read_product_extract, read_products, read_reviews
from revlens.sources.topic import publish

LAST_MESSAGE_PER_BATCH_SQL = """
SELECT time_bucket(INTERVAL 20 SECOND, "timestamp"::TIMESTAMP, TIMESTAMP '1970-01-01') AS window_start,
       max({'p': "partition", 'o': "offset"}).p AS "partition",
       max({'p': "partition", 'o': "offset"}).o AS "offset"
FROM messages WHERE value IS NOT NULL GROUP BY 1
"""

# Envelope checks shared by the message statements: which messages decode and why not.
_ENVELOPE_CTES = """
WITH safe AS (
  SELECT "partition", "offset", "timestamp"::TIMESTAMP AS "timestamp", value,
         CASE WHEN json_valid(value) THEN value END AS v
  FROM messages),
env AS (
  SELECT *, coalesce(json_type(v) = 'OBJECT' AND json_type(v, '$.metadata') = 'VARCHAR'
                     AND json_type(v, '$.review') = 'VARCHAR', false) AS env_ok
  FROM safe),
texts AS (
  SELECT *, CASE WHEN env_ok THEN json_extract_string(v, '$.review') END AS rt_raw,
            CASE WHEN env_ok THEN json_extract_string(v, '$.metadata') END AS mt_raw
  FROM env),
tabs AS (
  SELECT *, CASE WHEN json_valid(rt_raw) THEN rt_raw END AS rt,
            CASE WHEN json_valid(mt_raw) THEN mt_raw END AS mt
  FROM texts),
checked AS (
  SELECT *,
    coalesce(json_type(rt) = 'OBJECT' AND json_type(rt, '$.columns') = 'ARRAY'
      AND json_type(rt, '$.data') = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(json_extract(rt, '$.data[*]'),
            lambda x: json_type(x) = 'ARRAY' AND json_array_length(x) = json_array_length(rt, '$.columns'))), true), false) AS r_split,
    coalesce(json_type(rt) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(json_extract(rt, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true), false) AS r_records,
    coalesce(json_type(mt) = 'OBJECT' AND json_type(mt, '$.columns') = 'ARRAY'
      AND json_type(mt, '$.data') = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(json_extract(mt, '$.data[*]'),
            lambda x: json_type(x) = 'ARRAY' AND json_array_length(x) = json_array_length(mt, '$.columns'))), true), false)
    OR coalesce(json_type(mt) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(json_extract(mt, '$[*]'), lambda x: json_type(x) = 'OBJECT')), true), false) AS m_ok
  FROM tabs),
reasons AS (
  SELECT *, CASE WHEN value IS NULL THEN 'null_value' WHEN NOT env_ok THEN 'bad_envelope'
                 WHEN NOT (r_split OR r_records) THEN 'bad_review' WHEN NOT m_ok THEN 'bad_metadata' END AS reason
  FROM checked)"""

MALFORMED_MESSAGES_SQL = _ENVELOPE_CTES + """
SELECT "partition", "offset", "timestamp", reason FROM reasons WHERE reason IS NOT NULL
"""

DECODE_MESSAGE_REVIEWS_SQL = _ENVELOPE_CTES + """,
split_rows AS (
  SELECT "partition", "offset", i AS row_index,
         json_extract(rt, '$.data[' || i || ']') AS r,
         json_extract_string(rt, '$.columns[*]') AS cols
  FROM reasons, range(CAST(json_array_length(rt, '$.data') AS BIGINT)) t(i)
  WHERE reason IS NULL AND r_split),
split_cells AS (
  SELECT "partition", "offset", row_index,
         CASE WHEN list_position(cols, 'reviewerID') > 0 THEN json_extract(r, '$[' || (list_position(cols, 'reviewerID') - 1) || ']') END AS c_reviewer,
         CASE WHEN list_position(cols, 'asin') > 0 THEN json_extract(r, '$[' || (list_position(cols, 'asin') - 1) || ']') END AS c_asin,
         CASE WHEN list_position(cols, 'overall') > 0 THEN json_extract(r, '$[' || (list_position(cols, 'overall') - 1) || ']') END AS c_overall,
         CASE WHEN list_position(cols, 'unixReviewTime') > 0 THEN json_extract(r, '$[' || (list_position(cols, 'unixReviewTime') - 1) || ']') END AS c_time,
         CASE WHEN list_position(cols, 'reviewTime') > 0 THEN json_extract(r, '$[' || (list_position(cols, 'reviewTime') - 1) || ']') END AS c_text
  FROM split_rows),
record_cells AS (
  SELECT "partition", "offset", i AS row_index,
         json_extract(rt, '$[' || i || '].reviewerID') AS c_reviewer,
         json_extract(rt, '$[' || i || '].asin') AS c_asin,
         json_extract(rt, '$[' || i || '].overall') AS c_overall,
         json_extract(rt, '$[' || i || '].unixReviewTime') AS c_time,
         json_extract(rt, '$[' || i || '].reviewTime') AS c_text
  FROM reasons, range(CAST(json_array_length(rt) AS BIGINT)) t(i)
  WHERE reason IS NULL AND NOT r_split AND r_records),
cells AS (SELECT * FROM split_cells UNION ALL SELECT * FROM record_cells)
SELECT "partition", "offset", CAST(row_index AS INTEGER) AS row_index,
  CASE WHEN json_type(c_reviewer) = 'VARCHAR' THEN json_extract_string(c_reviewer, '$') END AS reviewerID,
  CASE WHEN json_type(c_asin) = 'VARCHAR' THEN json_extract_string(c_asin, '$')
       WHEN json_type(c_asin) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            AND CAST(json_extract_string(c_asin, '$') AS DOUBLE) = floor(CAST(json_extract_string(c_asin, '$') AS DOUBLE))
       THEN CAST(CAST(json_extract_string(c_asin, '$') AS DECIMAL(38, 0)) AS VARCHAR) END AS asin,
  CASE WHEN json_type(c_overall) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
       THEN CAST(json_extract_string(c_overall, '$') AS DOUBLE) END AS overall,
  CASE WHEN json_type(c_time) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
            AND CAST(json_extract_string(c_time, '$') AS DOUBLE) = floor(CAST(json_extract_string(c_time, '$') AS DOUBLE))
       THEN CAST(CAST(json_extract_string(c_time, '$') AS DECIMAL(38, 0)) AS BIGINT) END AS unixReviewTime,
  CASE WHEN json_type(c_text) = 'VARCHAR' THEN json_extract_string(c_text, '$') END AS reviewTime
FROM cells
"""


def decode_message_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review rows decoded from every message that decodes."""
    return M.message_reviews(M.decode_envelopes(read_messages(spark, data_dir)))


def decode_message_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed product rows decoded from every message that decodes."""
    return M.message_products(M.decode_envelopes(read_messages(spark, data_dir)))


def malformed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that do not decode, with the first reason that applies."""
    return M.malformed_messages(M.decode_envelopes(read_messages(spark, data_dir)))


def last_message_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 20-second arrival window, the message a last-message-only consumer uses."""
    return M.last_message_per_window(read_messages(spark, data_dir))


def per_message_category_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per message, the top five categories per UTC month over its own rows."""
    decoded = M.decode_envelopes(read_messages(spark, data_dir))
    return M.per_message_top_categories(M.message_reviews(decoded), M.message_products(decoded))


def publish_review_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack reviews with their products into envelopes, publish them and read them back.

    Without a broker the topic is a folder of text lines, one value per line.
    """
    values = M.pack_review_envelopes(read_reviews(spark, data_dir), read_products(spark, data_dir))
    path = new_work_dir(spark, "review-topic")
    publish(values, fmt="text", path=path)
    return spark.read.text(path)


def envelope_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews packed into envelopes and decoded again; equal to the typed reviews."""
    values = M.pack_review_envelopes(read_reviews(spark, data_dir), read_products(spark, data_dir))
    # Few large messages come out of the packing aggregate; spread them evenly
    # before decoding, as a topic's partitions would.
    values = values.hint("rebalance")
    messages = values.selectExpr(
        "0 AS partition", "0L AS offset", "CAST(NULL AS TIMESTAMP) AS timestamp", "value"
    )
    return M.message_reviews(M.decode_envelopes(messages)).select(
        "reviewerID", "asin", "overall", "unixReviewTime", "reviewTime"
    )


def product_extract_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-text product extract restored to typed products."""
    return C.type_extract(read_product_extract(spark, data_dir))


def product_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog exported as CSV with categories as JSON text, read back."""
    path = new_work_dir(spark, "product-csv")
    C.export_products_csv(read_products(spark, data_dir), path)
    return C.read_products_csv(spark, path)
