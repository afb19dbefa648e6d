"""Envelope messages and the split-form tables they carry.

A message value is a JSON object ``{"metadata": TEXT, "review": TEXT}`` whose
two fields are JSON text of a table: split form ``{"columns": [...],
"data": [[...], ...]}`` or a list of records. Decoding parses each level into
a VARIANT on the executors, so JSON types survive: a code sent as a JSON
number is told apart from one sent as a string, and times written as
``1404950400.0`` are recognised as whole numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Columns of the review table inside an envelope, in wire order.
REVIEW_FIELDS = ["reviewerID", "asin", "overall", "unixReviewTime", "reviewTime"]
#: Columns of the product table inside an envelope, in wire order.
PRODUCT_FIELDS = ["asin", "title", "price", "categories"]

_NUMERIC_KINDS = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_numeric(v: Column) -> Column:
    return _kind(v).rlike(_NUMERIC_KINDS)


def variant_string(v: Column) -> Column:
    """A JSON string as is; other JSON types give null."""
    return F.when(_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))


def variant_double(v: Column) -> Column:
    """A JSON number as double; other JSON types give null."""
    return F.when(is_numeric(v), F.try_variant_get(v, "$", "double"))


def _whole(v: Column) -> Column:
    """A JSON number with zero fraction, all of up to 38 digits kept; anything else gives null."""
    number = F.try_variant_get(v, "$", "double")
    return F.when(is_numeric(v) & (number == F.rint(number)), F.try_variant_get(v, "$", "decimal(38,0)"))


def variant_whole_long(v: Column) -> Column:
    """A JSON number with zero fraction as bigint; anything else gives null."""
    return _whole(v).try_cast("bigint")


def variant_code(v: Column) -> Column:
    """A product code: a JSON string as is, a whole JSON number as its integer text."""
    return F.coalesce(variant_string(v), _whole(v).cast("string"))


def parse_json_text(text: Column) -> Column:
    """The one JSON value that a text holds; null for anything else.

    The parser stops after a first value, so the text is read as part of a list
    with an end mark: text that follows the value then breaks or lengthens it.
    """
    parsed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"end of text"]'))), "$", "array<variant>")
    return F.when(F.size(parsed) == 2, F.get(parsed, 0))


def evaluate_once(value: Column) -> Column:
    """``value`` unchanged, computed once per row where it is selected.

    Catalyst freely inlines a column into every expression that reads it: into
    pushed-down filters, into lambda bodies and into a generator's loop, where
    a parsed payload would then be parsed again for every element. Expressions
    that are not deterministic are never inlined, so a condition that is always
    true but not deterministic pins the parse to the projection that selects it.
    (A random number is not compared directly, as Catalyst knows its range and
    would drop the condition.)
    """
    return F.when(F.rand(0) + F.lit(1.0) > F.lit(0.0), value)


def table_parts(text: Column) -> dict[str, Column]:
    """Parsed pieces of a table text: ``columns``, ``data`` and ``records``.

    Select them as columns; each is evaluated once per message (see
    :func:`evaluate_once`), however many rows or checks read it afterwards.
    """
    payload = evaluate_once(parse_json_text(text))
    return {
        "columns": evaluate_once(F.try_variant_get(payload, "$.columns", "array<string>")),
        "data": evaluate_once(F.try_variant_get(payload, "$.data", "array<array<variant>>")),
        "records": evaluate_once(F.try_variant_get(payload, "$", "array<map<string,variant>>")),
    }


def split_form_ok(columns: Column, data: Column) -> Column:
    """True for a split table whose every data row is as long as its columns.

    Row lengths are taken with a lambda that refers to nothing outside the
    row, so the optimizer never inlines the parse of the table into a per-row
    evaluation.
    """
    lengths = F.transform(data, lambda row: F.coalesce(F.size(row), F.lit(-1)))
    n = F.size(columns)
    return F.coalesce(
        columns.isNotNull()
        & data.isNotNull()
        & ((F.size(data) == 0) | ((F.array_min(lengths) == n) & (F.array_max(lengths) == n))),
        F.lit(False),
    )


def records_ok(records: Column) -> Column:
    """True for a JSON list whose every element is an object."""
    return F.coalesce(
        records.isNotNull() & ~F.exists(records, lambda rec: rec.isNull()), F.lit(False)
    )


def envelope_texts(value: Column) -> tuple[Column, Column, Column]:
    """``(metadata_text, review_text, ok)`` of an envelope; ok needs two string fields."""
    env = parse_json_text(value)
    meta = F.try_variant_get(env, "$.metadata", "variant")
    review = F.try_variant_get(env, "$.review", "variant")
    ok = F.coalesce((_kind(meta) == "STRING") & (_kind(review) == "STRING"), F.lit(False))
    return variant_string(meta), variant_string(review), ok


def cell(value: Column) -> Column:
    """A table cell for the wire: strings, numbers and null keep their JSON type."""
    return value.cast("variant")


def row_json(*values: Column) -> Column:
    """One split-form data row as JSON text, e.g. ``["A1", 5.0, null]``."""
    return F.to_json(F.array(*[cell(v) for v in values]))


def split_table_json(columns: list[str], rows_json: Column) -> Column:
    """Split-form table text from its column names and an array of row JSON texts."""
    header = ", ".join(f'"{c}"' for c in columns)
    return F.concat(
        F.lit(f'{{"columns": [{header}], "data": ['),
        F.array_join(F.coalesce(rows_json, F.array().cast("array<string>")), ", "),
        F.lit("]}"),
    )
