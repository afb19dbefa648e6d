"""Category labels of a product and the list text that carries them.

A product's ``categories`` is a list of paths, each root first. Jobs ignore
depth: every element of every non-null path is one label, compared as exact
text, so a repeated label counts again and equal text under different parents
is one category.
"""

from __future__ import annotations

import ast
import json

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def all_labels(categories: Column | str = "categories") -> Column:
    """Every element of every non-null path, null elements included, in order.

    Null, ``[]``, ``[[]]`` and null paths contribute nothing. Dropping null paths
    first matters: ``flatten`` of a list holding a null path is null.
    """
    cats = F.col(categories) if isinstance(categories, str) else categories
    return F.flatten(F.filter(cats, lambda path: path.isNotNull()))


def first_path_labels(categories: Column | str = "categories") -> Column:
    """Elements of the first path only; null when there is none.

    ``get`` returns null for ``[]`` instead of failing as indexing would.
    """
    cats = F.col(categories) if isinstance(categories, str) else categories
    return F.get(cats, 0)


def has_label(categories: Column | str = "categories") -> Column:
    """True when some non-null path holds a non-null element."""
    return F.exists(all_labels(categories), lambda label: label.isNotNull())


def _literal_to_json(text: str | None) -> str | None:
    """Parse Python list notation of category paths into JSON text, or None."""
    if text is None:
        return None
    try:
        value = ast.literal_eval(text.strip())
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    if not isinstance(value, list):
        return None
    for path in value:
        if path is None:
            continue
        if not isinstance(path, list):
            return None
        if any(label is not None and not isinstance(label, str) for label in path):
            return None
    try:
        # Two escapes may name the halves of one character; half of one alone is no text.
        return json.dumps(value, ensure_ascii=False).encode("utf-16", "surrogatepass").decode("utf-16")
    except UnicodeDecodeError:
        return None


@F.pandas_udf(T.StringType())
def _python_lists_as_json(texts: pd.Series) -> pd.Series:
    return texts.map(_literal_to_json, na_action="ignore")


def parse_category_text(text: Column | str) -> Column:
    """Restore nested category paths from Python list text.

    Returns a struct of ``categories`` (``array<array<string>>``) and ``bad``.
    ``None`` is a null path or label and ``nan`` (or null text) means no list;
    both give null categories with ``bad`` false. Any other text that is not a
    list of lists of quoted labels, such as a cut-off list or half of a character,
    gives null with ``bad`` true. Python escapes and quoting are honoured exactly, which is why
    the text goes through a vectorised Python literal parser instead of a JSON
    reader. The parsed lists travel back as JSON text and are typed in the JVM.
    """
    raw = F.col(text) if isinstance(text, str) else text
    is_nan = F.regexp_replace(raw, r"^\s+|\s+$", "") == F.lit("nan")
    json_text = F.when(raw.isNotNull() & ~is_nan, _python_lists_as_json(raw))
    cats = F.from_json(json_text, T.ArrayType(T.ArrayType(T.StringType())))
    bad = raw.isNotNull() & ~is_nan & json_text.isNull()
    return F.struct(cats.alias("categories"), bad.alias("bad"))


def parse_category_json(text: Column | str) -> Column:
    """Restore nested category paths from JSON text, as :func:`parse_category_text` does from Python's."""
    raw = F.col(text) if isinstance(text, str) else text
    cats = F.from_json(raw, T.ArrayType(T.ArrayType(T.StringType())))
    return F.struct(cats.alias("categories"), (raw.isNotNull() & cats.isNull()).alias("bad"))
