"""Comparison helpers for the tests."""

from __future__ import annotations

import math
from collections import Counter


def norm(v):
    """A hashable, rounding-tolerant form of a value for multiset comparison."""
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(tuple(v))
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], Counter]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, Counter(tuple(norm(x) for x in r) for r in res.fetchall())


def assert_same(df, con, sql: str) -> None:
    cols, expected = sql_rows(con, sql)
    assert df.columns == cols
    got = rows_of(df)
    missing, extra = expected - got, got - expected
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
