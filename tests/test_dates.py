"""Review date text parsing against Python's calendar, on generated text."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revlens.functions.dates import text_month, utc_date

MDY = re.compile(r"([0-9]{1,2}) ([0-9]{1,2}), ([0-9]{4})")
ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})")

#: All white space, that of other scripts included.
SPACES = " \t\n\r\f\v\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))


def expected_month(text):
    if text is None:
        return None
    t = text.strip(SPACES)
    m = MDY.fullmatch(t)
    if m:
        month, day, year = (int(x) for x in m.groups())
    else:
        m = ISO.fullmatch(t)
        if not m:
            return None
        year, month, day = (int(x) for x in m.groups())
    try:
        parsed = dt.date(year, month, day)
    except ValueError:
        return None
    return f"{parsed.year:04d}-{parsed.month:02d}"


digits = st.integers(min_value=0, max_value=99).map(str)
padded = st.integers(min_value=0, max_value=99).map(lambda n: f"{n:02d}")
years = st.integers(min_value=0, max_value=9999).map(lambda n: f"{n:04d}")
space = st.sampled_from(["", " ", "  ", "\t", "\n", "\xa0", "\u3000 "])
mdy = st.builds(lambda a, m, d, y, b: f"{a}{m} {d}, {y}{b}", space, st.one_of(digits, padded), digits, years, space)
iso = st.builds(lambda a, y, m, d, b: f"{a}{y}-{m}-{d}{b}", space, years, padded, padded, space)
junk = st.sampled_from(["", "unknown", "n/a", "00 0, 0000", "2014-7-4", "07/04/2014", "07 4 2014", "7  4, 2014"])
texts = st.lists(st.one_of(mdy, iso, junk, st.none(), st.text(max_size=12)), min_size=1, max_size=300)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts)
def test_text_month_matches_calendar(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    got = {r.i: r.m for r in df.select("i", text_month("t").alias("m")).collect()}
    assert got == {i: expected_month(v) for i, v in enumerate(values)}


def test_utc_date_of_epoch(spark):
    # Seconds around midnight UTC, before and after 1970, far from the session's zone offset.
    epochs = [0, -1, 86399, 86400, 1391212799, 1391212800, -86401, 1405987200 + 3600 * 23]
    df = spark.createDataFrame([(e,) for e in epochs], "e long")
    got = [r.d for r in df.select(utc_date("e").alias("d")).collect()]
    assert got == [dt.datetime.fromtimestamp(e, dt.timezone.utc).date() for e in epochs]
