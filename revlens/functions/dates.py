"""Date expressions that never depend on the session time zone.

Months are UTC calendar months. Epoch seconds go through the day number
(``floor(epoch / 86400)``), which ``date_from_unix_date`` maps to a date with no
zone involved, so a cluster in any zone puts a review in the same month.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400

# Review date text forms: "MM d, yyyy" (month and day of one or two digits) and ISO "yyyy-MM-dd".
MONTH_DAY_YEAR_PATTERN = r"^([0-9]{1,2}) ([0-9]{1,2}), ([0-9]{4})$"
ISO_DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def _day_number(epoch: Column) -> Column:
    """Days since 1970, if they fall in years 1 to 9999."""
    day = F.floor(epoch / SECONDS_PER_DAY)
    return F.when(day.between(-719162, 2932896), day).try_cast("int")


def utc_date(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of an epoch-seconds column; null for null and for times beyond the calendar."""
    epoch = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    return F.date_from_unix_date(_day_number(epoch))


def utc_year(epoch_seconds: Column | str) -> Column:
    return F.year(utc_date(epoch_seconds)).cast("int")


def utc_month(epoch_seconds: Column | str) -> Column:
    return F.month(utc_date(epoch_seconds)).cast("int")


def _strip(text: Column) -> Column:
    """Text without outer white space, that of other scripts included."""
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def _checked_date(year: Column, month: Column, day: Column) -> Column:
    """The date if it exists in the calendar (year 1 or later), else null."""
    iso = F.concat_ws(
        "-", F.lpad(year, 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0")
    )
    parsed = F.try_to_date(iso, "yyyy-MM-dd")
    return F.when(year.cast("int") >= 1, parsed)


def text_date(review_time: Column | str) -> Column:
    """Parse review date text as ``M d, yyyy`` or ``yyyy-MM-dd`` after trimming.

    Month and day may have one or two digits in the first form. Text that fits
    neither form, or names a day missing from the calendar, gives null.
    """
    raw = F.col(review_time) if isinstance(review_time, str) else review_time
    text = _strip(raw)
    mdy = _checked_date(
        F.regexp_extract(text, MONTH_DAY_YEAR_PATTERN, 3),
        F.regexp_extract(text, MONTH_DAY_YEAR_PATTERN, 1),
        F.regexp_extract(text, MONTH_DAY_YEAR_PATTERN, 2),
    )
    iso = _checked_date(
        F.regexp_extract(text, ISO_DATE_PATTERN, 1),
        F.regexp_extract(text, ISO_DATE_PATTERN, 2),
        F.regexp_extract(text, ISO_DATE_PATTERN, 3),
    )
    return (
        F.when(text.rlike(MONTH_DAY_YEAR_PATTERN), mdy)
        .when(text.rlike(ISO_DATE_PATTERN), iso)
    )


def text_month(review_time: Column | str) -> Column:
    """Month of the review date text as ``yyyy-MM``; null when the text gives no date."""
    return F.date_format(text_date(review_time), "yyyy-MM")
