"""Calendar expressions used by the weekly and monthly jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day/month/two-digit-year text such as 15/6/20 or 2/11/19.
DMY_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2})\z"
# Two-digit years below this value belong to the 2000s, the rest to the 1900s.
CENTURY_CUT = 70


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_dmy_date(text, century_cut: int = CENTURY_CUT) -> Column:
    """Parse ``d/M/yy`` text into a DATE.

    Anything else (other layouts, impossible dates such as 31/6/19, empty
    text, NULL) becomes NULL instead of failing the job.
    """
    t = _col(text)
    day = F.regexp_extract(t, DMY_PATTERN, 1)
    month = F.regexp_extract(t, DMY_PATTERN, 2)
    yy = F.regexp_extract(t, DMY_PATTERN, 3)
    yy_num = F.when(yy != "", yy.cast("int"))
    year = F.when(yy_num < century_cut, yy_num + 2000).otherwise(yy_num + 1900)
    iso = F.concat_ws("-", year.cast("string"), month, day)
    return F.when(t.rlike(DMY_PATTERN), F.try_to_date(iso, "y-M-d"))


def monday_week_number(date) -> Column:
    """Monday-based week of the calendar year, 0 to 53.

    Week 1 is the first Monday-started week with at least four days in the
    year; days before it are week 0. This is the ISO week, except that days
    of January belonging to the previous ISO year are week 0 and days of
    December belonging to the next ISO year are week 53.
    """
    d = _col(date)
    iso = F.weekofyear(d)
    return (F.when((F.month(d) == 1) & (iso >= 52), F.lit(0))
            .when((F.month(d) == 12) & (iso == 1), F.lit(53))
            .otherwise(iso)).cast("int")


def weekday_name(date) -> Column:
    """Full English weekday name with a capital initial, e.g. Monday."""
    return F.date_format(_col(date), "EEEE")


def month_start(date) -> Column:
    """First day of the date's month, as a DATE."""
    return F.trunc(_col(date), "month")
