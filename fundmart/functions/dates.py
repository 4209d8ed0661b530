"""Date parsing and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundmart.functions.text import strip_space

# The three accepted layouts of date text, as (shape, parse pattern). Day
# always precedes month when the year comes last.
DATE_FORMS = (
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$", "d-M-yyyy"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "d/M/yyyy"),
)

_MICROS_PER_DAY = 86_400_000_000


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_mixed_date(col: Column | str, forms=DATE_FORMS) -> Column:
    """Parse mixed-format date text into a date; anything else gives null.

    The text is stripped of outer white space and must match one of the
    listed shapes exactly (ASCII digits, four-digit year). Parsing is strict,
    so impossible dates such as 31/02/2024 give null instead of rolling over.
    Times of day, month names and other layouts never match a shape."""
    s = strip_space(_col(col))
    out = None
    for shape, pattern in forms:
        parsed = F.try_to_date(s, pattern)
        out = F.when(s.rlike(shape), parsed) if out is None else out.when(s.rlike(shape), parsed)
    return out


def date_key(col: Column | str) -> Column:
    """Integer key yyyymmdd of a date."""
    d = _col(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def utc_date(col: Column | str) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(col))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def calendar_attributes(col: Column | str) -> dict[str, Column]:
    """Calendar columns of the date dimension, keyed by output name."""
    d = _col(col)
    return {
        "date_key": date_key(d),
        "full_date": d,
        "year": F.year(d).cast("int"),
        "quarter": F.quarter(d).cast("int"),
        "month": F.month(d).cast("int"),
        "month_name": F.date_format(d, "MMMM"),
        "day": F.dayofmonth(d).cast("int"),
        "day_of_week": F.date_format(d, "EEEE"),
        "is_weekend": F.weekday(d).isin(5, 6).cast("int"),
        "is_month_end": (d == F.last_day(d)).cast("int"),
    }
