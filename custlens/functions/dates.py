"""Calendar rules: month keys, day serials, mixed date text and whole months.

Everything is a native Column expression; there is no per-row Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from custlens.functions.text import is_ascii_digits

# Epoch of the ledger's day serials: the registration date is this day plus n
# days.  A spreadsheet counts from 1899-12-30, two days earlier; pass that as
# ``epoch`` to read serials the way a spreadsheet program shows them.
SERIAL_EPOCH = "1900-01-01"
SPREADSHEET_EPOCH = "1899-12-30"

# The last day of the calendar that Spark's dates are defined for.
_LAST_DAY = "9999-12-31"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(c: Column | str) -> Column:
    """Date or timestamp to its ``yyyyMM`` month key (text; null stays null)."""
    return F.date_format(_col(c), "yyyyMM")


def month_start(key: Column | str) -> Column:
    """``yyyyMM`` month key to the first day of that month."""
    return F.to_date(_col(key), "yyyyMM")


def parse_datetime(c: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse zone-less date-time text; text that does not fit the format raises."""
    return F.to_timestamp_ntz(_col(c), F.lit(fmt))


def serial_to_date(c: Column | str, epoch: str = SERIAL_EPOCH) -> Column:
    """A day serial (digits, leading zeros allowed) to ``epoch`` plus that many days.

    Null if that day lies after the year 9999.
    """
    days, start = _col(c).try_cast("int"), F.to_date(F.lit(epoch))
    return F.when(days <= F.datediff(F.to_date(F.lit(_LAST_DAY)), start), F.date_add(start, days))


def parse_slash_or_dash_date(c: Column | str) -> Column:
    """``year/month/day`` or ``year-month-day`` with 1- or 2-digit month and day.

    Anything else, including impossible dates such as 2019/13/45, gives null.
    """
    c = _col(c)
    return (F.when(c.rlike(r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}\z"), F.try_to_date(c, "yyyy/M/d"))
            .when(c.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"), F.try_to_date(c, "yyyy-M-d")))


def repair_mixed_date(c: Column | str, epoch: str = SERIAL_EPOCH) -> Column:
    """Repair a column that mixes day serials and date text into one date.

    Digits are tested first: read as a date they would become a far-future
    year.  Null or unreadable text gives null.
    """
    c = _col(c)
    return F.when(is_ascii_digits(c), serial_to_date(c, epoch)).otherwise(parse_slash_or_dash_date(c))


def shift_months(c: Column | str, months: int) -> Column:
    """Add calendar months, keeping the day and clamping to the month's end."""
    return F.add_months(_col(c), months)


def whole_months_between(start: Column | str, end: Column | str) -> Column:
    """Completed calendar months from ``start`` to ``end`` (both dates).

    When end >= start: the largest m >= 0 with start + m months <= end.
    Otherwise -k for the largest k >= 0 with start - k months >= end.
    Adding months keeps the day of month, clamped to the month's last day.
    """
    s, e = _col(start), _col(end)
    m = (F.year(e) * 12 + F.month(e)) - (F.year(s) * 12 + F.month(s))
    shifted = F.add_months(s, m)
    return (F.when(s.isNull() | e.isNull(), F.lit(None))
            .when(e >= s, F.when(shifted > e, m - 1).otherwise(m))
            .otherwise(F.when(shifted < e, m + 1).otherwise(m))).cast("int")


def to_date_literal(value: str | dt.date) -> Column:
    """A date literal from ISO text or a ``datetime.date``."""
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))
