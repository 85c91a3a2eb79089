"""Date parsing for landed text.

Landed dates are accepted only as ``YYYY-M-D`` (one or two digits for month and
day). Other layouts, impossible calendar dates and padded text give NULL, so a
bad value never raises and never shifts into a neighbouring day.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caretrail.functions._col import as_column

# Accepted shape of a landed date: four-digit year, then one or two digits each for month and day.
LANDED_DATE_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
# HL7 v2 dates: exactly eight digits, year, month, day.
COMPACT_DATE_PATTERN = r"^[0-9]{8}$"


def parse_calendar_date(c: Column | str) -> Column:
    """``YYYY-M-D`` text to a date; anything else, including impossible dates, to NULL."""
    c = as_column(c)
    return F.when(c.rlike(LANDED_DATE_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def parse_compact_date(c: Column | str) -> Column:
    """``YYYYMMDD`` text to a date; anything else to NULL."""
    c = as_column(c)
    return F.when(c.rlike(COMPACT_DATE_PATTERN), F.try_to_date(c, "yyyyMMdd"))


def age_in_years(birth: Column | str, on: Column | str) -> Column:
    """Whole years completed between ``birth`` and ``on`` (negative if born later)."""
    birth, on = as_column(birth), as_column(on)
    years = F.year(on) - F.year(birth)
    before_birthday = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth))
    )
    return years - F.when(before_birthday, 1).otherwise(0)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(as_column(ts)) / F.lit(86400)).cast("int"))


def utc_timestamp(value) -> Column:
    """A timestamp literal for a naive datetime read as UTC (or an aware one), session-zone free."""
    import calendar
    import datetime as dt

    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    micros = calendar.timegm(value.timetuple()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))
