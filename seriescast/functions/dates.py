"""Date and time expressions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Accepted spellings of a report day, after trimming white space.
ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SLASH_DAY = r"^[0-9]{4}/[0-9]{2}/[0-9]{2}$"
ISO_DAY_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"

# Log time text: local wall time with milliseconds after a comma.
LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss,SSS"


def as_date(value) -> dt.date:
    """Accept a date, datetime or ISO text and return a date."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def trim_space(text: Column) -> Column:
    """Strip leading and trailing white space (tabs and newlines too)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_report_day(text: Column) -> Column:
    """Parse a raw report day, or NULL when it is not a real calendar day.

    Valid spellings are yyyy-MM-dd, yyyy/MM/dd and yyyy-MM-ddTHH:mm:ss (the
    date part is taken), surrounded by any white space.  Impossible days such
    as 2021-02-30 and other layouts (dd.MM.yyyy, 'n/a') give NULL.
    """
    t = trim_space(text)
    return (
        F.when(t.rlike(ISO_DAY), F.call_function("try_to_date", t, F.lit("yyyy-MM-dd")))
        .when(t.rlike(SLASH_DAY), F.call_function("try_to_date", t, F.lit("yyyy/MM/dd")))
        .when(
            t.rlike(ISO_DAY_TIME)
            & F.call_function("try_to_timestamp", t, F.lit("yyyy-MM-dd'T'HH:mm:ss")).isNotNull(),
            F.call_function("try_to_date", F.substring(t, 1, 10), F.lit("yyyy-MM-dd")),
        )
    )


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant on the UTC calendar, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight_after(day) -> dt.datetime:
    """The instant at which the UTC day ``day`` ends (exclusive upper bound)."""
    d = as_date(day) + dt.timedelta(days=1)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def month_day_weekday(date: Column) -> list[Column]:
    """Month 1-12, day of month 1-31 and weekday with Monday = 0."""
    return [
        F.month(date).cast("int").alias("month"),
        F.dayofmonth(date).cast("int").alias("day"),
        F.weekday(date).cast("int").alias("weekday"),
    ]


def iso_text(date: Column) -> Column:
    """A date written as yyyy-MM-dd text."""
    return F.date_format(date, "yyyy-MM-dd")


def wall_time(ts: Column, zone: str | Column) -> Column:
    """The wall-clock time (without zone) of an instant in ``zone``, whatever the session zone."""
    target = F.lit(zone) if isinstance(zone, str) else zone
    return F.convert_timezone(F.current_timezone(), target, ts.cast("timestamp_ntz"))


def local_log_time(ts: Column, zone: str | Column) -> Column:
    """Render an instant as wall time in ``zone`` with millisecond text (milliseconds truncated)."""
    return F.date_format(wall_time(ts, zone), LOG_TIME_FORMAT)


def local_day(ts: Column, zone: str | Column) -> Column:
    """The calendar day of an instant in ``zone``."""
    return F.to_date(wall_time(ts, zone))
