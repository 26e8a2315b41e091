"""Time expressions.  All times are zone-less (``timestamp_ntz``) so results never depend on
the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Start of the hourly population span; the default origin of elapsed indexes.
POPULATION_ORIGIN = dt.datetime(2024, 2, 19, 0, 0, 0)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def compose_time(date_col: str | Column, hour_col: str | Column) -> Column:
    """``yyyyMMdd`` text plus an hour count as a zone-less timestamp."""
    day = F.to_timestamp_ntz(_col(date_col), F.lit("yyyyMMdd"))
    return F.timestamp_add("HOUR", _col(hour_col), day)


def time_text(ts: str | Column) -> Column:
    """Timestamp as ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def parse_date(text: str | Column, fmt: str = "yyyyMMdd") -> Column:
    return F.to_date(_col(text), fmt)


def parse_stamp(text: str | Column, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to ``timestamp_ntz``; unparsable text gives NULL instead of failing the job."""
    return F.try_to_timestamp(_col(text), F.lit(fmt)).cast("timestamp_ntz")


def ntz_literal(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def _elapsed_seconds(ts: Column, origin: Column) -> Column:
    return F.timestamp_diff("SECOND", origin, ts)


def hours_since(ts: str | Column, origin: Column | dt.datetime = POPULATION_ORIGIN) -> Column:
    """Whole hours from ``origin`` to ``ts``, floored (also before the origin)."""
    o = ntz_literal(origin) if isinstance(origin, dt.datetime) else origin
    return F.floor(_elapsed_seconds(_col(ts), o) / F.lit(3600)).cast("bigint")


def days_since(ts: str | Column, origin: Column | dt.datetime = POPULATION_ORIGIN) -> Column:
    """Whole days from ``origin`` to ``ts``, floored (also before the origin)."""
    o = ntz_literal(origin) if isinstance(origin, dt.datetime) else origin
    return F.floor(_elapsed_seconds(_col(ts), o) / F.lit(86400)).cast("bigint")


def calendar_columns(ts: str | Column) -> dict[str, Column]:
    """Known-future calendar inputs: hour, day of month, weekday (Monday 0) and month."""
    t = _col(ts)
    return {
        "hour": F.hour(t).cast("int"),
        "day": F.dayofmonth(t).cast("int"),
        "day_of_week": F.weekday(t).cast("int"),
        "month": F.month(t).cast("int"),
    }


def month_start(yyyymm: str | Column) -> Column:
    """``yyyyMM`` text to the first day of that month."""
    return F.to_date(_col(yyyymm), "yyyyMM")


def month_days(first_day: str | Column) -> Column:
    """Every date of the month starting at ``first_day`` (real calendar, leap days included)."""
    d = _col(first_day)
    return F.sequence(d, F.last_day(d))


def last_days(first_day: str | Column, n: int) -> Column:
    """The last ``n`` dates of the month starting at ``first_day``."""
    end = F.last_day(_col(first_day))
    return F.sequence(F.date_sub(end, n - 1), end)


def epoch_seconds(day: str | Column) -> Column:
    """Seconds from 1970-01-01 00:00 to midnight of ``day``, with no zone offset."""
    return F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            _col(day).cast("timestamp_ntz"))
