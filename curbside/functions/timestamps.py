"""Parsing of the till's text timestamps.

Order and service times arrive as text. Only the layout
``yyyy-MM-dd HH:mm:ss`` (a ``T`` may replace the space) with an optional
fraction of up to six digits counts as a time; the calendar date and clock
time must also be valid. Anything else (empty text, ``N/A``, day-first
layouts, impossible dates) yields NULL instead of failing the job, whatever
the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout of an order time: date, a space or 'T', time, optional fraction.
ORDER_TS_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_time(c: Column | str) -> Column:
    """Text to ``timestamp_ntz``; NULL unless the text has the accepted layout
    and names a real date and time."""
    c = _col(c)
    return F.when(c.rlike(ORDER_TS_PATTERN), c.try_cast("timestamp_ntz"))


def order_time(text: str) -> str:
    """:func:`parse_order_time` as an SQL expression of a text expression."""
    return f"CASE WHEN {text} RLIKE r'{ORDER_TS_PATTERN}' THEN try_cast({text} AS TIMESTAMP_NTZ) END"


def month_start(ts: Column | str) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


_EPOCH = "1970-01-01 00:00:00"


def wall_clock_to_instant(ts: Column | str) -> Column:
    """A ``timestamp_ntz`` wall-clock time as the ``timestamp`` instant with
    the same reading in UTC, whatever the session time zone. Event-time
    watermarks need an instant type."""
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH).cast("timestamp_ntz"), _col(ts))
    return F.timestamp_micros(micros)


def instant_to_wall_clock(ts: Column | str) -> Column:
    """Inverse of :func:`wall_clock_to_instant`."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(_col(ts)), F.lit(_EPOCH).cast("timestamp_ntz"))
