"""Lenient timestamp parsing and calendar helpers for ``timestamp_ntz`` columns.

Everything is computed from the wall-clock fields, so results never depend on
the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType

from ordercraft.functions.keys import strip_space


# Accepted full-text date patterns, tried in this order:
#   yyyy-MM-dd, yyyy-MM-dd HH:mm:ss, yyyy-MM-dd'T'HH:mm:ss, M/d/yyyy.
_ISO = r"^\d{4}-\d{2}-\d{2}(?:[ T]\d{2}:\d{2}:\d{2})?$"
_US = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"


def parse_timestamp(col: Column | str, data_type=None) -> Column:
    """Parse a date text into ``timestamp_ntz``; anything unparseable is null.

    Accepts ``yyyy-MM-dd``, ``yyyy-MM-dd HH:mm:ss``, ``yyyy-MM-dd'T'HH:mm:ss``
    and month-first ``M/d/yyyy`` after removing outer whitespace.  Impossible
    calendar dates (``2026-02-30``), day-first texts, day serial numbers and
    words are null.  Timestamp columns are only cast.

    A pattern test gates a text-to-``timestamp_ntz`` cast, which checks the
    calendar and never involves the session time zone.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(data_type, (TimestampNTZType, TimestampType, DateType)):
        return c.cast("timestamp_ntz")
    s = strip_space(c.cast("string"))
    iso = F.when(s.rlike(_ISO), s.try_cast("timestamp_ntz"))
    us = F.when(s.rlike(_US), F.regexp_replace(s, _US, "$3-$1-$2").try_cast("timestamp_ntz"))
    return F.coalesce(iso, us)


def day_of(col: Column | str) -> Column:
    """Calendar day of a timestamp."""
    return F.to_date(F.col(col) if isinstance(col, str) else col)


def month_end(col: Column | str) -> Column:
    """Month bucket labelled by the month's last day (2024-01-31 for January)."""
    return F.last_day(F.col(col) if isinstance(col, str) else col)


def _ntz(day: dt.date | str) -> Column:
    text = day.isoformat() if isinstance(day, dt.date) else str(day)
    return F.lit(text).cast("date").cast("timestamp_ntz")


def period_predicate(
    col: Column | str, start: dt.date | str | None = None, end: dt.date | str | None = None
) -> Column | None:
    """Calendar-day period test with both ends inclusive, or None when open.

    Written as a half-open timestamp range so the filter reaches the Parquet
    scan: an order at 23:30 on ``end`` is inside, midnight after it is not.
    """
    c = F.col(col) if isinstance(col, str) else col
    cond = None
    if start is not None:
        cond = c >= _ntz(start)
    if end is not None:
        upper = c < F.date_add(F.lit(str(end)).cast("date"), 1).cast("timestamp_ntz")
        cond = upper if cond is None else cond & upper
    return cond


def epoch_micros(column: Column | str) -> Column:
    """Microseconds of a zone-free timestamp since 1970, whatever the session's time zone."""
    c = F.col(column) if isinstance(column, str) else column
    seconds = F.datediff(c, F.lit("1970-01-01").cast("date")).cast("bigint") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")
