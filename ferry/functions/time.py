"""Load windows as Column predicates.

A day starts at midnight.  Bounds are built as date literals cast to the time
column's own type, so the column itself is never wrapped in a function and the
comparison reaches the source as a pushed filter.  For ``TIMESTAMP_NTZ`` columns
the result does not depend on the session time zone; for ``TIMESTAMP`` columns
the session zone defines the day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    """Accept ``date`` objects or ISO strings."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def day_start(day: DateLike, dtype: T.DataType | None = None) -> Column:
    """Midnight at the start of ``day`` as a literal of the time column's type."""
    lit = F.lit(as_date(day).isoformat()).cast("date")
    if isinstance(dtype, T.DateType):
        return lit
    if isinstance(dtype, T.TimestampType):
        return lit.cast("timestamp")
    return lit.cast("timestamp_ntz")


def _end_of_day_second(day: DateLike, dtype: T.DataType | None) -> Column:
    """``day 23:59:59`` (whole second) as a literal of the column's type."""
    text = f"{as_date(day).isoformat()} 23:59:59"
    if isinstance(dtype, T.TimestampType):
        return F.lit(text).cast("timestamp")
    if isinstance(dtype, T.DateType):
        return F.lit(as_date(day).isoformat()).cast("date")
    return F.lit(text).cast("timestamp_ntz")


def history_window(time_col: str, run_date: DateLike, dtype: T.DataType | None = None) -> Column:
    """All rows before the run date's midnight (NULL times never match)."""
    return F.col(time_col) < day_start(run_date, dtype)


def half_open_window(
    time_col: str, first_day: DateLike, run_date: DateLike, dtype: T.DataType | None = None
) -> Column:
    """Rows from ``first_day`` 00:00:00 up to the run date's midnight, exclusive."""
    col = F.col(time_col)
    return (col >= day_start(first_day, dtype)) & (col < day_start(run_date, dtype))


def legacy_history_window(
    time_col: str, last_day: DateLike, dtype: T.DataType | None = None
) -> Column:
    """The old loader's history window: ``time <= last_day 23:59:59`` (inclusive).

    Rows later than 23:59:59 by a fraction of a second fall outside it.
    """
    return F.col(time_col) <= _end_of_day_second(last_day, dtype)


def legacy_day_window(time_col: str, day: DateLike, dtype: T.DataType | None = None) -> Column:
    """The old loader's one-day window: ``day 00:00:00 <= time <= day 23:59:59``."""
    col = F.col(time_col)
    return (col >= day_start(day, dtype)) & (col <= _end_of_day_second(day, dtype))
