"""Calendar functions over epoch-millisecond event times.

All results are UTC wall-clock ``timestamp_ntz`` values computed by adding an
interval to the epoch, so they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.functions.util import as_col

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def epoch_ms_to_timestamp(ts) -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz`` keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", as_col(ts), F.expr(_EPOCH))


def epoch_ms_to_second(ts) -> Column:
    """Epoch milliseconds to a UTC ``timestamp_ntz`` rounded down to the second."""
    return F.timestamp_add("SECOND", F.floor(as_col(ts) / 1000), F.expr(_EPOCH))


def epoch_ms_to_date(ts) -> Column:
    """The UTC calendar date of epoch milliseconds."""
    return F.to_date(epoch_ms_to_timestamp(ts))


def weekday_number(t, first_day: str = "monday") -> Column:
    """Day of the week 0-6, counting from Monday or from Sunday."""
    t = as_col(t)
    if first_day == "monday":
        return F.weekday(t)
    if first_day == "sunday":
        return F.dayofweek(t) - 1
    raise ValueError(f"first_day must be 'monday' or 'sunday', not {first_day!r}")


def calendar_columns(t, first_day: str = "monday") -> list[Column]:
    """hour, day of month, ISO week, month, calendar year and weekday of ``t``."""
    t = as_col(t)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        weekday_number(t, first_day).cast("int").alias("weekday"),
    ]


def time_of_day(t) -> Column:
    """The clock time of a timestamp as text, ``HH:mm:ss.SSS``."""
    return F.date_format(as_col(t), "HH:mm:ss.SSS")


def elapsed_minutes(start, end) -> Column:
    """Whole minutes from ``start`` to ``end``; the fraction of a minute is dropped."""
    return F.timestamp_diff("MINUTE", as_col(start), as_col(end))
