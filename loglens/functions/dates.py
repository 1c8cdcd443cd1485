"""Date helpers for nightly reports and epoch timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000


def previous_day(run_date: str | dt.date | None = None) -> Column:
    """The calendar day before ``run_date`` (default: today) as ``yyyy-MM-dd``.

    The result is a constant expression, so Catalyst folds it into a literal and
    a filter on it is pushed down to the Parquet scan.
    """
    base = F.current_date() if run_date is None else F.lit(str(run_date)).cast("date")
    return F.date_format(F.date_sub(base, 1), "yyyy-MM-dd")


def utc_day_of_epoch_millis(ms: Column) -> Column:
    """UTC calendar date of an epoch-milliseconds value, independent of the session zone."""
    days = F.floor(ms.cast("decimal(20,0)") / F.lit(MILLIS_PER_DAY))
    return F.date_from_unix_date(days.try_cast("int"))


def utc_day_of_timestamp(ts: Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session time zone."""
    days = F.floor(F.unix_seconds(ts).cast("decimal(20,0)") / F.lit(86_400))
    return F.date_from_unix_date(days.try_cast("int"))
