"""Dashboard figures served from a stored, date-divided mart.

At scale the mart is built once (``refresh.refresh_marts`` or
``refresh.write_partitioned_mart``) and every dashboard question reads only
the insertion dates it needs: the date filter prunes whole folders before any
file is opened.  Engaged users are counted by read day, and a read counts only
within seven days of insertion, so their read window needs insertion dates
from seven days before its start."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from msgpulse.operators import metrics
from msgpulse.plans.analytics import metrics_long_form
from msgpulse.plans.refresh import read_partitioned_mart


def _as_dt(value) -> _dt.datetime:
    if isinstance(value, _dt.datetime):
        return value
    if isinstance(value, _dt.date):
        return _dt.datetime(value.year, value.month, value.day)
    return _dt.datetime.fromisoformat(str(value))


def mart_for_ranges(spark: SparkSession, path: str, *ranges, engaged_days: int = 7) -> DataFrame:
    """The stored mart restricted to the insertion dates that the given ranges
    (and reads up to ``engaged_days`` after insertion) can touch."""
    starts = [_as_dt(r[0]) for r in ranges]
    ends = [_as_dt(r[1]) for r in ranges]
    lo = min(starts) - _dt.timedelta(days=engaged_days)
    return read_partitioned_mart(spark, path, lo, max(ends))


def daily_active_users(spark: SparkSession, path: str, start=metrics.DEFAULT_START,
                       end=metrics.DEFAULT_END) -> DataFrame:
    return metrics.daily_active_users(read_partitioned_mart(spark, path, start, end), start, end)


def daily_engaged_users(spark: SparkSession, path: str, start=metrics.DEFAULT_START,
                        end=metrics.DEFAULT_END, days: int = 7) -> DataFrame:
    dim = mart_for_ranges(spark, path, (start, end), engaged_days=days)
    return metrics.daily_engaged_users(dim, start, end, days)


def status_summary(spark: SparkSession, path: str, start=metrics.DEFAULT_START,
                   end=metrics.DEFAULT_END) -> DataFrame:
    return metrics.status_summary(read_partitioned_mart(spark, path, start, end), start, end)


def range_report(spark: SparkSession, path: str, active_range=None, engaged_range=None,
                 summary_range=None) -> DataFrame:
    """The ranged dashboard series (no all-time totals) in long form, from
    one pruned read of the stored mart."""
    default = (metrics.DEFAULT_START, metrics.DEFAULT_END)
    ranges = [active_range or default, engaged_range or default, summary_range or default]
    dim = mart_for_ranges(spark, path, *ranges)
    return metrics_long_form(dim, *ranges, totals=False)
