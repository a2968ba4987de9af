"""Engagement metrics over the message mart (dim_messages).

Distinct counts are exact; Spark plans them as a two-level aggregation
(first on (group, value), then per group), so a hot day or a hot user does not
concentrate raw rows in one task.  Ranges are half-open [start, end)."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from msgpulse.functions.time import day_bucket, engagement_deadline, seconds_between
from msgpulse.schemas import USER_MESSAGE_COLUMNS

# Default reporting range of the dashboard metrics, UTC.
DEFAULT_START = _dt.datetime(2025, 3, 10)
DEFAULT_END = _dt.datetime(2025, 4, 20)


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return F.lit(value).cast("timestamp")
    if isinstance(value, _dt.date) and not isinstance(value, _dt.datetime):
        value = _dt.datetime(value.year, value.month, value.day)
    return F.lit(value).cast("timestamp")


def in_range(col: str, start, end) -> Column:
    """start <= col < end; NULL times fall in no range."""
    return (F.col(col) >= _ts(start)) & (F.col(col) < _ts(end))


def is_inbound() -> Column:
    """Messages sent by users; the direction must be exactly 'inbound'."""
    return F.coalesce(F.col("direction") == F.lit("inbound"), F.lit(False))


def is_outbound() -> Column:
    return F.coalesce(F.col("direction") == F.lit("outbound"), F.lit(False))


def is_engaged(days: int = 7) -> Column:
    """Latest status exactly 'read', at or after insertion and before the deadline."""
    t = F.col("last_status_timestamp")
    ins = F.col("inserted_at")
    return F.coalesce((F.col("last_status") == F.lit("read")) & (t >= ins)
                      & (t < engagement_deadline(ins, days)), F.lit(False))


def inbound_messages(dim: DataFrame) -> DataFrame:
    return dim.where(is_inbound())


def engaged_rows(dim: DataFrame, days: int = 7) -> DataFrame:
    return dim.where(is_engaged(days))


def involving_user(dim: DataFrame, user_id) -> DataFrame:
    """Rows the user sent or received; the id (text, or a Column such as a
    scalar subquery) is compared exactly, not cleaned.  A blank id matches
    nothing."""
    u = user_id if isinstance(user_id, Column) else F.lit(user_id)
    return dim.where(((F.col("masked_from_addr") == u) | (F.col("masked_addressees") == u)) & (u != F.lit("")))


def daily_active_users(dim: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Distinct inbound senders per UTC day of insertion, in [start, end)."""
    return (dim.where(is_inbound() & in_range("inserted_at", start, end))
               .groupBy(day_bucket("inserted_at").alias("day"))
               .agg(F.count_distinct("masked_from_addr").alias("active_users"))
               .orderBy("day"))


def daily_engaged_users(dim: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
                        days: int = 7) -> DataFrame:
    """Distinct recipients of engaged rows per UTC day of the read, in [start, end)."""
    return (dim.where(is_engaged(days) & in_range("last_status_timestamp", start, end))
               .groupBy(day_bucket("last_status_timestamp").alias("day"))
               .agg(F.count_distinct("masked_addressees").alias("engaged_users"))
               .orderBy("day"))


def status_summary(dim: DataFrame, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Mart rows per latest status (both directions, 'unknown' included)."""
    return (dim.where(in_range("inserted_at", start, end))
               .groupBy("last_status").agg(F.count(F.lit(1)).alias("count"))
               .orderBy("last_status"))


def total_active_users(dim: DataFrame) -> DataFrame:
    """All-time distinct inbound senders; always exactly one row."""
    return dim.where(is_inbound()).agg(
        F.count_distinct("masked_from_addr").alias("total_active_users"))


def total_engaged_users(dim: DataFrame, days: int = 7) -> DataFrame:
    """All-time distinct recipients of engaged rows; always exactly one row."""
    return dim.where(is_engaged(days)).agg(
        F.count_distinct("masked_addressees").alias("total_engaged_users"))


def engaged_messages(dim: DataFrame, days: int = 7) -> DataFrame:
    """Mart rows that count as engaged, with the read delay in seconds."""
    return dim.where(is_engaged(days)).select(
        "id", "uuid", "direction", "masked_addressees", "inserted_at", "last_status_timestamp",
        seconds_between("last_status_timestamp", "inserted_at").alias("read_delay_seconds"))


def user_messages(dim: DataFrame, user_id, start=_dt.datetime(2025, 3, 1),
                  end=_dt.datetime(2025, 5, 1)) -> DataFrame:
    """One user's messages in [start, end), ordered by time, id, status.

    The sort is a distributed range-partitioned sort; the filter is pushed to
    the mart scan."""
    if user_id is None or (isinstance(user_id, str) and user_id == ""):
        return dim.where(F.lit(False)).select(*USER_MESSAGE_COLUMNS)
    return (involving_user(dim, user_id).where(in_range("inserted_at", start, end))
            .select(*USER_MESSAGE_COLUMNS)
            .orderBy(F.col("inserted_at").asc_nulls_last(), "id", "last_status"))
