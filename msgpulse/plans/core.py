"""Jobs for the staging relations, the mart and the dashboard metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgpulse.operators import dedup, marts, metrics
from msgpulse.operators import statuses as st
from msgpulse.plans.inputs import (
    loaded_messages, loaded_statuses, mart, staged_messages, staged_statuses, status_pairs,
)


def staging_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Loaded messages with the rapid-repeat flag."""
    return staged_messages(spark, base_dir)


def staging_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid loaded status events."""
    return staged_statuses(spark, base_dir)


def status_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every loaded status event labelled valid or invalid."""
    return st.label_statuses(loaded_statuses(spark, base_dir)).select(
        "id", "status", "uuid", "message_uuid", "validation_status")


def content_occurrences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrence number, previous time and gap per message of each content."""
    return dedup.content_occurrences(loaded_messages(spark, base_dir))


def latest_status_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.latest_status_time(staged_statuses(spark, base_dir))


def latest_status(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.latest_status(staged_statuses(spark, base_dir))


def dim_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The message mart."""
    return mart(spark, base_dir)


def dim_messages_one_row(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.dim_messages_one_row(staged_messages(spark, base_dir), staged_statuses(spark, base_dir))


def statuses_of_kept(spark: SparkSession, base_dir: str) -> DataFrame:
    return status_pairs(spark, base_dir)


def fact_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.fact_statuses(status_pairs(spark, base_dir))


def status_event_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return st.dedup_status_events(staged_statuses(spark, base_dir))


def daily_active_users(spark: SparkSession, base_dir: str, start=metrics.DEFAULT_START,
                       end=metrics.DEFAULT_END) -> DataFrame:
    return metrics.daily_active_users(mart(spark, base_dir), start, end)


def daily_engaged_users(spark: SparkSession, base_dir: str, start=metrics.DEFAULT_START,
                        end=metrics.DEFAULT_END) -> DataFrame:
    return metrics.daily_engaged_users(mart(spark, base_dir), start, end)


def status_summary(spark: SparkSession, base_dir: str, start=metrics.DEFAULT_START,
                   end=metrics.DEFAULT_END) -> DataFrame:
    return metrics.status_summary(mart(spark, base_dir), start, end)


def total_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.total_active_users(mart(spark, base_dir))


def total_engaged_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.total_engaged_users(mart(spark, base_dir))


def engaged_messages(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    return metrics.engaged_messages(mart(spark, base_dir), days)


def user_messages(spark: SparkSession, base_dir: str, user_id: str | None = None,
                  start=None, end=None) -> DataFrame:
    """One user's timeline.  Without a user_id, the busiest inbound sender is
    used, as a scalar subquery of the same plan, so the job always shows a real
    user.  Kept messages are enough to find them; the mart isn't built twice."""
    dim = mart(spark, base_dir)
    if user_id is None:
        user_id = busiest_sender_column(dedup.kept_messages(staged_messages(spark, base_dir)))
    kwargs = {k: v for k, v in (("start", start), ("end", end)) if v is not None}
    return metrics.user_messages(dim, user_id, **kwargs)


def _busiest(dim: DataFrame) -> DataFrame:
    # The rows of the mart or just its kept messages: both hold the same messages of every sender.
    return (dim.where(metrics.is_inbound() & (F.col("masked_from_addr") != ""))
               .groupBy("masked_from_addr").agg(F.count_distinct("id").alias("n"))
               .orderBy(F.col("n").desc(), "masked_from_addr").limit(1))


def busiest_sender_column(dim: DataFrame):
    """The busiest non-empty inbound sender as a scalar subquery (NULL when none)."""
    return _busiest(dim).select("masked_from_addr").scalar()


def busiest_sender(dim: DataFrame) -> str:
    """The non-empty inbound sender with the most distinct messages (ties: least address)."""
    row = _busiest(dim).first()
    return row[0] if row else ""
