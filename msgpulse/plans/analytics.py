"""Jobs for activity, delivery, volume, quality and approximate analytics."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgpulse.operators import activity, approx, delivery, marts, metrics, models, quality, volume
from msgpulse.operators import dedup
from msgpulse.operators.cleaning import unparsable_time_values
from msgpulse.plans.inputs import (
    loaded_messages, mart, staged_messages, staged_statuses, status_pairs,
)
from msgpulse.functions.time import trailing_range
from msgpulse.schemas import MESSAGE_TIME_COLUMNS, STATUS_TIME_COLUMNS
from msgpulse.sources.exports import read_checked_export, read_export, header_verdicts


# Activity -----------------------------------------------------------------

def active_users_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.active_users_rollup(mart(spark, base_dir))


def rolling_30d_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.rolling_active_users(mart(spark, base_dir), 30)


def rolling_7d_engaged_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.rolling_engaged_users(mart(spark, base_dir), 7)


def weekly_retention_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.weekly_retention_cohorts(mart(spark, base_dir))


def user_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.user_activity_summary(mart(spark, base_dir))


def inbound_sessions(spark: SparkSession, base_dir: str, gap_minutes: float = 30.0) -> DataFrame:
    return activity.inbound_sessions(mart(spark, base_dir), gap_minutes)


def reply_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.reply_latency(mart(spark, base_dir))


def hourly_inbound_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.hourly_inbound_profile(mart(spark, base_dir))


def top_active_users(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    return activity.top_active_users(mart(spark, base_dir), k)


def status_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.status_cube(mart(spark, base_dir))


def content_read_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.content_read_rates(mart(spark, base_dir))


# Delivery -----------------------------------------------------------------

def number_delivery_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.number_delivery_stats(status_pairs(spark, base_dir))


def status_pivot_per_message(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.status_pivot_per_message(status_pairs(spark, base_dir))


def status_transition_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.status_transition_counts(status_pairs(spark, base_dir))


def delivery_latency_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    pivot = delivery.status_pivot_per_message(status_pairs(spark, base_dir))
    return delivery.delivery_latency_percentiles(pivot, staged_messages(spark, base_dir))


def delivery_latency_percentiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """The same delays per day, from mergeable sketches."""
    pivot = delivery.status_pivot_per_message(status_pairs(spark, base_dir))
    return delivery.delivery_latency_percentiles_approx(pivot, staged_messages(spark, base_dir))


def bulk_send_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recipients of every bulk send, and how many got it, read it or couldn't be reached."""
    return delivery.bulk_send_results(staged_messages(spark, base_dir), staged_statuses(spark, base_dir))


def message_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.message_funnel_daily(staged_messages(spark, base_dir), staged_statuses(spark, base_dir))


def unreached_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.unreached_messages(staged_messages(spark, base_dir), staged_statuses(spark, base_dir))


def daily_status_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.daily_status_events(staged_statuses(spark, base_dir))


def orphan_statuses(spark: SparkSession, base_dir: str) -> DataFrame:
    return delivery.orphan_statuses(staged_statuses(spark, base_dir), loaded_messages(spark, base_dir))


# Volume -------------------------------------------------------------------

def daily_message_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    return volume.daily_message_volume(staged_messages(spark, base_dir))


def top_duplicated_contents(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    return volume.top_duplicated_contents(staged_messages(spark, base_dir), k)


def duplicate_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup.duplicate_chains(staged_messages(spark, base_dir))


def collapsed_recipients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Other recipients and senders folded into each chain of rapid repeats."""
    return dedup.collapsed_recipients(staged_messages(spark, base_dir))


def late_messages_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return volume.late_messages_daily(loaded_messages(spark, base_dir))


# Quality ------------------------------------------------------------------

def audit_required_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.audit_required_fields(staged_statuses(spark, base_dir))


def audit_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedup.burst_audit(staged_messages(spark, base_dir))


def audit_unique_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.audit_unique(mart(spark, base_dir), "id")


def audit_null_inserted(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.audit_not_null(mart(spark, base_dir), "inserted_at").select(
        "id", "uuid", "direction", "content", "last_status")


def audit_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdicts of the four audits over one build of the staging relations and mart."""
    staged_m = staged_messages(spark, base_dir)
    staged_s = staged_statuses(spark, base_dir)
    dim = marts.dim_messages(staged_m, staged_s)
    return quality.audit_report({
        "required_fields": quality.audit_required_fields(staged_s),
        "bursts": dedup.burst_audit(staged_m),
        "unique_id": quality.audit_unique(dim, "id"),
        "not_null_inserted_at": quality.audit_not_null(dim, "inserted_at"),
    })


def uuid_reuse_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.uuid_reuse_audit(loaded_messages(spark, base_dir))


def read_before_insert_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.read_before_insert(mart(spark, base_dir))


def address_quality_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.address_quality_audit(read_checked_export(spark, base_dir, "messages"))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL counts per column of both raw exports, before cleaning."""
    return quality.null_profile(read_export(spark, base_dir, "messages"), "messages").unionByName(
        quality.null_profile(read_export(spark, base_dir, "statuses"), "statuses"))


def unparsable_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time values of both exports that carry text but do not parse."""
    return unparsable_time_values(read_export(spark, base_dir, "messages"), "messages", MESSAGE_TIME_COLUMNS
                                  ).unionByName(unparsable_time_values(read_export(spark, base_dir, "statuses"),
                                                                       "statuses", STATUS_TIME_COLUMNS))


def export_header_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return header_verdicts(read_export(spark, base_dir, "export_files"))


# Approximate --------------------------------------------------------------

def approx_daily_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_daily_active_users(mart(spark, base_dir))


def approx_total_engaged_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_total_engaged_users(mart(spark, base_dir))


def approx_rolling_30d_active_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_rolling_active_users(mart(spark, base_dir), 30)


def approx_read_delay_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.approx_read_delay_quantiles(mart(spark, base_dir))


def approx_heavy_senders(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx.heavy_senders(mart(spark, base_dir))


# Reports ------------------------------------------------------------------

def trailing_window_metrics(spark: SparkSession, base_dir: str, as_of=_dt.date(2025, 4, 30),
                            days: int = 30) -> DataFrame:
    """The three API series for the ``days`` whole days before ``as_of``."""
    start, end = trailing_range(as_of, days)
    return metrics_long_form(mart(spark, base_dir), (start, end), (start, end), (start, end), totals=False)


def engagement_report(spark: SparkSession, base_dir: str, active_range=None, engaged_range=None,
                      summary_range=None) -> DataFrame:
    """All dashboard figures from one mart, in long form."""
    default = (metrics.DEFAULT_START, metrics.DEFAULT_END)
    return metrics_long_form(mart(spark, base_dir), active_range or default, engaged_range or default,
                             summary_range or default, totals=True)


def metrics_long_form(dim: DataFrame, active_range, engaged_range, summary_range, totals: bool,
                      days: int = 7) -> DataFrame:
    """Dashboard datasets as (dataset, day, label, value) from a single pass.

    Each mart row is expanded into the dataset rows it contributes to
    (sender or recipient for the distinct counts, the row itself for the
    status summary), and one aggregation computes every figure, so the mart
    is read once.  Totals always appear, also on an empty mart."""
    inbound = metrics.is_inbound()
    engaged = metrics.is_engaged(days)
    ts, day = F.lit(None).cast("timestamp"), F.lit(None).cast("string")

    def entry(name, when, d, label, user):
        return F.when(when, F.struct(F.lit(name).alias("dataset"), d.alias("day"), label.alias("label"),
                                     user.alias("user")))

    entries = [
        entry("active_users", inbound & metrics.in_range("inserted_at", *active_range),
              F.date_trunc("day", "inserted_at"), day, F.col("masked_from_addr")),
        entry("engaged_users", engaged & metrics.in_range("last_status_timestamp", *engaged_range),
              F.date_trunc("day", "last_status_timestamp"), day, F.col("masked_addressees")),
        entry("status_summary", metrics.in_range("inserted_at", *summary_range), ts, F.col("last_status"),
              F.lit(None).cast("string")),
    ]
    if totals:
        entries += [entry("total_active_users", inbound, ts, day, F.col("masked_from_addr")),
                    entry("total_engaged_users", engaged, ts, day, F.col("masked_addressees"))]
    exploded = dim.select(F.explode(F.array(*entries)).alias("e")).where(F.col("e").isNotNull())
    # The status summary counts rows; the other datasets count distinct users.
    value = F.when(F.col("dataset") == "status_summary", F.count(F.lit(1))).otherwise(F.count_distinct("user"))
    figures = (exploded.select("e.*").groupBy("dataset", "day", "label")
               .agg(value.cast("long").alias("value")))
    if not totals:
        return figures
    spark = dim.sparkSession
    zeros = spark.createDataFrame([("total_active_users", None, None, 0), ("total_engaged_users", None, None, 0)],
                                  "dataset string, day timestamp, label string, value bigint")
    return (figures.unionByName(zeros).groupBy("dataset", "day", "label")
                   .agg(F.sum("value").cast("long").alias("value")))


# Models -------------------------------------------------------------------

def read_propensity_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read-within-seven-days model: fitted on earlier sends, scores for later ones."""
    return models.read_propensity(mart(spark, base_dir))


def user_engagement_segments(spark: SparkSession, base_dir: str, k: int = 4) -> DataFrame:
    """Users grouped by activity, reading and reply behaviour (k-means)."""
    return models.engagement_segments(mart(spark, base_dir), k)
