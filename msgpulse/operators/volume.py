"""Message volume and repeat analytics over staged messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgpulse.functions.time import day_bucket, seconds_between
from msgpulse.operators.activity import top_by_count


def daily_message_volume(staged: DataFrame) -> DataFrame:
    """Loaded, kept and duplicate rows per UTC day and stored direction."""
    return (staged.where(F.col("inserted_at").isNotNull())
            .groupBy(day_bucket("inserted_at").alias("day"), "direction")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(~F.col("is_duplicate")).alias("kept"),
                 F.count_if(F.col("is_duplicate")).alias("duplicates")))


def top_duplicated_contents(staged: DataFrame, k: int = 20) -> DataFrame:
    """Contents ranked by flagged repeats; ties at rank k all kept."""
    counts = (staged.groupBy("content")
              .agg(F.count_if(F.col("is_duplicate")).alias("duplicates"), F.count(F.lit(1)).alias("rows"))
              .where(F.col("duplicates") > 0))
    return top_by_count(counts, "duplicates", k).select("content", "duplicates", "rows", "rank")


def late_messages_daily(messages: DataFrame, late_seconds: float = 3600.0) -> DataFrame:
    """Per UTC day of insertion: rows, rows stored more than an hour after the
    provider time, and the greatest lateness."""
    rows = (messages.where(F.col("inserted_at").isNotNull() & F.col("external_timestamp").isNotNull())
            .select(day_bucket("inserted_at").alias("day"),
                    seconds_between("inserted_at", "external_timestamp").alias("late")))
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("late") > F.lit(late_seconds)).alias("late_over_1h"),
        F.max("late").alias("max_lateness_s"))
