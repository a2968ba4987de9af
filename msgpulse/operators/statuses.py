"""Status validation and latest-status selection."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgpulse.schemas import ALLOWED_STATUSES, STAGING_STATUS_COLUMNS


def validation_label(allowed=ALLOWED_STATUSES):
    """'invalid' when the event's own uuid is NULL or its status is a value
    outside ``allowed`` (exact match); a NULL status is valid."""
    return (F.when(F.col("uuid").isNull(), F.lit("invalid"))
             .when(F.col("status").isNotNull() & ~F.col("status").isin(*allowed), F.lit("invalid"))
             .otherwise(F.lit("valid")))


def label_statuses(statuses: DataFrame, allowed=ALLOWED_STATUSES) -> DataFrame:
    """Every status row with its validation_status; invalid rows stay visible."""
    return statuses.withColumn("validation_status", validation_label(allowed))


def staging_statuses(statuses: DataFrame, allowed=ALLOWED_STATUSES) -> DataFrame:
    """Valid status events (not deduplicated), without message_id."""
    return (label_statuses(statuses, allowed)
            .where(F.col("validation_status") == "valid")
            .select(*STAGING_STATUS_COLUMNS))


def latest_status_time(staged: DataFrame) -> DataFrame:
    """Greatest valid status time per message_uuid (NULL uuid is one group).

    A hash aggregate with map-side partial maxima, so a hot message uuid costs
    one row per map task in the shuffle."""
    return staged.groupBy("message_uuid").agg(F.max("timestamp").alias("latest_timestamp"))


def latest_status(staged: DataFrame) -> DataFrame:
    """Every valid status row carrying its message's greatest time; all ties kept.

    ``rank() == 1`` over message_uuid lets Spark insert a partial
    WindowGroupLimit before the shuffle, so each map task forwards only its
    local ties for the maximum.  Rows with a NULL key or time never qualify and
    are dropped before the shuffle."""
    w = Window.partitionBy("message_uuid").orderBy(F.col("timestamp").desc())
    return (staged.where(F.col("message_uuid").isNotNull() & F.col("timestamp").isNotNull())
                  .select("message_uuid", "status", "timestamp")
                  .withColumn("_r", F.rank().over(w))
                  .where(F.col("_r") == 1)
                  .select("message_uuid", F.col("status").alias("last_status"),
                          F.col("timestamp").alias("last_status_timestamp")))


def dedup_status_events(staged: DataFrame) -> DataFrame:
    """Collapse repeated events (same message_uuid, status and time, NULLs
    equal) into one row; id, uuid and number_id come from the least id (among
    rows sharing it, filled values before NULLs)."""
    first = F.min(F.struct("id", F.col("uuid").isNull().alias("_un"), "uuid",
                           F.col("number_id").isNull().alias("_nn"), "number_id"))
    return (staged.groupBy("message_uuid", "status", "timestamp")
                  .agg(first.alias("_f"), F.count(F.lit(1)).alias("copies"))
                  .select("message_uuid", "status", "timestamp", "_f.id", "_f.uuid",
                          "_f.number_id", "copies"))
