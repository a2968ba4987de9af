"""The message mart and the status fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from msgpulse.operators.dedup import kept_messages
from msgpulse.operators.statuses import latest_status
from msgpulse.schemas import DIM_MESSAGE_COLUMNS

# Rows whose join key is NULL can never match, yet hash partitioning would send
# all of them to one task.  They get a spread-out salt instead.
NULL_KEY_SPREAD = 1024


def null_key_salt(key: str, *spread_by: str) -> F.Column:
    """0 for rows with a key; a hash-based salt in [1, NULL_KEY_SPREAD] for NULL keys."""
    return F.when(F.col(key).isNotNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*spread_by), F.lit(NULL_KEY_SPREAD)) + 1).cast("int")


def attach_latest_status(kept: DataFrame, latest: DataFrame) -> DataFrame:
    """Left join of kept messages to their latest status rows (ties fan out),
    with the 'unknown' / updated_at fallbacks applied independently.

    Messages without a uuid match nothing; they are salted so that they spread
    over many tasks instead of sharing the NULL key's partition."""
    left = kept.drop("last_status", "last_status_timestamp").withColumn(
        "_salt", null_key_salt("uuid", "id", "inserted_at"))
    right = latest.select(F.col("message_uuid"), F.col("last_status").alias("_ls"),
                          F.col("last_status_timestamp").alias("_lst"), F.lit(0).alias("_rsalt"))
    joined = left.join(right, (F.col("uuid") == F.col("message_uuid"))
                       & (F.col("_salt") == F.col("_rsalt")), "left")
    return joined.select(*[
        F.coalesce(F.col("_ls"), F.lit("unknown")).alias(c) if c == "last_status"
        else F.coalesce(F.col("_lst"), F.col("updated_at")).alias(c) if c == "last_status_timestamp"
        else F.col(c)
        for c in DIM_MESSAGE_COLUMNS])


def dim_messages(staged_messages: DataFrame, staged_statuses: DataFrame) -> DataFrame:
    """Kept messages with their current status: one row per tied latest status,
    one row with 'unknown' for a message without any."""
    return attach_latest_status(kept_messages(staged_messages), latest_status(staged_statuses))


def dim_messages_one_row(staged_messages: DataFrame, staged_statuses: DataFrame) -> DataFrame:
    """Like dim_messages but exactly one row per kept message row: among tied
    latest statuses the greatest status text is chosen (deterministic)."""
    latest = (latest_status(staged_statuses)
              .groupBy("message_uuid")
              .agg(F.max_by("last_status", F.struct(F.col("last_status").isNotNull(), "last_status"))
                    .alias("last_status"),
                   F.max("last_status_timestamp").alias("last_status_timestamp")))
    return attach_latest_status(kept_messages(staged_messages), latest)


def statuses_of_kept(staged_statuses: DataFrame, staged_messages: DataFrame) -> DataFrame:
    """Each valid status paired with each kept message it points at (inner
    join; orphans and statuses of duplicates drop out)."""
    kept = (kept_messages(staged_messages).where(F.col("uuid").isNotNull())
            .select(F.col("uuid").alias("_m_uuid"), F.col("id").alias("message_id")))
    st = staged_statuses.where(F.col("message_uuid").isNotNull())
    return (st.join(kept, st["message_uuid"] == kept["_m_uuid"], "inner")
              .select("id", "status", "timestamp", "uuid", "message_uuid", "number_id", "message_id"))


def fact_statuses(pairs: DataFrame) -> DataFrame:
    """Valid status events of kept messages counted per status (NULL one row)."""
    return pairs.groupBy("status").agg(F.count(F.lit(1)).alias("status_count"))
