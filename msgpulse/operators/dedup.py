"""Rapid-repeat flagging and per-content ordering (staging of messages).

Messages are grouped by their exact content (NULL contents form one group)
and ordered by inserted_at (NULL last), then id, then uuid.  A message is a
duplicate when the row just before it in that order is less than the
threshold older; chains extend without limit because the previous row counts
even if it is itself a duplicate.

The default method is the bucketed ordered scan (see ``ordered``), which keeps
a hot content (a greeting, NULL media captions, a bulk template) from landing
in one task.  ``method="window"`` is the textbook single window per content,
kept as a cross-check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from msgpulse.functions.time import seconds_between, time_bucket
from msgpulse.operators.ordered import id_bucket, ordered_scan
from msgpulse.operators.texts import text_key, texts_by_key, with_texts
from msgpulse.schemas import STAGING_MESSAGE_COLUMNS

CONTENT_ORDER = ("inserted_at", "id", "uuid")


def _content_window(key: str = "content", tiebreak=()):
    return Window.partitionBy(key).orderBy(
        F.col("inserted_at").asc_nulls_last(), F.col("id").asc(), F.col("uuid").asc(),
        *[F.col(c).asc() for c in tiebreak])


def with_previous_occurrence(messages: DataFrame, key: str = "content",
                             bucket_seconds: float = 60.0, position: str | None = None,
                             method: str = "bucketed", tiebreak=()) -> DataFrame:
    """Add previous_inserted_at (time of the row just before in the content
    order) and, if ``position`` is given, the 1-based occurrence number.

    ``tiebreak`` adds order columns after uuid, e.g. the load a row came from,
    so that a re-exported copy sorts after its first copy."""
    if method == "window":
        w = _content_window(key, tiebreak)
        out = messages.withColumn("previous_inserted_at", F.lag("inserted_at").over(w))
        if position:
            out = out.withColumn(position, F.row_number().over(w).cast("long"))
        return out
    return ordered_scan(
        messages, keys=[key], order=list(CONTENT_ORDER) + list(tiebreak),
        bucket=time_bucket("inserted_at", bucket_seconds), null_bucket=id_bucket("id"),
        carry=["inserted_at"], carry_prefix="previous_", position=position,
    )


def flag_duplicates(messages: DataFrame, key: str = "content", seconds: float = 60.0,
                    method: str = "bucketed", tiebreak=()) -> DataFrame:
    """Add is_duplicate (never NULL): the previous row of the same content is
    less than ``seconds`` older, fractions counting."""
    prev = with_previous_occurrence(messages, key=key, bucket_seconds=seconds, method=method, tiebreak=tiebreak)
    gap = F.unix_micros("inserted_at") - F.unix_micros("previous_inserted_at")
    flag = F.coalesce(gap < F.lit(int(round(seconds * 1_000_000))), F.lit(False))
    return prev.withColumn("is_duplicate", flag).drop("previous_inserted_at")


def staging_messages(messages: DataFrame, seconds: float = 60.0, method: str = "bucketed",
                     tiebreak=()) -> DataFrame:
    """Every cleaned message plus is_duplicate, in the staging column order.

    Messages are grouped by short keys of their texts, so what is summed up per text
    holds no texts."""
    keyed = messages.withColumn("text_key", text_key())
    return flag_duplicates(keyed, key="text_key", seconds=seconds, method=method, tiebreak=tiebreak).select(
        *STAGING_MESSAGE_COLUMNS)


def kept_messages(staged: DataFrame) -> DataFrame:
    """Staging rows that are not flagged duplicates."""
    return staged.where(~F.col("is_duplicate"))


def content_occurrences(messages: DataFrame, method: str = "bucketed") -> DataFrame:
    """Occurrence number, previous time and gap for each message of a content."""
    out = with_previous_occurrence(messages, position="occurrence_number", method=method)
    return out.select(
        "id", "uuid", "content", F.col("occurrence_number").cast("int").alias("occurrence_number"),
        "previous_inserted_at",
        seconds_between("inserted_at", "previous_inserted_at").alias("gap_seconds"),
    )


def burst_audit(staged: DataFrame, seconds: float = 5.0, method: str = "bucketed") -> DataFrame:
    """Contents with more than one gap under ``seconds`` between consecutive
    rows (duplicates included).  Counts gaps, not rows."""
    prev = with_previous_occurrence(staged, method=method)
    gap = F.abs(seconds_between("inserted_at", "previous_inserted_at"))
    return (prev.where(gap < F.lit(float(seconds)))
                .groupBy("content").agg(F.count(F.lit(1)).alias("duplicate_count"))
                .where(F.col("duplicate_count") > 1))


def duplicate_chains(staged: DataFrame, seconds: float = 60.0) -> DataFrame:
    """One row per chain: a kept row and the unbroken run of repeats after it.

    With time buckets exactly one threshold wide, every row after the first of
    its bucket is a repeat, so a kept row can only open a bucket: the first
    row of bucket b is kept when the previous non-empty bucket of its content
    ended at least the threshold before it.  A chain is then the run of
    buckets from one such opening to the next, and chains follow from a
    per-(content, bucket) summary without any per-row window.  Rows without a
    time are never repeats and never open a chain with repeats, so they are
    left out.  Short keys stand for the texts until the chains are known, so
    no task sorts texts."""
    timed = staged.where(F.col("inserted_at").isNotNull())
    width = int(round(seconds * 1_000_000))
    buckets = (timed.groupBy(text_key().alias("text_key"), time_bucket("inserted_at", seconds).alias("_b"))
                    .agg(F.min(F.struct("inserted_at", "id", "uuid")).alias("_first"),
                         F.max("inserted_at").alias("_last"), F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("text_key").orderBy("_b")
    prev_last = F.lag("_last").over(w)
    opens = buckets.withColumn("_opens", prev_last.isNull() | (
        F.unix_micros("_first.inserted_at") - F.unix_micros(prev_last) >= F.lit(width)))
    start = F.max(F.when(F.col("_opens"), F.col("_first"))).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    chains = (opens.withColumn("_start", start)
                   .groupBy("text_key", "_start")
                   .agg(F.sum("_n").alias("rows"), F.max("_last").alias("last_inserted_at"))
                   .where(F.col("rows") > 1))
    return with_texts(chains, texts_by_key(timed)).select(
        "content", F.col("_start.id").alias("first_id"), F.col("_start.inserted_at").alias("first_inserted_at"),
        "last_inserted_at", F.col("rows").cast("long").alias("rows"),
        seconds_between("last_inserted_at", "_start.inserted_at").alias("span_seconds"))


def with_chain_start(staged: DataFrame, bucket_seconds: float = 60.0) -> DataFrame:
    """Rows with a time, each with its chain's first row: the last kept row at or before it.

    Adds start_id, start_inserted_at, start_uuid, start_masked_addressees and start_masked_from_addr."""
    return ordered_scan(
        staged.where(F.col("inserted_at").isNotNull()), keys=["content"], order=list(CONTENT_ORDER),
        bucket=time_bucket("inserted_at", bucket_seconds),
        marker=~F.col("is_duplicate"),
        marker_values=["id", "inserted_at", "uuid", "masked_addressees", "masked_from_addr"],
        marker_prefix="start_",
    )


def collapsed_recipients(staged: DataFrame, bucket_seconds: float = 60.0) -> DataFrame:
    """Per duplicate chain: how many other recipients and senders its repeats
    carried.  Because repeats are matched on content alone, a bulk send to many
    users keeps one message; this shows who the dropped rows were addressed to."""
    marked = with_chain_start(staged, bucket_seconds)
    repeats = marked.where(F.col("is_duplicate"))
    other_to = F.when(F.col("masked_addressees") != F.col("start_masked_addressees"), F.col("masked_addressees"))
    other_from = F.when(F.col("masked_from_addr") != F.col("start_masked_from_addr"), F.col("masked_from_addr"))
    return (repeats.groupBy("content", "start_id", "start_inserted_at", "start_uuid")
                   .agg(F.count(F.lit(1)).alias("repeats"),
                        F.count_distinct(other_to).alias("other_recipients"),
                        F.count_distinct(other_from).alias("other_senders"))
                   .select("content", F.col("start_id").alias("first_id"),
                           F.col("start_inserted_at").alias("first_inserted_at"), "repeats",
                           "other_recipients", "other_senders"))
