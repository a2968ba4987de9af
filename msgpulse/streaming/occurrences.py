"""Occurrence numbers of message texts, kept current while messages stream in.

A late message raises the number of every later message of its text, which may be
millions.  So numbers are stored per day: a message's place among the same text's
messages of that day.  Beside them lies one row for each text and day with its count
and last time.  A late message changes the places of one day and one such row; the
running sum over a text's days, taken when the result is read, does the rest.  All of
these tables hold a short key for the text; the texts themselves are stored once a batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from msgpulse.functions.time import seconds_between
from msgpulse.operators.cleaning import clean_messages
from msgpulse.operators.dedup import with_previous_occurrence
from msgpulse.operators.texts import text_key, texts_by_key, with_texts
from msgpulse.schemas import MESSAGE_COLUMNS
from msgpulse.session import ensure_utc
from msgpulse.sources.tables import hash_bucket, read_table, replace_partitions
from msgpulse.streaming.files import export_stream

# Texts are divided into so many parts; a late message rewrites one part of one day.
BUCKETS = 64

_PART = ["content_bucket", "inserted_date"]
_ROWS = "id bigint, uuid string, text_key binary, inserted_at timestamp"
_ROWS_SCHEMA = f"{_ROWS}, content_bucket int, inserted_date date, batch_id bigint"
_PLACES_SCHEMA = f"{_ROWS}, previous_inserted_at timestamp, place bigint, content_bucket int, inserted_date date"
_DAYS_SCHEMA = "text_key binary, n bigint, last_at timestamp, content_bucket int, inserted_date date"
_TEXTS_SCHEMA = "text_key binary, content string, batch_id bigint"


def occurrence_writer(root: str, buckets: int = BUCKETS):
    """foreachBatch handler: store the batch, then number the days of texts that it touches anew.

    A batch that runs again replaces what it left and gives the same tables."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        messages = clean_messages(batch)
        replace_partitions(texts_by_key(messages).withColumn("batch_id", F.lit(batch_id).cast("long")), f"{root}/occurrence_texts", ["batch_id"], rebalance=False)
        rows = messages.select("id", "uuid", text_key().alias("text_key"), "inserted_at", "content").withColumns({
            "content_bucket": hash_bucket("content", buckets), "inserted_date": F.to_date("inserted_at"), "batch_id": F.lit(batch_id).cast("long")}).drop("content")
        replace_partitions(rows, f"{root}/occurrence_rows", [*_PART, "batch_id"])
        stored = read_table(spark, f"{root}/occurrence_rows", _ROWS_SCHEMA)
        touched = stored.where(F.col("batch_id") == batch_id).select(*(F.col(c).alias(f"_{c}") for c in _PART)).distinct()
        same = F.col("content_bucket") == F.col("_content_bucket")
        scope = stored.join(F.broadcast(touched), same & F.col("inserted_date").eqNullSafe(F.col("_inserted_date")), "left_semi").drop("batch_id")
        replace_partitions(number_days(scope), f"{root}/occurrence_places", _PART)
        # The places are read back, so rows are put in order once.
        places = read_table(spark, f"{root}/occurrence_places", _PLACES_SCHEMA)
        places = places.join(F.broadcast(touched), same & F.col("inserted_date").eqNullSafe(F.col("_inserted_date")), "left_semi")
        days = places.groupBy("text_key", *_PART).agg(F.count(F.lit(1)).alias("n"), F.max("inserted_at").alias("last_at"))
        replace_partitions(days, f"{root}/occurrence_days", _PART)

    return handle


def number_days(rows: DataFrame) -> DataFrame:
    """Adds each message's ``place`` among those of its text and day, and the time of the one before it there."""
    keyed = rows.withColumn("_day", F.struct("text_key", "inserted_date"))
    return with_previous_occurrence(keyed, key="_day", position="place").drop("_day").select(
        "id", "uuid", "text_key", "inserted_at", "previous_inserted_at", "place", *_PART)


def current_occurrences(spark: SparkSession, root: str) -> DataFrame:
    """Every message with its occurrence number and the gap to the previous message of its text."""
    order = Window.partitionBy("text_key").orderBy(F.col("inserted_date").asc_nulls_last())
    days = read_table(spark, f"{root}/occurrence_days", _DAYS_SCHEMA).select(
        F.col("text_key").alias("_key"), F.col("inserted_date").alias("_date"), F.lag("last_at").over(order).alias("_last_at"),
        F.coalesce(F.sum("n").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    places = read_table(spark, f"{root}/occurrence_places", _PLACES_SCHEMA)
    previous = F.when(F.col("place") == 1, F.col("_last_at")).otherwise(F.col("previous_inserted_at"))
    numbered = places.join(days, F.col("text_key").eqNullSafe(F.col("_key")) & F.col("inserted_date").eqNullSafe(F.col("_date")))
    texts = read_table(spark, f"{root}/occurrence_texts", _TEXTS_SCHEMA).select("text_key", "content").distinct()
    return (with_texts(numbered, texts)
            .withColumn("previous_inserted_at", previous)
            .select("id", "uuid", "content", (F.col("_before") + F.col("place")).cast("int").alias("occurrence_number"), "previous_inserted_at",
                    seconds_between("inserted_at", "previous_inserted_at").alias("gap_seconds")))


def run_occurrence_stream(spark: SparkSession, landing: str, root: str, checkpoint: str, max_files_per_trigger: int | None = None,
                          buckets: int = BUCKETS) -> DataFrame:
    """Number all landed message files' rows, then stop; a later run goes on after the last finished batch.

    ``buckets`` must stay the same for a state folder.  Returns the current result."""
    ensure_utc(spark)
    query = (export_stream(spark, landing, MESSAGE_COLUMNS, max_files_per_trigger=max_files_per_trigger)
             .writeStream.foreachBatch(occurrence_writer(root, buckets))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return current_occurrences(spark, root)
