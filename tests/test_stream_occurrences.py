"""Streamed occurrence numbers equal the batch result, whatever the order of arrival."""

import tempfile

from pyspark.sql import functions as F

from msgpulse.operators.cleaning import clean_messages
from msgpulse.operators.dedup import content_occurrences
from msgpulse.sources.csv import write_csv
from msgpulse.sources.exports import read_export
from msgpulse.streaming.occurrences import occurrence_writer, current_occurrences, run_occurrence_stream
from tests.helpers import bag


def rows(df):
    return bag(map(tuple, df.collect()))


def test_shuffled_arrival_and_restart(spark, sf0001):
    work, raw = tempfile.mkdtemp(prefix="msgpulse-stream-"), read_export(spark, sf0001, "messages").limit(400)
    raw = raw.withColumn("content", F.when(F.col("id") % 3 == 0, "Hi").otherwise(F.col("content")))
    shuffled = raw.withColumn("part", F.pmod(F.xxhash64("id", "updated_at"), F.lit(3))).cache()
    for part in range(3):  # each part lands when the stream has stopped
        write_csv(shuffled.where(F.col("part") == part).drop("part"), f"{work}/landing/{part}")
        found = run_occurrence_stream(spark, f"{work}/landing/*/*.csv", f"{work}/state", f"{work}/checkpoint", buckets=2)
    assert rows(found) == rows(content_occurrences(clean_messages(raw)))


def test_a_late_row_and_a_batch_run_twice(spark, sf0001):
    root, raw = tempfile.mkdtemp(prefix="msgpulse-stream-"), read_export(spark, sf0001, "messages").limit(200)
    late = raw.where("inserted_at is not null").orderBy("inserted_at").limit(1)
    handle = occurrence_writer(root, buckets=2)
    handle(raw, 0)
    for _ in range(2):
        handle(late, 1)
    assert rows(current_occurrences(spark, root)) == rows(content_occurrences(clean_messages(raw.unionByName(late))))
    assert "content" not in spark.read.parquet(f"{root}/occurrence_places").columns  # texts are stored apart, once a batch
