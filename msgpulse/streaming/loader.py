"""Continuous loading of messages exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgpulse.operators.cleaning import clean_messages
from msgpulse.plans.loading import stored_messages, write_message_load
from msgpulse.schemas import MESSAGE_COLUMNS
from msgpulse.session import ensure_utc
from msgpulse.sources.csv import file_headers
from msgpulse.sources.tables import replace_partitions
from msgpulse.streaming.files import export_stream


def stream_load_id(batch_id: int) -> str:
    """Load id of a stream batch; sorts in batch order."""
    return f"stream-{batch_id:012d}"


def message_batch_writer(root: str):
    """foreachBatch handler: clean the rows and store them as the batch's own load.

    A batch with a file whose header is wrong is set aside whole."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn("_file", F.input_file_name())
        # The files of one micro-batch (at most maxFilesPerTrigger names).
        files = [r[0] for r in rows.select("_file").distinct().collect()]
        if not files:
            return
        if any(header != list(MESSAGE_COLUMNS) for header in file_headers(spark, files).values()):
            replace_partitions(rows.withColumn("batch_id", F.lit(batch_id)), f"{root}/_rejected", ["batch_id"])
            return
        write_message_load(clean_messages(rows.drop("_file")), root, stream_load_id(batch_id))

    return handle


def run_message_stream_load(spark: SparkSession, landing: str, root: str, checkpoint: str,
                            max_files_per_trigger: int | None = 1) -> DataFrame:
    """Process every file that has landed so far, then stop; rerunning with the
    same checkpoint resumes after the last committed batch.  Returns the stored
    messages table.

    One file with a wrong header sets its whole batch aside, so a batch is one file unless
    ``max_files_per_trigger`` allows more (None: all that have landed)."""
    ensure_utc(spark)
    query = (export_stream(spark, landing, MESSAGE_COLUMNS, max_files_per_trigger=max_files_per_trigger)
             .writeStream.foreachBatch(message_batch_writer(root))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return stored_messages(spark, root)
