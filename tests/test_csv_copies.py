"""CSV copies come in files of bounded size and read back exactly."""

import tempfile

from msgpulse.plans.loading import snapshot_raw
from msgpulse.schemas import MESSAGE_COLUMNS, STATUS_COLUMNS
from msgpulse.sources.csv import read_csv_exact, write_csv
from tests.helpers import bag

_SCHEMA = "`id` bigint, `content` string"


def rows(df):
    return bag(map(tuple, df.collect()))


def test_a_copy_is_divided_into_files_of_bounded_size(spark):
    path = tempfile.mkdtemp(prefix="msgpulse-csv-")
    texts = ["two\nlines", 'a "quote", a comma', "", None, " spaces ", "नमस्ते", "last"]
    df = spark.createDataFrame(list(enumerate(texts)), _SCHEMA).coalesce(1)
    for compression in ("none", "gzip"):
        write_csv(df, f"{path}/{compression}", compression, rows_per_file=2)
        found = read_csv_exact(spark, f"{path}/{compression}", _SCHEMA)
        assert len(found.inputFiles()) == 4
        assert rows(found) == rows(df)


def test_snapshots_are_compressed_and_unchanged(spark):
    root = tempfile.mkdtemp(prefix="msgpulse-snapshot-")
    messages = spark.createDataFrame([tuple("line\nbreak" for _ in MESSAGE_COLUMNS)], [*MESSAGE_COLUMNS])
    statuses = spark.createDataFrame([tuple("x" for _ in STATUS_COLUMNS)], [*STATUS_COLUMNS])
    snapshot_raw(messages, statuses, root)
    copy = read_csv_exact(spark, f"{root}/_snapshots/messages", ", ".join(f"`{c}` string" for c in MESSAGE_COLUMNS))
    assert all(file.endswith(".csv.gz") for file in copy.inputFiles())
    assert rows(copy) == rows(messages)
