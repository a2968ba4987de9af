"""Reading raw exports and checking their headers.

An export is a table of text values in a fixed column order (ids aside).  The
header check runs on the driver against the file schema before any row is
read, so a wrong export fails before anything is appended."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgpulse.schemas import MESSAGE_COLUMNS, STATUS_COLUMNS
from msgpulse.session import export_path

EXPECTED_COLUMNS = {"messages": MESSAGE_COLUMNS, "statuses": STATUS_COLUMNS,
                    "message_updates": MESSAGE_COLUMNS, "status_updates": STATUS_COLUMNS}


class HeaderMismatch(ValueError):
    """Raised when an export's columns differ from the expected list."""


def header_problems(header, expected) -> int:
    """Positions (over the longer list) where header and expected differ."""
    n = max(len(header), len(expected))
    return sum(1 for i in range(n)
               if i >= len(header) or i >= len(expected) or header[i] != expected[i])


def check_columns(df: DataFrame, expected, what: str = "export") -> DataFrame:
    """Fail unless the column names equal ``expected`` exactly and in order.

    Case, surrounding spaces and byte-order marks all count."""
    cols = list(df.columns)
    if cols != list(expected):
        raise HeaderMismatch(
            f"{what}: expected columns {list(expected)}, got {cols} "
            f"({header_problems(cols, list(expected))} positions differ)")
    return df


def read_export(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one raw export table (Parquet) from a folder of exports, unchanged."""
    return spark.read.parquet(export_path(base_dir, table))


def read_checked_export(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read a raw export and verify its header before returning it."""
    df = read_export(spark, base_dir, table)
    return check_columns(df, EXPECTED_COLUMNS[table], table)


def header_verdicts(export_files: DataFrame) -> DataFrame:
    """One verdict per received export file: does its header match its kind?

    Runs as a column expression over the file list, so millions of file
    headers are checked in parallel.  ``problem_count`` counts positions over
    the longer list where the header and expected names differ."""
    expected = (F.when(F.col("kind") == "messages", F.array(*[F.lit(c) for c in MESSAGE_COLUMNS]))
                 .when(F.col("kind") == "statuses", F.array(*[F.lit(c) for c in STATUS_COLUMNS])))
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    same = F.zip_with(header, expected, lambda x, y: x.eqNullSafe(y))
    return export_files.select(
        "file_name", "kind",
        F.coalesce(header == expected, F.lit(False)).alias("accepted"),
        F.coalesce(F.size(F.filter(same, lambda s: ~s)), F.size(header)).cast("int")
         .alias("problem_count"),
    )
