"""CSV exports: headed, double-quoted files whose values may hold commas,
quotes, line breaks, surrounding spaces and any Unicode.

Reading uses ``multiLine`` so a quoted line break never starts a row, and a
sentinel ``nullValue`` so that an unquoted empty field (NULL) stays distinct
from a quoted empty string.  Every file's header is checked, not only the
first one: of each file only the start is read, many files at a time."""

from __future__ import annotations

from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from msgpulse.schemas import NA_TOKENS
from msgpulse.sources.exports import HeaderMismatch

# Never found in export text: lets the reader tell an unquoted empty field
# (written for NULL) from a quoted empty string.
_NULL_SENTINEL = "\u0000null\u0000"

#: Rows of a written file at most: a file with quoted line breaks is read by one task.
ROWS_PER_FILE = 100_000

#: Files whose first lines are read at the same time.
FILES_AT_ONCE = 16

_CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, compression: str = "none", rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write a headed, quoted CSV copy, replacing any earlier copy at ``path``.

    NULL is written as an empty field and the empty string as ``""``; spaces
    are kept; no index column is added.  ``compression`` may be "gzip": the readers here
    take such files as they are."""
    (df.write.mode("overwrite").options(**_CSV_OPTIONS).option("nullValue", "").option("emptyValue", '""')
       .option("compression", compression).option("maxRecordsPerFile", rows_per_file).csv(path))


def copy_files(spark: SparkSession, path: str, target: str) -> None:
    """Copy text files line by line, unchanged; each file gets a folder of its name.
    The copies are compressed with gzip.

    A large file is copied by many tasks.  Its parts, in the order of their names, hold its lines in their order."""
    lines = (spark.read.option("lineSep", "\n").text(path)
             .withColumns({"file": F.element_at(F.split(F.input_file_name(), "/"), -1), "_at": F.monotonically_increasing_id()}))
    lines.sortWithinPartitions("file", "_at").drop("_at").write.option("lineSep", "\n").option("compression", "gzip").partitionBy("file").text(target)


def file_headers(spark: SparkSession, files) -> dict[str, list[str]]:
    """Header of each CSV file: its first line split into names (none for an empty file).

    A task reads only the first line of a file, so the size of the files doesn't matter."""
    def header(file: str) -> list[str]:
        names = spark.read.text(file).head(1)
        return [n[1:-1] if len(n) > 1 and n[0] == n[-1] == '"' else n for row in names for n in row[0].removesuffix("\r").split(",")]

    with ThreadPool(FILES_AT_ONCE) as pool:
        return dict(zip(files, pool.map(header, files), strict=True))


def check_csv_headers(spark: SparkSession, path, expected) -> list[str]:
    """Fail unless every CSV file under ``path`` has exactly the expected header.

    Returns the list of files checked.  Runs before any row is parsed."""
    probe = spark.read.options(**_CSV_OPTIONS).schema(
        ",".join(f"`{c}` string" for c in expected)).csv(path)
    files = sorted(probe.inputFiles())
    if not files:
        return files
    bad = {file: header for file, header in file_headers(spark, files).items() if header != list(expected)}
    if bad:
        file, header = next(iter(bad.items()))
        raise HeaderMismatch(f"{len(bad)} CSV file(s) with an unexpected header, e.g. {file}: {header}")
    return files


def read_csv(spark: SparkSession, path, schema: str | StructType, na_tokens=NA_TOKENS, check_header=True) -> DataFrame:
    """Read headed CSV exports (``schema`` gives names and types, as text or as a struct type).

    Whole-field missing-value tokens (empty, 'NA', 'N/A', 'null', 'NaN') become
    NULL in text columns; everything else is kept exactly as written."""
    if check_header:
        names = schema.names if isinstance(schema, StructType) else [f.strip().split(" ")[0].strip("`") for f in schema.split(",")]
        check_csv_headers(spark, path, names)
    df = spark.read.options(**_CSV_OPTIONS).option("nullValue", _NULL_SENTINEL).schema(schema).csv(path)
    if not na_tokens:
        return df
    return df.select(*[F.when(~F.col(f.name).isin(*na_tokens), F.col(f.name)).alias(f.name)
                       if f.dataType.simpleString() == "string" else F.col(f.name)
                       for f in df.schema.fields])


def read_csv_exact(spark: SparkSession, path, schema: str) -> DataFrame:
    """Read a CSV copy back exactly as written: empty strings stay empty,
    unquoted empty fields are NULL, nothing else is converted."""
    return read_csv(spark, path, schema, na_tokens=(), check_header=True)
