"""Stored tables as Parquet folders: append, replace, partition replace, views, JSON.

Writes go through Spark's file commit protocol, so a failed task or a lost
executor never leaves partial files in a committed table.  Jobs that must be
re-runnable write whole partitions with dynamic partition overwrite, which
replaces exactly the partitions a job produces."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Microsecond UTC times with an explicit offset in JSON output.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


#: How tables are stored.  Times are INT64 microseconds: unlike the INT96 default, range
#: filters on them are pushed into the Parquet reader.  Zstandard makes message texts
#: much smaller than the default codec does.
_STORAGE = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS", "spark.sql.parquet.compression.codec": "zstd"}


@contextmanager
def _storage_settings(spark: SparkSession):
    before = {key: spark.conf.get(key, None) for key in _STORAGE}
    for key, value in _STORAGE.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def append_table(df: DataFrame, path: str, partition_by=()) -> None:
    """Append rows; the table is created by the first append."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    with _storage_settings(df.sparkSession):
        w.parquet(path)


def replace_table(df: DataFrame, path: str, partition_by=(), rebalance: bool = True) -> None:
    """Rebuild a stored table in full, whatever overwrite mode the session is set to.

    ``rebalance`` is explained at ``replace_partitions``."""
    with _storage_settings(df.sparkSession):
        if partition_by:
            ((df.hint("rebalance", *partition_by) if rebalance else df).write.mode("overwrite")
               .option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(path))
        else:
            df.write.mode("overwrite").parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by, rebalance: bool = True) -> None:
    """Replace only the partitions present in ``df``; others stay untouched.

    A rebalance on the partition columns lets adaptive execution size the
    write tasks: small partitions are merged into few files, and a large
    partition is split over several tasks instead of one.  Rows that all belong to
    one partition gain nothing by it: without ``rebalance`` each task writes what it
    has, and no row is shuffled."""
    with _storage_settings(df.sparkSession):
        ((df.hint("rebalance", *partition_by) if rebalance else df).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def read_table(spark: SparkSession, path: str, schema=None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Name a relation for reuse in SQL without storing it."""
    df.createOrReplaceTempView(name)
    return df


def write_json(df: DataFrame, path: str) -> None:
    """JSON records, one object per row, replacing earlier output.  NULL fields
    are written as null rather than omitted; times in UTC with microseconds."""
    (df.write.mode("overwrite").option("ignoreNullFields", "false")
       .option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path))


def read_json(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def hash_bucket(col: str, buckets: int) -> F.Column:
    """Stable bucket of a value (NULL gets its own hash), for partition layouts."""
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def query_mart(spark: SparkSession, sql: str, params: dict | list | None = None) -> DataFrame:
    """Run SQL over published relations with bound parameters (named
    ``:name`` or positional ``?``), so values are never spliced into the text."""
    return spark.sql(sql, args=params) if params else spark.sql(sql)
