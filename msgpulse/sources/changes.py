"""Keyed tables that take updates as small change files.

A table is a base, divided into buckets of keys, and numbered batches of changes.
An update only appends a batch, so it costs what the update is worth and leaves all
stored files alone.  Readers take the newest version of a key: the greatest
``updated_at``, and of equal ones the later batch.  Compaction is a job of its own:
it merges open batches into the buckets they touch and notes how far it has come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from msgpulse.session import ensure_checkpoint_dir
from msgpulse.sources.tables import append_table, hash_bucket, read_table, replace_partitions

BUCKETS = 64


def newest(rows: DataFrame, key: str, columns) -> DataFrame:
    """One row per key: greatest updated_at (NULL lowest), then the greatest ``batch``."""
    order = F.struct(F.col("updated_at").isNotNull(), F.col("updated_at"), F.col("batch"))
    return (rows.groupBy(key).agg(F.max_by(F.struct(*columns, "batch"), order).alias("_row")).select("_row.*"))


def create(rows: DataFrame, path: str, columns, key: str = "id", buckets: int = BUCKETS) -> None:
    """Store the newest version of each key as the table's base."""
    base = newest(rows.withColumn("batch", F.lit(0)), key, columns)
    replace_partitions(base.withColumn("key_bucket", hash_bucket(key, buckets)), f"{path}/base", ["key_bucket"])


def _batches(spark: SparkSession, path: str) -> tuple[DataFrame | None, int, int]:
    """The open changes, the last batch merged into the base, and the last batch of all."""
    try:
        changes = read_table(spark, f"{path}/changes")
    except AnalysisException:
        return None, 0, 0
    try:
        merged = read_table(spark, f"{path}/merged").agg(F.max("batch")).first()[0] or 0
    except AnalysisException:
        merged = 0
    return changes.where(F.col("batch") > merged), merged, changes.agg(F.max("batch")).first()[0] or 0


def update(spark: SparkSession, rows: DataFrame, path: str, columns, key: str = "id", batch: int | None = None) -> int:
    """Append changes as a new batch and return its number; the base is not touched.

    A retry that names the batch again replaces what its first attempt left."""
    batch = batch or _batches(spark, path)[2] + 1
    changes = newest(rows.withColumn("batch", F.lit(batch)), key, columns)
    replace_partitions(changes, f"{path}/changes", ["batch"])
    return batch


def read(spark: SparkSession, path: str, columns, key: str = "id") -> DataFrame:
    """The newest version of every key.

    Only keys with open changes are compared; all others come straight from the base."""
    base, (changes, _, _) = read_table(spark, f"{path}/base").select(*columns, "batch"), _batches(spark, path)
    if changes is None:
        return base.select(*columns)
    changes = changes.select(*columns, "batch")
    keys = changes.select(key).distinct()
    changed = newest(base.join(keys, key, "left_semi").unionByName(changes), key, columns)
    return base.join(keys, key, "left_anti").select(*columns).unionByName(changed.select(*columns))


def compact(spark: SparkSession, path: str, columns, key: str = "id", buckets: int = BUCKETS) -> int:
    """Merge all open batches into the base and return the number of buckets rewritten.

    A run that stops partway changes no result: merged changes and open ones agree."""
    ensure_checkpoint_dir(spark)
    changes, merged, last = _batches(spark, path)
    if changes is None or last == merged:
        return 0
    changes = changes.where(F.col("batch") <= last).withColumn("key_bucket", hash_bucket(key, buckets))
    touched = changes.select("key_bucket").distinct()
    base = read_table(spark, f"{path}/base").join(F.broadcast(touched), "key_bucket", "left_semi")
    rows = newest(base.select(*columns, "batch").unionByName(changes.select(*columns, "batch")), key, columns).checkpoint()
    replace_partitions(rows.withColumn("key_bucket", hash_bucket(key, buckets)), f"{path}/base", ["key_bucket"])
    append_table(spark.createDataFrame([(last,)], "batch int").coalesce(1), f"{path}/merged")
    return touched.count()
