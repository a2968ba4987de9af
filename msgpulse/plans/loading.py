"""Loading exports into stored tables, and keeping stored tables current.

Store layout under a root folder (all Parquet):

    messages/load_id=<id>/content_bucket=<b>/   cleaned messages of each load
    statuses/load_id=<id>/uuid_bucket=<b>/      cleaned statuses of each load
    _progress/                                  finished steps of each load
    _snapshots/<table>/                         raw CSV copy of the last load (gzip)
    _profiles/                                  NULL profiles of raw inputs
    _quarantine/                                time texts that did not parse

Every load writes its rows into partitions named by its load id with dynamic
partition overwrite.  Repeating a load step therefore replaces what an
interrupted attempt left instead of appending it twice, and a restarted load
skips steps its progress log marks as finished.  Separate loads stay separate
partitions, so loading the same export twice stores it twice, as the loader
always has.  Messages are bucketed by content and statuses by message uuid so
incremental mart refreshes read only the buckets they touch.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid as _uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from msgpulse.operators.cleaning import clean_messages, clean_statuses, unparsable_time_values
from msgpulse.operators.quality import null_profile
from msgpulse.schemas import (
    MESSAGE_COLUMNS, MESSAGE_TIME_COLUMNS, STATUS_COLUMNS, STATUS_TIME_COLUMNS,
)
from msgpulse.session import ensure_checkpoint_dir, ensure_utc
from msgpulse.sources.csv import write_csv
from msgpulse.sources.exports import check_columns
from msgpulse.sources.tables import append_table, hash_bucket, read_table, replace_partitions

MESSAGE_BUCKETS = 64
STATUS_BUCKETS = 64

_PROGRESS_SCHEMA = "load_id string, fingerprint string, step string, finished_at timestamp"


# After content, time, id and uuid, stored rows are ordered by the load they
# came from (load ids sort in load order), then by update time: a re-exported
# copy of a message sorts after its first copy.
STORED_TIEBREAK = ("load_id", "updated_at")


def new_load_id() -> str:
    """A load id that sorts in load order: UTC time, then a random suffix."""
    return f"{_dt.datetime.now(_dt.timezone.utc):%Y%m%d%H%M%S%f}-{_uuid.uuid4().hex[:8]}"


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


# Stored tables ------------------------------------------------------------

def write_message_load(cleaned: DataFrame, root: str, load_id: str, buckets: int = MESSAGE_BUCKETS,
                       rebalance: bool = True) -> None:
    """Store one load of cleaned messages (replacing any earlier attempt of it).

    Without ``rebalance`` no message is shuffled, but each task writes a file for every bucket
    it has rows of.  That suits loads that are soon replaced."""
    out = cleaned.withColumn("load_id", F.lit(load_id)).withColumn("content_bucket", hash_bucket("content", buckets))
    replace_partitions(out, _path(root, "messages"), ["load_id", "content_bucket"], rebalance)


def write_status_load(cleaned: DataFrame, root: str, load_id: str, buckets: int = STATUS_BUCKETS) -> None:
    """Store one load of cleaned statuses (replacing any earlier attempt of it)."""
    out = cleaned.withColumn("load_id", F.lit(load_id)).withColumn("uuid_bucket",
                                                                   hash_bucket("message_uuid", buckets))
    replace_partitions(out, _path(root, "statuses"), ["load_id", "uuid_bucket"])


def stored_messages(spark: SparkSession, root: str, load_id: str | None = None,
                    keep_layout: bool = False) -> DataFrame:
    df = read_table(spark, _path(root, "messages"))
    if load_id is not None:
        df = df.where(F.col("load_id") == load_id)
    return df if keep_layout else df.select(*MESSAGE_COLUMNS)


def stored_statuses(spark: SparkSession, root: str, load_id: str | None = None,
                    keep_layout: bool = False) -> DataFrame:
    df = read_table(spark, _path(root, "statuses"))
    if load_id is not None:
        df = df.where(F.col("load_id") == load_id)
    return df if keep_layout else df.select(*STATUS_COLUMNS)


# Progress log -------------------------------------------------------------

def _fingerprint(*dfs: DataFrame) -> str:
    """Digest of the names, sizes and modification times of the input files."""
    files = []
    for df in dfs:
        if names := df.inputFiles():
            found = df.sparkSession.read.format("binaryFile").load(names)
            files += sorted(map(str, found.select("path", "length", F.unix_micros("modificationTime")).collect()))
    return hashlib.sha256("\n".join(files).encode()).hexdigest()[:32]


def _finished_steps(spark: SparkSession, root: str, load_id: str) -> set[str]:
    try:
        log = read_table(spark, _path(root, "_progress"))
    except AnalysisException:
        return set()
    return {r[0] for r in log.where(F.col("load_id") == load_id).select("step").distinct().collect()}


def _unfinished_load(spark: SparkSession, root: str, fingerprint: str) -> str | None:
    try:
        log = read_table(spark, _path(root, "_progress"))
    except AnalysisException:
        return None
    rows = (log.where(F.col("fingerprint") == fingerprint).groupBy("load_id")
               .agg(F.max(F.col("step") == "complete").alias("done"), F.min("finished_at").alias("t"))
               .where(~F.col("done")).orderBy(F.col("t").desc()).limit(1).collect())
    return rows[0]["load_id"] if rows else None


def _mark(spark: SparkSession, root: str, load_id: str, fingerprint: str, step: str) -> None:
    row = spark.createDataFrame([(load_id, fingerprint, step, _dt.datetime.now(_dt.timezone.utc))],
                                _PROGRESS_SCHEMA).coalesce(1)
    append_table(row, _path(root, "_progress"))


# Loads --------------------------------------------------------------------

def message_load(spark: SparkSession, raw: DataFrame, root: str, load_id: str | None = None) -> DataFrame:
    """Check the header, clean and store a messages export; return the stored rows of this load."""
    ensure_utc(spark)
    check_columns(raw, MESSAGE_COLUMNS, "messages")
    load_id = load_id or new_load_id()
    write_message_load(clean_messages(raw), root, load_id)
    return stored_messages(spark, root, load_id)


def status_load(spark: SparkSession, raw: DataFrame, root: str, load_id: str | None = None) -> DataFrame:
    """Check the header, clean and store a statuses export; return the stored rows of this load."""
    ensure_utc(spark)
    check_columns(raw, STATUS_COLUMNS, "statuses")
    load_id = load_id or new_load_id()
    write_status_load(clean_statuses(raw), root, load_id)
    return stored_statuses(spark, root, load_id)


def snapshot_raw(raw_messages: DataFrame, raw_statuses: DataFrame, root: str) -> None:
    """Unchanged CSV copies of both raw exports, replacing the previous copies."""
    write_csv(raw_messages, _path(root, "_snapshots/messages"), compression="gzip")
    write_csv(raw_statuses, _path(root, "_snapshots/statuses"), compression="gzip")


def export_load(spark: SparkSession, raw_messages: DataFrame, raw_statuses: DataFrame, root: str,
                load_id: str | None = None, resume: bool = True) -> DataFrame:
    """The whole load job: snapshot, check both headers, profile, quarantine
    unparsable times, then store cleaned messages and statuses.

    A rejected export leaves its snapshot and nothing else.  With ``resume`` a
    load of the same input files that stopped partway is completed: finished
    steps are skipped and an interrupted step is redone, replacing its
    partial output.  Returns rows stored per table for this load."""
    ensure_utc(spark)
    fingerprint = _fingerprint(raw_messages, raw_statuses)
    if load_id is None and resume:
        load_id = _unfinished_load(spark, root, fingerprint)
    load_id = load_id or new_load_id()
    done = _finished_steps(spark, root, load_id)

    def check_headers() -> None:
        check_columns(raw_messages, MESSAGE_COLUMNS, "messages")
        check_columns(raw_statuses, STATUS_COLUMNS, "statuses")

    steps = [
        ("snapshot", lambda: snapshot_raw(raw_messages, raw_statuses, root)),
        ("headers", check_headers),
        ("null_profile", lambda: replace_partitions(
            null_profile(raw_messages, "messages").withColumn("load_id", F.lit(load_id)),
            _path(root, "_profiles"), ["load_id"])),
        ("quarantine", lambda: replace_partitions(
            unparsable_time_values(raw_messages, "messages", MESSAGE_TIME_COLUMNS)
            .unionByName(unparsable_time_values(raw_statuses, "statuses", STATUS_TIME_COLUMNS))
            .withColumn("load_id", F.lit(load_id)), _path(root, "_quarantine"), ["load_id"])),
        ("messages", lambda: write_message_load(clean_messages(raw_messages), root, load_id)),
        ("statuses", lambda: write_status_load(clean_statuses(raw_statuses), root, load_id)),
    ]
    for name, run in steps:
        if name not in done:
            run()
            _mark(spark, root, load_id, fingerprint, name)
    if "complete" not in done:
        _mark(spark, root, load_id, fingerprint, "complete")
    return load_counts(spark, root, load_id)


def load_counts(spark: SparkSession, root: str, load_id: str) -> DataFrame:
    """Rows stored per table by one load (partition-pruned counts)."""
    m = stored_messages(spark, root, load_id).agg(F.count(F.lit(1)).alias("rows_appended"))
    s = stored_statuses(spark, root, load_id).agg(F.count(F.lit(1)).alias("rows_appended"))
    return (m.select(F.lit("messages").alias("table_name"), "rows_appended")
             .unionByName(s.select(F.lit("statuses").alias("table_name"), "rows_appended")))


def load_new_messages(spark: SparkSession, raw: DataFrame, root: str, load_id: str | None = None) -> DataFrame:
    """Append only messages whose uuid is not yet stored (rows without a uuid
    are always appended).  The stored uuids are read before this load writes.
    Rows of an earlier attempt under the same load id are replaced, so they don't count as stored."""
    ensure_utc(spark)
    check_columns(raw, MESSAGE_COLUMNS, "messages")
    load_id = load_id or new_load_id()
    ensure_checkpoint_dir(spark)
    cleaned = clean_messages(raw)
    stored = stored_messages(spark, root, keep_layout=True).where(F.col("load_id") != load_id)
    known = stored.where(F.col("uuid").isNotNull()).select("uuid").distinct()
    # Materialise the new rows before writing into the table they were checked against.
    fresh = (cleaned.where(F.col("uuid").isNull())
             .unionByName(cleaned.where(F.col("uuid").isNotNull()).join(known, "uuid", "left_anti")
                          .select(*MESSAGE_COLUMNS))).checkpoint()
    write_message_load(fresh, root, load_id)
    return stored_messages(spark, root)


# History ------------------------------------------------------------------

def extend_history(spark: SparkSession, path: str, cleaned: DataFrame, load_id: str | None = None) -> None:
    """Add an export's versions of messages to the history, in files of their own."""
    rows = cleaned.select(*MESSAGE_COLUMNS).distinct().withColumn("load_id", F.lit(load_id or new_load_id()))
    replace_partitions(rows, path, ["load_id"])


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every distinct version of each message id with the period in which it was current."""
    order = Window.partitionBy("id").orderBy(F.col("updated_at").asc_nulls_first(), F.xxhash64(*MESSAGE_COLUMNS))
    return (read_table(spark, path).select(*MESSAGE_COLUMNS).distinct()
            .select("id", F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(order).alias("valid_to"),
                    F.lead(F.lit(True)).over(order).isNull().alias("is_current"), "is_deleted", "content"))


def change_capture(old_raw: DataFrame, new_raw: DataFrame, columns=MESSAGE_COLUMNS, key: str = "id") -> DataFrame:
    """For each distinct re-sent row that differs from the stored row of its
    id: the names of the differing columns (table order) and both update times.
    NULL equals NULL; NULL differs from the empty string."""
    old = old_raw.dropDuplicates([key]).select(*[F.col(c).alias(f"o_{c}") for c in columns])
    new = new_raw.select(*columns).distinct()
    joined = new.join(old, new[key] == old[f"o_{key}"])
    changed = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"o_{c}")), F.lit(c)) for c in columns if c != key]))
    return (joined.select(F.col(key), changed.alias("changed_columns"),
                          F.col("o_updated_at").cast("string").alias("old_updated_at"),
                          F.col("updated_at").cast("string").alias("new_updated_at"))
                  .where(F.size("changed_columns") > 0))
