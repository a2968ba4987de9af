"""Load, store and refresh jobs over a folder of exports.

Each job takes ``(spark, base_dir)`` plus an optional ``root``: the folder for
the stored tables.  Without one, a fresh folder under the session's shared
checkpoint folder is used, so repeated runs never collide."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from msgpulse.operators import metrics
from msgpulse.operators.cleaning import clean_messages, clean_statuses
from msgpulse.plans import analytics, core, erasure, loading, refresh, warehouse
from msgpulse.plans.inputs import mart
from msgpulse.schemas import MESSAGE_COLUMNS, RAW_MESSAGE_SCHEMA, STATUS_COLUMNS
from msgpulse.session import ensure_utc, new_work_dir
from msgpulse.sources import changes
from msgpulse.sources.csv import read_csv_exact
from msgpulse.sources.exports import read_export
from msgpulse.sources.tables import read_json, read_table, replace_table, write_json


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    return root or new_work_dir(spark, name)


def _ddl(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def message_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the messages export into the stored messages table."""
    return loading.message_load(spark, read_export(spark, base_dir, "messages"),
                                _root(spark, root, "message-load"))


def status_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the statuses export into the stored statuses table."""
    return loading.status_load(spark, read_export(spark, base_dir, "statuses"), _root(spark, root, "status-load"))


def export_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The whole load job for both exports; rows stored per table."""
    return loading.export_load(spark, read_export(spark, base_dir, "messages"),
                               read_export(spark, base_dir, "statuses"), _root(spark, root, "export-load"))


def raw_snapshot(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Snapshot both raw exports as CSV and read the messages copy back."""
    root = _root(spark, root, "raw-snapshot")
    loading.snapshot_raw(read_export(spark, base_dir, "messages"), read_export(spark, base_dir, "statuses"), root)
    return read_csv_exact(spark, f"{root}/_snapshots/messages", _ddl(RAW_MESSAGE_SCHEMA))


def idempotent_message_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load messages, then the later export skipping uuids already stored."""
    root = _root(spark, root, "idempotent-load")
    loading.message_load(spark, read_export(spark, base_dir, "messages"), root)
    return loading.load_new_messages(spark, read_export(spark, base_dir, "message_updates"), root)


def message_upsert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Newest version of every message id, after the later export came as a batch of changes."""
    ensure_utc(spark)
    path = f"{_root(spark, root, 'message-upsert')}/messages_by_id"
    changes.create(clean_messages(read_export(spark, base_dir, "messages")), path, MESSAGE_COLUMNS)
    changes.update(spark, clean_messages(read_export(spark, base_dir, "message_updates")), path, MESSAGE_COLUMNS)
    return changes.read(spark, path, MESSAGE_COLUMNS)


def status_upsert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Newest version of every status id, after the later export came as a batch of changes."""
    ensure_utc(spark)
    path = f"{_root(spark, root, 'status-upsert')}/statuses_by_id"
    changes.create(clean_statuses(read_export(spark, base_dir, "statuses")), path, STATUS_COLUMNS)
    changes.update(spark, clean_statuses(read_export(spark, base_dir, "status_updates")), path, STATUS_COLUMNS)
    return changes.read(spark, path, STATUS_COLUMNS)


def message_versions(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Version history over both message exports, extended export by export."""
    ensure_utc(spark)
    path = f"{_root(spark, root, 'message-versions')}/message_history"
    loading.extend_history(spark, path, clean_messages(read_export(spark, base_dir, "messages")))
    loading.extend_history(spark, path, clean_messages(read_export(spark, base_dir, "message_updates")))
    return loading.read_history(spark, path)


def message_change_capture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns that changed for messages sent again in the later export."""
    return loading.change_capture(read_export(spark, base_dir, "messages"),
                                  read_export(spark, base_dir, "message_updates"))


def refresh_marts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load both exports, then rebuild all derived relations; report sizes."""
    root = _root(spark, root, "refresh-marts")
    loading.export_load(spark, read_export(spark, base_dir, "messages"), read_export(spark, base_dir, "statuses"),
                        root, resume=False)
    return refresh.refresh_marts(spark, root)


def second_export_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Append the later exports as the loader does, then rebuild the mart from all history."""
    root = _root(spark, root, "second-export")
    loading.export_load(spark, read_export(spark, base_dir, "messages"), read_export(spark, base_dir, "statuses"),
                        root, resume=False)
    loading.export_load(spark, read_export(spark, base_dir, "message_updates"),
                        read_export(spark, base_dir, "status_updates"), root, resume=False)
    refresh.refresh_marts(spark, root)
    return refresh.stored_mart(spark, root)


def incremental_dim_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Build the mart from the first exports, append the later ones, and
    update only the mart buckets they touch."""
    root = _root(spark, root, "incremental-dim")
    loading.export_load(spark, read_export(spark, base_dir, "messages"), read_export(spark, base_dir, "statuses"),
                        root, resume=False)
    refresh.refresh_marts(spark, root)
    new_id = loading.new_load_id()
    loading.export_load(spark, read_export(spark, base_dir, "message_updates"),
                        read_export(spark, base_dir, "status_updates"), root, load_id=new_id, resume=False)
    return refresh.incremental_dim_refresh(spark, root, [new_id])


def mart_partitioned_write(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Store the mart divided by insertion date and read it back."""
    path = f"{_root(spark, root, 'mart-by-date')}/dim_messages_by_date"
    refresh.write_partitioned_mart(mart(spark, base_dir), path)
    return refresh.read_partitioned_mart(spark, path)


_SUMMARY_SCHEMA = "last_status string, count bigint"


def metrics_json_export(spark: SparkSession, base_dir: str, root: str | None = None,
                        user_id: str | None = None) -> DataFrame:
    """Write the API metrics as JSON records (one folder per metric) and read
    the status summary back."""
    root = _root(spark, root, "metrics-json")
    dim = _stored(spark, mart(spark, base_dir), root, "dim_messages")  # built once for all metrics
    if user_id is None:
        user_id = core.busiest_sender_column(dim)
    outputs = {
        "daily_active_users": metrics.daily_active_users(dim),
        "daily_engaged_users": metrics.daily_engaged_users(dim),
        "status_summary": metrics.status_summary(dim),
        "user_messages": metrics.user_messages(dim, user_id),
    }
    for name, df in outputs.items():
        write_json(df, f"{root}/{name}")
    return read_json(spark, f"{root}/status_summary", _SUMMARY_SCHEMA).select("last_status", "count")



def dim_messages(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The message mart, stored in place of the previous one."""
    return _stored(spark, core.dim_messages(spark, base_dir), root, "dim_messages")


def fact_statuses(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Status events of kept messages per status, stored in place of the previous counts."""
    return _stored(spark, core.fact_statuses(spark, base_dir), root, "fact_statuses")


def unparsable_times(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Time texts that can't be read, set aside beside the loaded tables."""
    return _stored(spark, analytics.unparsable_times(spark, base_dir), root, "unparsable_times")


def _stored(spark: SparkSession, df: DataFrame, root: str | None, name: str) -> DataFrame:
    path = f"{_root(spark, root, name)}/{name}"
    replace_table(df, path)
    return read_table(spark, path, df.schema)


def _loaded_store(spark: SparkSession, base_dir: str, database: str | None, root: str | None) -> tuple[str, str]:
    """Database and folder of a named store that holds both exports; new ones unless given."""
    root = _root(spark, root, "store")
    database = database or f"engagement_{uuid.uuid4().hex[:12]}"
    warehouse.load_tables(spark, database, root, read_export(spark, base_dir, "messages"), read_export(spark, base_dir, "statuses"))
    return database, root


def dashboard_at(spark: SparkSession, base_dir: str, as_of: str = "2025-04-30 15:30:00", user_id: str | None = "999700000011",
                 database: str | None = None, root: str | None = None) -> DataFrame:
    """All dashboard charts for a moment and a user, from the mart stored under its name."""
    database, _ = _loaded_store(spark, base_dir, database, root)
    return warehouse.dashboard(spark, database, dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc), user_id)


def restated_figures(spark: SparkSession, base_dir: str, start: str = "2025-03-01", end: str = "2025-06-01",
                     database: str | None = None, root: str | None = None) -> DataFrame:
    """Daily figures that change once the later exports are loaded."""
    database, root = _loaded_store(spark, base_dir, database, root)
    load_id = loading.new_load_id()
    loading.export_load(spark, read_export(spark, base_dir, "message_updates"), read_export(spark, base_dir, "status_updates"), root, load_id=load_id, resume=False)
    return warehouse.restated_figures(spark, database, root, load_id, start, end)


def user_erasure(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The mart after everyone who sent STOP has been removed from the stored tables."""
    root = _root(spark, root, "user-erasure")
    loading.message_load(spark, read_export(spark, base_dir, "messages"), root)
    loading.status_load(spark, read_export(spark, base_dir, "statuses"), root)
    erasure.erase_users(spark, root, erasure.opted_out(loading.stored_messages(spark, root)))
    refresh.refresh_marts(spark, root)
    return refresh.stored_mart(spark, root)
