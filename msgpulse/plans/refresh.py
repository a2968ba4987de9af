"""Rebuilding and updating the derived relations from stored tables.

The flagged messages and the mart are stored in batches.  A full build is one batch.
An update appends another, with the rows it worked out anew and the contents and
message uuids whose earlier rows these replace, so no stored file changes.  A batch
counts once it is listed, which is the update's last step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msgpulse.operators.dedup import staging_messages
from msgpulse.operators.marts import dim_messages, fact_statuses, statuses_of_kept
from msgpulse.operators.statuses import staging_statuses
from msgpulse.plans.loading import STORED_TIEBREAK, new_load_id, stored_messages, stored_statuses
from msgpulse.schemas import DIM_MESSAGE_COLUMNS, STAGING_MESSAGE_COLUMNS, STATUS_COLUMNS
from msgpulse.session import ensure_utc, new_work_dir
from msgpulse.sources.tables import append_table, publish_view, read_table, replace_table

#: What replaces earlier rows of each stored relation.
REPLACED_BY = {"staging_messages": ("content",), "dim_messages": ("content", "uuid")}


def _path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def _in_batch(df: DataFrame, batch: str) -> DataFrame:
    return df.withColumn("batch", F.lit(batch))


def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild staging relations, dim_messages and fact_statuses from all
    stored history, replacing earlier contents; report their row counts.

    The staging relations are written as Parquet first, so each mart reads only
    the columns it needs, and published as views."""
    ensure_utc(spark)
    batch, statuses = new_load_id(), f"{new_work_dir(spark, 'staging')}/staging_statuses"
    staged_m = staging_messages(stored_messages(spark, root, keep_layout=True), tiebreak=STORED_TIEBREAK)
    replace_table(_in_batch(staged_m, batch), _path(root, "marts/staging_messages"), ["batch"], rebalance=False)
    replace_table(staging_statuses(stored_statuses(spark, root)), statuses)
    staged_m = read_table(spark, _path(root, "marts/staging_messages")).drop("batch")
    staged_s = read_table(spark, statuses)
    replace_table(_in_batch(dim_messages(staged_m, staged_s), batch), _path(root, "marts/dim_messages"), ["batch"], rebalance=False)
    replace_table(fact_statuses(statuses_of_kept(staged_s, staged_m)), _path(root, "marts/fact_statuses"))
    for key in ("content", "uuid"):
        replace_table(spark.createDataFrame([], f"{key} string, batch string"), _path(root, f"marts/changed_{key}"))
    replace_table(spark.createDataFrame([(batch,)], "batch string"), _path(root, "marts/batches"))
    sizes = [("staging_messages", publish_view(staged_m, "staging_messages")),
             ("staging_statuses", publish_view(staged_s, "staging_statuses")),
             ("dim_messages", stored_mart(spark, root)),
             ("fact_statuses", read_table(spark, _path(root, "marts/fact_statuses")))]
    out = None
    for name, df in sizes:
        part = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("relation_name"), "row_count")
        out = part if out is None else out.unionByName(part)
    return out


def _stored(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current rows of a relation stored in batches."""
    batches = [r[0] for r in read_table(spark, _path(root, "marts/batches")).collect()]  # one per update since the last full build
    rows = read_table(spark, _path(root, f"marts/{name}")).where(F.col("batch").isin(batches))
    for key in REPLACED_BY[name] if len(batches) > 1 else ():
        changed = (read_table(spark, _path(root, f"marts/changed_{key}")).where(F.col("batch").isin(batches))
                   .groupBy(F.col(key).alias("_key")).agg(F.max("batch").alias("_newest")))
        rows = (rows.join(changed, F.col(key).eqNullSafe(F.col("_key")), "left")
                .where(F.col("_newest").isNull() | (F.col("_newest") <= F.col("batch"))).drop("_key", "_newest"))
    return rows


def stored_mart(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, root, "dim_messages").select(*DIM_MESSAGE_COLUMNS)


def incremental_dim_refresh(spark: SparkSession, root: str, new_load_ids) -> DataFrame:
    """Bring the stored mart up to date with loads appended since it was built.

    A new message can change the repeat flags of its content, so messages of that
    content are flagged again.  A new status event can change the latest status of
    its message, whose flag stays.  Only mart rows of these messages are worked
    out, and appended as a batch.  The result equals a full rebuild, which also
    merges all batches into one."""
    ensure_utc(spark)
    batch, new = new_load_id(), F.col("load_id").isin(list(new_load_ids))
    msgs, stats = (stored(spark, root, keep_layout=True) for stored in (stored_messages, stored_statuses))
    contents = msgs.where(new).select("content").distinct()
    uuids = (staging_statuses(stats.where(new).select(*STATUS_COLUMNS))
             .where(F.col("message_uuid").isNotNull()).select(F.col("message_uuid").alias("uuid")).distinct())
    changed = {}
    for key, values in (("content", contents), ("uuid", uuids)):
        append_table(_in_batch(values, batch), _path(root, f"marts/changed_{key}"))
        changed[key] = read_table(spark, _path(root, f"marts/changed_{key}")).where(F.col("batch") == batch).select(F.col(key).alias("_key"))

    def of_contents(rows: DataFrame, how: str) -> DataFrame:
        return rows.join(changed["content"], F.col("content").eqNullSafe(F.col("_key")), how)

    # Few messages have a new status: they are found first, so that only they are compared by their texts.
    renewed = _stored(spark, root, "staging_messages").join(changed["uuid"], F.col("uuid") == F.col("_key"), "left_semi")
    flagged = of_contents(renewed, "left_anti").select(*STAGING_MESSAGE_COLUMNS)
    append_table(_in_batch(staging_messages(of_contents(msgs, "left_semi"), tiebreak=STORED_TIEBREAK), batch),
                 _path(root, "marts/staging_messages"), ["batch"])
    regrouped = read_table(spark, _path(root, "marts/staging_messages")).where(F.col("batch") == batch).select(*STAGING_MESSAGE_COLUMNS)
    affected = regrouped.unionByName(flagged)
    events = stats.join(affected.select(F.col("uuid").alias("message_uuid")).distinct(), "message_uuid", "left_semi")
    append_table(_in_batch(dim_messages(affected, staging_statuses(events)), batch), _path(root, "marts/dim_messages"), ["batch"])
    append_table(spark.createDataFrame([(batch,)], "batch string"), _path(root, "marts/batches"))
    return stored_mart(spark, root)


def write_partitioned_mart(dim: DataFrame, path: str) -> None:
    """Store the mart divided by UTC insertion date (NULL dates in their own
    division), replacing any earlier table."""
    replace_table(dim.withColumn("inserted_date", F.to_date("inserted_at")), path, ["inserted_date"])


def read_partitioned_mart(spark: SparkSession, path: str, start=None, end=None) -> DataFrame:
    """Read the date-divided mart; with a range only matching dates are read
    (the date filter prunes divisions before any file is opened)."""
    df = read_table(spark, path)
    df = df.select(*DIM_MESSAGE_COLUMNS, F.col("inserted_date").cast("date").alias("inserted_date"))
    if start is not None:
        df = df.where((F.col("inserted_date") >= F.to_date(F.lit(str(start)[:10])))
                      & (F.col("inserted_at") >= F.lit(start).cast("timestamp")))
    if end is not None:
        df = df.where((F.col("inserted_date") <= F.to_date(F.lit(str(end)[:10])))
                      & (F.col("inserted_at") < F.lit(end).cast("timestamp")))
    return df
