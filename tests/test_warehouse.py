"""Named tables, change files, erasure and restated figures, each against a plain recomputation."""

import datetime as dt
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from msgpulse.operators import delivery, metrics
from msgpulse.operators.cleaning import clean_messages, clean_statuses
from msgpulse.operators.dedup import staging_messages
from msgpulse.operators.marts import dim_messages
from msgpulse.operators.statuses import staging_statuses
from msgpulse.plans import core, erasure, jobs, loading, refresh, warehouse
from msgpulse.schemas import MESSAGE_COLUMNS
from msgpulse.sources import catalog, changes
from msgpulse.sources.csv import write_csv
from msgpulse.sources.exports import HeaderMismatch, read_export
from tests.helpers import bag


def new_store():
    return f"test_{uuid.uuid4().hex[:12]}", tempfile.mkdtemp(prefix="msgpulse-store-")


def rows(df):
    return bag(map(tuple, df.collect()))


def files(folder):
    return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns for at, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def test_a_bad_header_changes_no_table(spark, sf0001):
    database, root = new_store()
    landing = tempfile.mkdtemp(prefix="msgpulse-csv-")
    raw = {name: read_export(spark, sf0001, name) for name in ("messages", "statuses")}
    for name, table in raw.items():
        write_csv(table.repartition(3), f"{landing}/{name}")
    first = warehouse.load_csv_exports(spark, database, root, f"{landing}/messages", f"{landing}/statuses")
    assert rows(first) == rows(core.dim_messages(spark, sf0001))
    tables = {name: rows(catalog.named_table(spark, database, name)) for name in (*catalog.LOADED, *catalog.MARTS)}
    assert sum(tables["messages"].values()) == raw["messages"].count() and sum(tables["statuses"].values()) == raw["statuses"].count()

    write_csv(raw["statuses"].limit(3).withColumnRenamed("status", "Status"), f"{landing}/late")
    with pytest.raises(HeaderMismatch):
        warehouse.load_csv_exports(spark, database, root, f"{landing}/messages", f"{landing}/{{statuses,late}}")
    assert tables == {name: rows(catalog.named_table(spark, database, name)) for name in tables}

    again = warehouse.load_csv_exports(spark, database, root, f"{landing}/messages", f"{landing}/statuses")
    assert catalog.named_table(spark, database, "messages").count() == 2 * raw["messages"].count()
    assert again.select("id").distinct().count() == first.select("id").distinct().count()


def test_dashboard_ranges_and_bound_values(spark, sf001):
    database, root = new_store()
    dim = core.dim_messages(spark, sf001)
    user = "999700000011' OR '1' = '1"
    marked = dim.withColumn("masked_from_addr", F.when(F.col("id") % 50 == 0, user).otherwise(F.col("masked_from_addr"))).cache()
    for name, table in (("dim_messages", marked), ("fact_statuses", core.fact_statuses(spark, sf001))):
        catalog.write_mart(table, root, name, 0)
    for name in catalog.LOADED:  # the names need stored loads as well
        export = clean_messages if name == "messages" else clean_statuses
        store = loading.write_message_load if name == "messages" else loading.write_status_load
        store(export(read_export(spark, sf001, name)), root, "load")
    catalog.publish(spark, database, root, "one", 0, "load")
    as_of = dt.datetime(2025, 4, 30, 15, 30, tzinfo=dt.timezone.utc)
    found = {}
    for r in warehouse.dashboard(spark, database, as_of, user).collect():
        found.setdefault(r.dataset, []).append((r["at"], r.label, r.value))
    end = dt.datetime(2025, 4, 30, 15, 30)
    long, short = end - dt.timedelta(days=30), end - dt.timedelta(days=7)
    plain = {
        "total_active_users": [(None, None, r[0]) for r in metrics.total_active_users(marked).collect()],
        "total_engaged_users": [(None, None, r[0]) for r in metrics.total_engaged_users(marked).collect()],
        "active_users": [(r[0], None, r[1]) for r in metrics.daily_active_users(marked, long, end).collect()],
        "engaged_users": [(r[0], None, r[1]) for r in metrics.daily_engaged_users(marked, long, end).collect()],
        "status_summary": [(None, r[0], r[1]) for r in metrics.status_summary(marked, short, end).collect()],
        "user_messages": [(r.inserted_at, r.last_status, r.id) for r in marked.where((F.col("id") % 50 == 0) & metrics.in_range("inserted_at", long, end)).collect()],
    }
    assert {k: bag(v) for k, v in found.items()} == {k: bag(v) for k, v in plain.items()}
    assert warehouse.dashboard(spark, database, as_of, "").where("dataset = 'user_messages'").count() == 0
    assert warehouse.dashboard(spark, database, as_of, None).where("dataset = 'user_messages'").count() == 0


def test_restated_figures_equal_the_difference_of_two_marts(spark, sf001):
    start, end = "2025-03-01", "2025-06-01"

    def figures(dim):
        return ({("active_users", r[0], None): r[1] for r in metrics.daily_active_users(dim, start, end).collect()}
                | {("engaged_users", r[0], None): r[1] for r in metrics.daily_engaged_users(dim, start, end).collect()}
                | {("status_summary", None, r[0]): r[1] for r in metrics.status_summary(dim, start, end).collect()})

    before, after = figures(core.dim_messages(spark, sf001)), figures(jobs.second_export_refresh(spark, sf001))
    want = {(*k, before.get(k, 0), after.get(k, 0)) for k in before | after if before.get(k, 0) != after.get(k, 0)}
    assert want and {tuple(r) for r in jobs.restated_figures(spark, sf001).collect()} == want


def test_erased_users_leave_no_row_and_other_files_stay(spark, sf001):
    root = tempfile.mkdtemp(prefix="msgpulse-erase-")
    messages, statuses = clean_messages(read_export(spark, sf001, "messages")), clean_statuses(read_export(spark, sf001, "statuses"))
    loading.write_message_load(messages, root, "load")
    loading.write_status_load(statuses, root, "load")
    users = [r[0] for r in messages.where("masked_from_addr <> '' and direction = 'inbound'").groupBy("masked_from_addr").count().orderBy("count", "masked_from_addr").limit(3).collect()]
    gone = F.coalesce(F.col("masked_from_addr").isin(users), F.lit(False)) | F.coalesce(F.col("masked_addressees").isin(users), F.lit(False))
    all_rows = messages.select("id", "uuid", gone.alias("gone")).collect()
    ids, uuids = {r.id for r in all_rows if r.gone}, {r.uuid for r in all_rows if r.gone} - {None}
    others = {r.id for r in all_rows if not r.gone}
    kept = [r for r in statuses.collect() if not (r.message_id in ids or (r.message_uuid in uuids and r.message_id not in others))]

    before = files(root)
    request = spark.createDataFrame([(u,) for u in [*users, "", None]], "address string")
    counts = erasure.erase_users(spark, root, request)
    assert counts == {"messages": sum(r.gone for r in all_rows), "statuses": statuses.count() - len(kept)} and ids
    assert rows(loading.stored_messages(spark, root)) == rows(messages.where(~gone))
    assert rows(loading.stored_statuses(spark, root)) == bag(map(tuple, kept))
    after = files(root)
    assert len(before.items() & after.items()) > len(before) / 2  # three users touch few partitions
    assert erasure.erase_users(spark, root, request) == {"messages": 0, "statuses": 0} and files(root) == after
    refresh.refresh_marts(spark, root)
    plain = dim_messages(staging_messages(messages.where(~gone)), staging_statuses(spark.createDataFrame(kept, statuses.schema)))
    assert rows(refresh.stored_mart(spark, root)) == rows(plain)


def test_a_partition_that_loses_all_rows_is_emptied(spark, sf0001):
    root = tempfile.mkdtemp(prefix="msgpulse-erase-")
    messages = clean_messages(read_export(spark, sf0001, "messages"))
    loading.write_message_load(messages.where("masked_from_addr <> ''").limit(5), root, "load")
    loading.write_status_load(clean_statuses(read_export(spark, sf0001, "statuses")).limit(5), root, "load")
    everyone = loading.stored_messages(spark, root).select(F.col("masked_from_addr").alias("address"))
    assert erasure.erase_users(spark, root, everyone)["messages"] == 5
    assert loading.stored_messages(spark, root).count() == 0


def test_updates_leave_stored_files_alone(spark, sf001):
    path = tempfile.mkdtemp(prefix="msgpulse-changes-") + "/table"
    old, new = (clean_messages(read_export(spark, sf001, name)) for name in ("messages", "message_updates"))
    changes.create(old, path, MESSAGE_COLUMNS)
    before = files(path)
    few = new.orderBy("id").limit(20)
    batch = changes.update(spark, few, path, MESSAGE_COLUMNS)
    changes.update(spark, few, path, MESSAGE_COLUMNS, batch=batch)  # a retry
    assert before.items() <= files(path).items()
    current = rows(changes.read(spark, path, MESSAGE_COLUMNS).select("id", "updated_at"))
    newest = {}
    for source, table in enumerate((old, few)):
        for r in table.select("id", "updated_at").collect():
            newest[r.id] = max(newest.get(r.id, (False,)), (r.updated_at is not None, r.updated_at or dt.datetime.min, source))
    assert current == bag((i, t if known else None) for i, (known, t, _) in newest.items())
    assert 0 < changes.compact(spark, path, MESSAGE_COLUMNS) <= 20 and changes.compact(spark, path, MESSAGE_COLUMNS) == 0
    assert rows(changes.read(spark, path, MESSAGE_COLUMNS).select("id", "updated_at")) == current
    assert len(before.items() & files(path).items()) > len(before) / 2


def test_estimated_percentiles_keep_their_rank(spark, sf001):
    pivot, staged = delivery.status_pivot_per_message(core.statuses_of_kept(spark, sf001)), core.staging_messages(spark, sf001)
    # One very large day with very many equal delays, made up for the test.
    pivot = pivot.unionByName(spark.range(100_000).select(
        F.concat(F.lit("made-up-"), "id").alias("message_uuid"), F.lit(0).cast("timestamp").alias("first_sent_at"),
        F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(7).cast("timestamp").alias("first_delivered_at")), allowMissingColumns=True)
    staged = staged.unionByName(spark.range(100_000).select(
        F.concat(F.lit("made-up-"), "id").alias("uuid"), F.lit(0).cast("timestamp").alias("inserted_at"), F.lit(False).alias("is_duplicate")), allowMissingColumns=True)
    delays = delivery.daily_delays(pivot, staged).toPandas()
    found = delivery.delivery_latency_percentiles_approx(pivot, staged).collect()
    assert {r.day for r in found} == set(delays.day.dt.to_pydatetime())
    for r in found:
        day = delays[delays.day == r.day]
        for column, n, values in (("dd", r.delivered_n, (r.p50_delivery_s, r.p90_delivery_s)), ("rd", r.read_n, (r.p50_read_s, r.p90_read_s))):
            known = day[column].dropna()
            assert n == len(known)
            for q, value in zip((0.5, 0.9), values, strict=True):
                assert value is None if not n else (known == value).any() and (known <= value).sum() >= (q - 0.01) * n and (known < value).sum() <= (q + 0.01) * n


def test_bulk_sends_count_each_recipient_once(spark):
    at = dt.datetime(2025, 3, 1, 12)

    def message(i, to, seconds, content="tip", direction="outbound", repeat=True):
        return i, f"u{i}", content, at + dt.timedelta(seconds=seconds), to, "", direction, repeat

    messages = spark.createDataFrame([
        message(1, "a", 0, repeat=False), message(2, "b", 5), message(3, "b", 9), message(4, "", 12), message(5, "c", 14), message(6, "d", 15, direction="inbound"),
        message(7, "e", 900, repeat=False), message(8, "e", 901), message(9, "x", 0, None, repeat=False), message(10, "y", 1, None)],
        "id long, uuid string, content string, inserted_at timestamp, masked_addressees string, masked_from_addr string, direction string, is_duplicate boolean")
    events = [("u1", "delivered", 1), ("u1", "read", 7 * 86400 - 1), ("u2", "failed", 6), ("u3", "failed", 9), ("u3", "delivered", 10), ("u3", "delivered", 10),
              ("u5", "read", 14 + 7 * 86400), ("u6", "read", 16), (None, "read", 3)]
    statuses = spark.createDataFrame([(u, s, at + dt.timedelta(seconds=t)) for u, s, t in events], "message_uuid string, status string, timestamp timestamp")
    assert [tuple(r) for r in delivery.bulk_send_results(messages, statuses).collect()] == [(1, "tip", at, 3, 2, 1, 1)]
