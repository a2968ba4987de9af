"""Stored-table jobs: loads, resumption, upserts, history, partitioned marts, JSON."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from msgpulse.operators.cleaning import clean_messages, clean_statuses
from msgpulse.plans import jobs, loading, refresh
from msgpulse.schemas import MESSAGE_COLUMNS, STATUS_COLUMNS
from msgpulse.sources.exports import HeaderMismatch, read_export
from msgpulse.sources.tables import replace_partitions, replace_table


def _root():
    return tempfile.mkdtemp(prefix="msgpulse-store-")


def test_loading_twice_appends_twice(spark, sf0001):
    root = _root()
    m, s = read_export(spark, sf0001, "messages"), read_export(spark, sf0001, "statuses")
    first = {r.table_name: r.rows_appended for r in loading.export_load(spark, m, s, root, resume=False).collect()}
    assert first == {"messages": m.count(), "statuses": s.count()}
    loading.export_load(spark, m, s, root, resume=False)
    assert loading.stored_messages(spark, root).count() == 2 * m.count()
    assert loading.stored_statuses(spark, root).count() == 2 * s.count()


def test_bad_header_appends_nothing(spark, sf0001):
    root = _root()
    m = read_export(spark, sf0001, "messages")
    s = read_export(spark, sf0001, "statuses").withColumnRenamed("status", "Status")
    with pytest.raises(HeaderMismatch):
        loading.export_load(spark, m, s, root)
    with pytest.raises(Exception):
        loading.stored_messages(spark, root).count()


def test_resume_completes_exactly_once(spark, sf0001):
    root = _root()
    m, s = read_export(spark, sf0001, "messages"), read_export(spark, sf0001, "statuses")
    load_id = loading.new_load_id()
    # An interrupted run: messages stored twice by a retried append, not recorded.
    loading._mark(spark, root, load_id, loading._fingerprint(m, s), "snapshot")
    cleaned = clean_messages(m)
    loading.write_message_load(cleaned.unionByName(cleaned), root, load_id)
    loading.export_load(spark, m, s, root, resume=True)
    loading.export_load(spark, m, s, root, resume=True, load_id=load_id)
    got = sorted(map(tuple, loading.stored_messages(spark, root).collect()), key=repr)
    assert got == sorted(map(tuple, clean_messages(m).collect()), key=repr)
    assert loading.stored_statuses(spark, root).count() == s.count()


def test_upsert_keeps_newest(spark, sf001):
    out = jobs.message_upsert(spark, sf001, root=_root())
    assert out.count() == out.select("id").distinct().count()
    both = (clean_messages(read_export(spark, sf001, "messages"))
            .unionByName(clean_messages(read_export(spark, sf001, "message_updates"))))
    newest = both.groupBy("id").agg(F.max("updated_at").alias("m"))
    assert out.count() == newest.count()
    joined = out.join(newest, "id")
    assert joined.where(~F.col("updated_at").eqNullSafe(F.col("m"))).count() == 0


def test_status_upsert_one_row_per_id(spark, sf001):
    out = jobs.status_upsert(spark, sf001, root=_root())
    ids = clean_statuses(read_export(spark, sf001, "statuses")).select("id").unionByName(
        clean_statuses(read_export(spark, sf001, "status_updates")).select("id")).distinct().count()
    assert out.count() == ids == out.select("id").distinct().count()


def test_history_periods_chain(spark, sf001):
    hist = jobs.message_versions(spark, sf001, root=_root())
    per_id = hist.groupBy("id").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_current").alias("cur"))
    assert per_id.where(F.col("cur") != 1).count() == 0
    both = (clean_messages(read_export(spark, sf001, "messages"))
            .unionByName(clean_messages(read_export(spark, sf001, "message_updates"))).distinct())
    assert hist.count() == both.count()


def test_partitioned_mart_prunes(spark, sf0001):
    path = tempfile.mkdtemp(prefix="mart-by-date-") + "/mart"
    from msgpulse.plans.inputs import mart
    dim = mart(spark, sf0001)
    refresh.write_partitioned_mart(dim, path)
    back = refresh.read_partitioned_mart(spark, path)
    assert back.count() == dim.count()
    ranged = refresh.read_partitioned_mart(spark, path, "2025-03-10", "2025-03-12")
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "inserted_date" in plan
    assert ranged.where(~F.col("inserted_at").between("2025-03-10", "2025-03-12")).count() == 0


def test_json_export_keeps_nulls(spark, sf0001):
    root = _root()
    out = jobs.metrics_json_export(spark, sf0001, root=root)
    assert out.count() > 0
    text = spark.read.text(f"{root}/user_messages").limit(50).collect()
    assert any("null" in r.value for r in text) or len(text) == 0


def test_idempotent_load_skips_known_uuids(spark, sf001):
    out = jobs.idempotent_message_load(spark, sf001, root=_root())
    first = clean_messages(read_export(spark, sf001, "messages"))
    later = clean_messages(read_export(spark, sf001, "message_updates"))
    known = first.where(F.col("uuid").isNotNull()).select("uuid").distinct()
    # A left anti join keeps rows without a uuid, which are always appended.
    expected = first.count() + later.join(known, "uuid", "left_anti").count()
    assert out.count() == expected
    assert list(out.columns) == list(MESSAGE_COLUMNS)
    assert STATUS_COLUMNS[0] == "id"


def test_stored_mart_times_push_down(spark, sf0001):
    from msgpulse.plans.inputs import mart
    path = tempfile.mkdtemp(prefix="mart-pushdown-") + "/mart"
    refresh.write_partitioned_mart(mart(spark, sf0001), path)
    q = spark.read.parquet(path).where(F.col("last_status_timestamp") >= F.lit("2025-04-01").cast("timestamp"))
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(last_status_timestamp), GreaterThanOrEqual(last_status_timestamp" in plan


def test_query_mart_binds_parameters(spark, sf0001):
    import datetime as dt
    from msgpulse.plans.inputs import mart
    from msgpulse.sources.tables import publish_view, query_mart
    publish_view(mart(spark, sf0001), "dim_messages")
    out = query_mart(spark, "SELECT count(*) AS n FROM dim_messages WHERE direction = :d AND inserted_at >= :s",
                     {"d": "inbound", "s": dt.datetime(2025, 3, 10)})
    exp = mart(spark, sf0001).where((F.col("direction") == "inbound")
                                    & (F.col("inserted_at") >= F.lit("2025-03-10").cast("timestamp"))).count()
    assert out.first().n == exp


def test_dashboard_from_stored_mart_matches_and_prunes(spark, sf001):
    import datetime as dt
    from msgpulse.operators import metrics
    from msgpulse.plans import dashboard
    from msgpulse.plans.inputs import mart
    path = tempfile.mkdtemp(prefix="dash-") + "/mart"
    dim = mart(spark, sf001)
    refresh.write_partitioned_mart(dim, path)
    start, end = dt.datetime(2025, 3, 20), dt.datetime(2025, 3, 27)
    for stored, direct in [(dashboard.daily_active_users(spark, path, start, end),
                            metrics.daily_active_users(dim, start, end)),
                           (dashboard.daily_engaged_users(spark, path, start, end),
                            metrics.daily_engaged_users(dim, start, end)),
                           (dashboard.status_summary(spark, path, start, end),
                            metrics.status_summary(dim, start, end))]:
        assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, direct.collect()))
    plan = dashboard.daily_engaged_users(spark, path, start, end)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "inserted_date" in plan


def test_retried_load_keeps_its_rows(spark, sf0001):
    root = _root()
    loading.message_load(spark, read_export(spark, sf0001, "messages"), root)
    updates = read_export(spark, sf0001, "message_updates")
    once = loading.load_new_messages(spark, updates, root, load_id="later").count()
    assert loading.load_new_messages(spark, updates, root, load_id="later").count() == once


def test_changed_file_is_not_taken_for_the_old_one(spark):
    path = _root()
    spark.range(5).write.mode("overwrite").parquet(path)
    file = [f.removeprefix("file://") for f in spark.read.parquet(path).inputFiles()][0]
    old = loading._fingerprint(spark.read.parquet(path))
    assert old == loading._fingerprint(spark.read.parquet(path))
    os.utime(file, (1, 1))
    assert old != loading._fingerprint(spark.read.parquet(path))


def test_replacing_a_table_ignores_the_session_mode(spark):
    path, key = _root(), "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        for n in (4, 2):
            replace_table(spark.range(n).withColumn("part", F.col("id")), path, ["part"])
    finally:
        spark.conf.set(key, before)
    assert spark.read.parquet(path).count() == 2


def test_rows_of_one_partition_are_written_where_they_are(spark):
    path, rows = _root(), spark.range(0, 8, 1, 4).withColumn("part", F.lit("a"))
    for write in (replace_table, replace_partitions):
        write(rows, f"{path}/{write.__name__}", ["part"], rebalance=False)
        found = spark.read.parquet(f"{path}/{write.__name__}")
        assert len(found.inputFiles()) == 4 and found.count() == 8  # a shuffle would have merged them


def test_load_written_without_a_shuffle_is_replaced_whole(spark):
    root = _root()
    raw = spark.range(0, 8, 1, 4).select(*[F.col("id") if c == "id" else F.lit("a").alias(c) for c in MESSAGE_COLUMNS])
    cleaned = clean_messages(raw)
    loading.write_message_load(cleaned.unionByName(cleaned), root, "one", rebalance=False)
    stored = loading.stored_messages(spark, root)
    assert len(stored.inputFiles()) == 8 and stored.count() == 16  # a shuffle would have merged the files
    loading.write_message_load(cleaned, root, "one")
    assert sorted(r.id for r in loading.stored_messages(spark, root).collect()) == list(range(8))
