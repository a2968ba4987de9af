"""Figures of the golden fixture, worked out by hand."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from msgpulse.plans import analytics, core, jobs
from msgpulse.schemas import RAW_MESSAGE_SCHEMA, RAW_STATUS_SCHEMA
from tests import golden
from tests.helpers import bag


def at(day, time="00:00:00"):
    return dt.datetime.fromisoformat(f"2024-01-{day:02} {time}")


@pytest.fixture(scope="module")
def exports(spark):
    """The fixture as raw exports.  Message 1 comes two hours late, message 17 reuses a uuid, one status
    is sent twice, and a later export changes the content of message 12."""
    folder = tempfile.mkdtemp(prefix="msgpulse-golden-")

    def raw(df, schema):
        return df.select(*[F.col(f.name).cast(f.dataType) for f in schema])

    late = F.col("external_timestamp") - F.expr("CASE WHEN id = 1 THEN INTERVAL 2 HOURS ELSE INTERVAL 0 HOURS END")
    messages = raw(golden.messages(spark).withColumn("external_timestamp", late)
                   .withColumn("uuid", F.when(F.col("id") == 17, "m16").otherwise(F.col("uuid"))), RAW_MESSAGE_SCHEMA)
    statuses = raw(golden.statuses(spark), RAW_STATUS_SCHEMA)
    again = statuses.where("id = 13").withColumns({"id": F.lit(16).cast("long"), "uuid": F.lit("s16")})
    messages.write.parquet(f"{folder}/messages.parquet")
    statuses.unionByName(again).write.parquet(f"{folder}/statuses.parquet")
    (messages.where("id in (12, 13)").withColumn("content", F.when(F.col("id") == 12, "new").otherwise(F.col("content")))
     .write.parquet(f"{folder}/message_updates.parquet"))
    return folder


MONDAY = at(1)
#: Message 15 has no time, so its sender counts in no period, not even in the one over all time.
CASES = {
    analytics.active_users_rollup: [
        ("day", at(1), 2), ("day", at(2), 1), ("day", at(4), 1), ("week", MONDAY, 3), ("month", at(1), 3), ("all", None, 3)],
    analytics.user_activity_summary: [
        ("111", 2, 1, 1, at(1, "10:00:00"), at(4)), ("222", 0, 1, 1, None, None),
        ("333", 1, 1, 1, at(1, "10:02:20"), at(1, "10:02:20")), ("444", 0, 1, 0, None, None),
        ("555", 0, 1, 0, None, None), ("666", 0, 1, 1, None, None), ("777", 1, 0, 0, None, None)],
    analytics.content_read_rates: [
        ("tip", 1, 1, 1.0), ("a", 1, 1, 1.0), ("b", 1, 0, 0.0), ("c", 1, 0, 0.0), ("d", 1, 0, 0.0), ("e", 1, 0, 0.0)],
    analytics.number_delivery_stats: [(1, 2, 1, 4, 1, 0, 1, 0.5)],
    analytics.status_pivot_per_message: [
        ("m7", at(2, "09:00:01"), None, at(2, "09:05:00"), None, None, 2),
        ("m10", None, at(3, "09:00:00"), at(3, "09:00:00"), None, None, 2),
        ("m11", None, None, at(10, "10:00:00"), None, None, 1), ("m12", at(3, "11:00:01"), None, None, None, None, 2),
        ("m13", None, None, None, None, None, 1), ("m14", None, None, at(3, "12:59:59"), None, None, 1)],
    analytics.message_funnel_daily: [(at(2), 1, 1, 0, 1, 0), (at(3), 5, 1, 1, 3, 1)],
    analytics.unreached_messages: [],
    analytics.orphan_statuses: [
        (13, "m99", "deleted", at(3, "14:00:00"), "no_message"), (16, "m99", "deleted", at(3, "14:00:00"), "no_message"),
        (15, None, "sent", at(3, "15:00:00"), "null_message_uuid")],
    analytics.daily_message_volume: [
        (at(1), "inbound", 4, 2, 2), (at(2), "inbound", 2, 1, 1), (at(2), "outbound", 3, 1, 2),
        (at(3), "outbound", 5, 5, 0), (at(4), "inbound", 2, 1, 1)],
    analytics.late_messages_daily: [(at(1), 4, 1, 7200.0), (at(2), 5, 0, 0.0), (at(3), 5, 0, 0.0), (at(4), 2, 0, 0.0)],
    analytics.uuid_reuse_audit: [("m16", 2, [16, 17])],
    jobs.message_change_capture: [(12, ["content"], "2024-01-03 12:00:00", "2024-01-03 12:00:00")],
}


@pytest.mark.parametrize("query", CASES, ids=lambda q: q.__name__)
def test_figures(spark, exports, query):
    assert bag(map(tuple, query(spark, exports).collect())) == bag(CASES[query])


def test_busy_hours(spark, exports):
    profile = analytics.hourly_inbound_profile(spark, exports).collect()
    assert len(profile) == 7 * 24
    assert sorted(tuple(r) for r in profile if r.messages or r.senders) == [(1, 10, 2, 2), (2, 0, 1, 1), (4, 0, 1, 1)]


def test_repeated_status_events(spark, exports):
    events = core.status_event_dedup(spark, exports).collect()
    assert len(events) == 12 and [(r.id, r.copies) for r in events if r.copies > 1] == [(13, 2)]


def test_trailing_window(spark, exports):
    got = analytics.trailing_window_metrics(spark, exports, as_of=dt.date(2024, 1, 4), days=3)
    assert bag(map(tuple, got.collect())) == bag([
        ("active_users", at(1), None, 2), ("active_users", at(2), None, 1), ("engaged_users", at(2), None, 1),
        ("engaged_users", at(3), None, 1), ("status_summary", None, "delivered", 1), ("status_summary", None, "read", 4),
        ("status_summary", None, "unknown", 5)])


def test_status_labels(spark, exports):
    labels = core.status_validation(spark, exports)
    assert sorted(r.id for r in labels.where("validation_status = 'invalid'").collect()) == [3, 4, 14] and labels.count() == 16
