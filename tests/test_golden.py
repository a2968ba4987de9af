"""Every rule of the mart on the golden fixture, for both duplicate-flag methods."""

import pytest
from pyspark.sql import functions as F

from msgpulse.operators import dedup, marts, metrics, quality, statuses as st
from tests import golden


def ids(df, col="id"):
    return sorted(r[0] for r in df.select(col).collect())


@pytest.fixture(scope="module")
def raw(spark):
    return golden.messages(spark), golden.statuses(spark)


@pytest.fixture(scope="module", params=["bucketed", "window"])
def built(spark, raw, request):
    m, s = raw
    staged_m = dedup.staging_messages(m, method=request.param)
    staged_s = st.staging_statuses(s)
    return staged_m, staged_s, marts.dim_messages(staged_m, staged_s)


def test_duplicate_flags(built):
    staged_m, _, _ = built
    assert ids(staged_m.where("is_duplicate")) == [2, 3, 6, 8, 9, 17]
    assert staged_m.where(F.col("is_duplicate").isNull()).count() == 0
    assert staged_m.count() == 17


def test_invalid_statuses(raw):
    _, s = raw
    assert ids(st.label_statuses(s).where("validation_status = 'invalid'")) == [3, 4, 14]


def test_latest_status(raw):
    _, s = raw
    latest = st.latest_status(st.staging_statuses(s))
    got = sorted((r.message_uuid, r.last_status) for r in latest.collect())
    assert got == sorted([("m7", "read"), ("m8", "read"), ("m10", "delivered"), ("m10", "read"),
                          ("m11", "read"), ("m12", None), ("m14", "read"), ("m99", "deleted")])


def test_dim_messages(built):
    _, _, dim = built
    assert dim.count() == 12
    by = {}
    for r in dim.collect():
        by.setdefault(r.last_status, []).append(r.id)
    assert sorted(by["read"]) == [7, 10, 11, 14]
    assert sorted(by["delivered"]) == [10]
    assert sorted(by["unknown"]) == [1, 4, 5, 12, 13, 15, 16]
    times = {r.id: r.last_status_timestamp for r in dim.where("id in (12, 13)").collect()}
    assert str(times[12]) == "2024-01-03 11:00:02"
    assert str(times[13]) == "2024-01-03 13:00:00"


def test_fact_statuses(built):
    staged_m, staged_s, _ = built
    got = {r.status: r.status_count for r in marts.fact_statuses(marts.statuses_of_kept(staged_s, staged_m)).collect()}
    assert got == {"sent": 2, "delivered": 1, "read": 4, "failed": 1, None: 1}


def test_daily_metrics(built):
    _, _, dim = built
    active = [(str(r.day)[:10], r.active_users) for r in metrics.daily_active_users(dim, golden.START, golden.END).collect()]
    assert active == [("2024-01-01", 2), ("2024-01-02", 1)]
    engaged = [(str(r.day)[:10], r.engaged_users)
               for r in metrics.daily_engaged_users(dim, golden.START, golden.END).collect()]
    assert engaged == [("2024-01-02", 1), ("2024-01-03", 1)]
    summary = {r.last_status: r["count"] for r in metrics.status_summary(dim, golden.START, golden.END).collect()}
    assert summary == {"delivered": 1, "read": 4, "unknown": 5}


def test_totals_and_timeline(built):
    _, _, dim = built
    assert metrics.total_active_users(dim).first()[0] == 4
    assert metrics.total_engaged_users(dim).first()[0] == 2
    timeline = metrics.user_messages(dim, "111", golden.START, golden.END)
    assert [r.id for r in timeline.collect()] == [1, 7]
    assert metrics.user_messages(dim, "", golden.START, golden.END).count() == 0


def test_totals_on_empty_mart(built):
    _, _, dim = built
    empty = dim.where(F.lit(False))
    assert metrics.total_active_users(empty).collect()[0][0] == 0
    assert metrics.total_engaged_users(empty).collect()[0][0] == 0


def test_audits(built):
    staged_m, staged_s, dim = built
    assert ids(quality.audit_required_fields(staged_s)) == [10, 11]
    assert [(r.content, r.duplicate_count) for r in dedup.burst_audit(staged_m).collect()] == [("tip", 2)]
    assert [(r.id, r["count"]) for r in quality.audit_unique(dim, "id").collect()] == [(10, 2)]
    assert ids(quality.audit_not_null(dim, "inserted_at")) == [15]


def test_reload_doubles_statuses(spark, raw):
    m, s = raw
    staged_m = dedup.staging_messages(m.unionByName(m))
    staged_s = st.staging_statuses(s.unionByName(s))
    dim = marts.dim_messages(staged_m, staged_s)
    assert dim.count() == 19
    got = {r.status: r.status_count for r in marts.fact_statuses(marts.statuses_of_kept(staged_s, staged_m)).collect()}
    assert got == {"sent": 4, "delivered": 2, "read": 8, "failed": 2, None: 2}


def test_collapsed_recipients(built):
    staged_m, _, _ = built
    got = sorted((r.content or "", r.first_id, r.repeats, r.other_recipients, r.other_senders)
                 for r in dedup.collapsed_recipients(staged_m).collect())
    # hi: 2 and 3 repeat 1 (sender 222 differs); NULL: 6 repeats 5 (sender 444 vs '');
    # tip: 8 and 9 repeat 7 (recipients 222, 333 differ); Hi: 17 repeats 16.
    assert got == [("", 5, 1, 0, 1), ("Hi", 16, 1, 0, 0), ("hi", 1, 2, 0, 1), ("tip", 7, 2, 2, 0)]
