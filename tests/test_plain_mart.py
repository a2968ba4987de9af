"""The mart and its daily figures against a row-by-row computation in plain Python."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from msgpulse.operators import metrics
from msgpulse.operators.cleaning import clean_messages, clean_statuses
from msgpulse.plans import analytics, core, jobs, loading, refresh
from msgpulse.sources.exports import read_export
from tests import plain
from tests.helpers import bag

RANGE = metrics.DEFAULT_START, metrics.DEFAULT_END


def rows(df):
    return bag(map(tuple, df.collect()))


def exports(spark, folder, *pairs):
    return [(clean_messages(read_export(spark, folder, m)), clean_statuses(read_export(spark, folder, s))) for m, s in pairs]


FIRST, LATER = ("messages", "statuses"), ("message_updates", "status_updates")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_mart(spark, folder):
    first = exports(spark, folder, FIRST)
    assert rows(core.dim_messages(spark, folder)) == bag(plain.bag_rows(plain.mart(first)))
    assert rows(core.dim_messages_one_row(spark, folder)) == bag(plain.bag_rows(plain.mart(first, one_row=True)))


def test_daily_users(spark, folder):
    mart = plain.mart(exports(spark, folder, FIRST))
    active = plain.users_per_day([r for r in mart if r["direction"] == "inbound"], "inserted_at", "masked_from_addr", *RANGE)
    engaged = plain.users_per_day(plain.engaged(mart), "last_status_timestamp", "masked_addressees", *RANGE)
    assert [tuple(r) for r in core.daily_active_users(spark, folder).collect()] == active
    assert [tuple(r) for r in core.daily_engaged_users(spark, folder).collect()] == engaged
    report = analytics.engagement_report(spark, folder)
    for name, want in (("active_users", active), ("engaged_users", engaged)):
        assert sorted((r.day, r.value) for r in report.where(F.col("dataset") == name).collect()) == want
    assert report.where("dataset = 'total_engaged_users'").first().value == len({r["masked_addressees"] for r in plain.engaged(mart)})


def test_later_exports(spark, folder):
    want = bag(plain.bag_rows(plain.mart(exports(spark, folder, FIRST, LATER))))
    assert rows(jobs.second_export_refresh(spark, folder)) == want
    assert rows(jobs.incremental_dim_refresh(spark, folder)) == want


def test_updates_leave_stored_files_alone(spark, sf0001):
    """Three loads, the last of them twice, each followed by an update of the mart."""
    root = tempfile.mkdtemp(prefix="msgpulse-batches-")

    def load(messages, statuses):
        name = loading.new_load_id()
        loading.export_load(spark, read_export(spark, sf0001, messages), read_export(spark, sf0001, statuses), root, load_id=name, resume=False)
        return [name]

    def files():
        return {os.path.join(at, f): os.stat(os.path.join(at, f)).st_mtime_ns
                for at, _, names in os.walk(f"{root}/marts") for f in names if f.endswith(".parquet")}

    load(*FIRST)
    refresh.refresh_marts(spark, root)
    for pair in (LATER, ("message_updates", "statuses"), LATER):
        before = files()
        updated = rows(refresh.incremental_dim_refresh(spark, root, load(*pair)))
        assert before.items() <= files().items()
    refresh.refresh_marts(spark, root)
    assert updated == rows(refresh.stored_mart(spark, root))
    assert not before.keys() & files().keys()
