"""Property tests: the distributed forms agree with brute-force definitions on
random small inputs, including NULL keys, NULL times and exact repeats."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from msgpulse.operators import activity, dedup
from msgpulse.operators.ordered import ordered_scan
from msgpulse.functions.time import time_bucket
from msgpulse.schemas import MESSAGE_SCHEMA

BASE = dt.datetime(2024, 3, 1)


def random_messages(spark, seed, n=300):
    """Made-up messages: few contents and users, clustered times, some NULLs and repeats."""
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t = None if rnd.random() < 0.08 else BASE + dt.timedelta(seconds=rnd.choice(
            [rnd.randint(0, 600), rnd.randint(0, 200000), rnd.randint(0, 59) + 0.5 * rnd.randint(0, 1)]))
        content = rnd.choice(["Hi", "hi", None, "tip", "Hi "])
        direction = rnd.choice(["inbound", "outbound", "Inbound", None])
        user = rnd.choice(["1", "2", "3", "", "44"])
        row = (i, "text", user, None, content, "user", direction, None, t, rnd.choice(["1", "2", "9"]), False,
               None, t, None, None, f"u{i % 97}", t, t)
        rows.append(row)
        if rnd.random() < 0.05:
            rows.append(row)
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_bucketed_flags_equal_plain_window(spark, seed):
    m = random_messages(spark, seed)
    a = dedup.staging_messages(m, method="bucketed")
    b = dedup.staging_messages(m, method="window")
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


@pytest.mark.parametrize("seed", [4, 5])
def test_occurrences_equal_plain_window(spark, seed):
    m = random_messages(spark, seed)
    a = dedup.content_occurrences(m, method="bucketed")
    b = dedup.content_occurrences(m, method="window")
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_ordered_scan_marker_matches_running_max(spark):
    m = random_messages(spark, 6).where(F.col("inserted_at").isNotNull())
    marked = ordered_scan(m, ["content"], ["inserted_at", "id"], time_bucket("inserted_at", 30),
                          marker=F.col("masked_from_addr") == "1", marker_values=["id"], position="pos")
    w = Window.partitionBy("content").orderBy("inserted_at", "id").rowsBetween(Window.unboundedPreceding, 0)
    ref = m.select("id", "content", "inserted_at",
                   F.max(F.when(F.col("masked_from_addr") == "1", F.struct("inserted_at", "id"))).over(w)
                   .getField("id").alias("mark_id"),
                   F.count(F.lit(1)).over(w).alias("pos"))
    got = sorted((r.id, r.mark_id, r.pos) for r in marked.select("id", "mark_id", "pos").collect())
    exp = sorted((r.id, r.mark_id, r.pos) for r in ref.collect())
    assert got == exp


def _dim_like(m):
    return m.withColumn("last_status", F.lit("read")).withColumn(
        "last_status_timestamp", F.col("inserted_at") + F.expr("INTERVAL 1 HOUR"))


@pytest.mark.parametrize("seed", [7, 8])
def test_sessions_match_brute_force(spark, seed):
    dim = _dim_like(random_messages(spark, seed))
    got = sorted((r.user_address, str(r.session_start), str(r.session_end), r.messages)
                 for r in activity.inbound_sessions(dim).collect())
    rows = sorted({(r.masked_from_addr, r.inserted_at, r.id) for r in dim.collect()
                   if r.direction == "inbound" and r.inserted_at is not None and r.masked_from_addr != ""},
                  key=lambda x: (x[0], x[1], x[2]))
    exp, cur = [], None
    for user, t, _ in rows:
        if cur and cur[0] == user and (t - cur[2]).total_seconds() <= 1800:
            cur = (user, cur[1], t, cur[3] + 1)
        else:
            if cur:
                exp.append(cur)
            cur = (user, t, t, 1)
    if cur:
        exp.append(cur)
    assert got == sorted((u, str(a), str(b), n) for u, a, b, n in exp)


@pytest.mark.parametrize("seed", [9, 10])
def test_reply_latency_matches_brute_force(spark, seed):
    dim = _dim_like(random_messages(spark, seed))
    rows = dim.collect()
    out = [r for r in rows if r.direction == "outbound" and r.inserted_at is not None]
    got = {r.id: r.reply_id for r in activity.reply_latency(dim).collect()}
    exp = {}
    for r in rows:
        if r.direction == "inbound" and r.inserted_at is not None and r.masked_from_addr != "":
            cands = sorted((o.inserted_at, o.id) for o in out
                           if o.masked_addressees == r.masked_from_addr and o.inserted_at >= r.inserted_at)
            exp[r.id] = cands[0][1] if cands else None
    assert got == exp


@pytest.mark.parametrize("days", [1, 3, 30])
def test_rolling_distinct_matches_brute_force(spark, days):
    dim = _dim_like(random_messages(spark, 11, 500))
    got = {str(r.day)[:10]: r[1] for r in activity.rolling_active_users(dim, days).collect()}
    pairs = {(r.inserted_at.date(), r.masked_from_addr) for r in dim.collect()
             if r.direction == "inbound" and r.inserted_at is not None}
    lo, hi = min(d for d, _ in pairs), max(d for d, _ in pairs)
    exp, d = {}, lo
    while d <= hi:
        exp[str(d)] = len({u for dd, u in pairs if d - dt.timedelta(days=days - 1) <= dd <= d})
        d += dt.timedelta(days=1)
    assert got == exp


def test_top_by_count_keeps_ties(spark):
    counts = spark.createDataFrame([(str(i), v) for i, v in enumerate([9, 9, 7, 7, 7, 5, 3, 3, 1])],
                                   "user_address string, n long")
    got = sorted((r.user_address, r.rank) for r in activity.top_by_count(counts, "n", 3).collect())
    assert got == [("0", 1), ("1", 1), ("2", 3), ("3", 3), ("4", 3)]


@pytest.mark.parametrize("seed", [20, 1000])
def test_exact_percentiles_match_numpy(spark, seed):
    import numpy as np
    from msgpulse.operators.quantiles import exact_percentiles
    rnd = random.Random(seed)
    rows = []
    for g, n in enumerate([1, 2, 7, 45, 400, 3000]):
        for _ in range(n):
            rows.append((g, float(rnd.choice([rnd.randint(0, 50), rnd.gauss(0, 1000)]))))
        rows.append((g, None))
    df = spark.createDataFrame(rows, "g int, v double")
    got = {r.g: (r.n, r.p50, r.p90) for r in
           exact_percentiles(df, ["g"], "v", (0.5, 0.9), ("p50", "p90"), "n").collect()}
    for g in got:
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        assert got[g][0] == len(vals)
        assert got[g][1] == pytest.approx(np.percentile(vals, 50), rel=1e-9, abs=1e-9)
        assert got[g][2] == pytest.approx(np.percentile(vals, 90), rel=1e-9, abs=1e-9)


def test_sessions_at_the_gap_boundary(spark):
    t0 = dt.datetime(2024, 3, 1, 10, 0, 0)
    offsets = [0, 1800, 3600, 5400.000001, 5400.5, 9000.5, 9000.500001]
    rows = [(i, "text", "9", None, "x", "user", "inbound", None, t0 + dt.timedelta(seconds=o), "7", False,
             "read", t0, None, None, f"u{i}", t0 + dt.timedelta(seconds=o), t0) for i, o in enumerate(offsets)]
    dim = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = sorted((str(r.session_start), str(r.session_end), r.messages) for r in activity.inbound_sessions(dim).collect())
    # Gaps of exactly 30 minutes stay in the session (0, 1800, 3600); 1800 s and one
    # microsecond start a new one (5400.000001, 5400.5); an hour later a third (9000.5, ...).
    assert got == [("2024-03-01 10:00:00", "2024-03-01 11:00:00", 3),
                   ("2024-03-01 11:30:00.000001", "2024-03-01 11:30:00.500000", 2),
                   ("2024-03-01 12:30:00.500000", "2024-03-01 12:30:00.500001", 2)]


@pytest.mark.parametrize("parts", [1, 7])
def test_mart_ignores_input_order_and_partitioning(spark, parts):
    from msgpulse.operators import marts
    from msgpulse.operators import statuses as st
    from tests import golden
    m, s = golden.messages(spark), golden.statuses(spark)
    base = marts.dim_messages(dedup.staging_messages(m), st.staging_statuses(s))
    shuffled = marts.dim_messages(dedup.staging_messages(m.repartition(parts).orderBy(F.rand(parts))),
                                  st.staging_statuses(s.repartition(parts).orderBy(F.rand(parts + 1))))
    assert sorted(map(tuple, base.collect()), key=repr) == sorted(map(tuple, shuffled.collect()), key=repr)


@pytest.mark.parametrize("seed", [12, 13])
def test_chains_match_brute_force(spark, seed):
    m = random_messages(spark, seed)
    staged = dedup.staging_messages(m, method="window")
    got = sorted(((r.content, r.first_id, r.rows, str(r.last_inserted_at))
                  for r in dedup.duplicate_chains(staged).collect()), key=repr)
    rows = sorted((r for r in staged.collect() if r.inserted_at is not None),
                  key=lambda r: (r.content is not None, r.content or "", r.inserted_at, r.id, r.uuid))
    exp, cur, prev_content = [], None, object()
    for r in rows:
        if r.content != prev_content or not r.is_duplicate:
            if cur and cur[2] > 1:
                exp.append(cur)
            cur = (r.content, r.id, 1, str(r.inserted_at))
        else:
            cur = (cur[0], cur[1], cur[2] + 1, str(r.inserted_at))
        prev_content = r.content
    if cur and cur[2] > 1:
        exp.append(cur)
    assert got == sorted(exp, key=repr)
