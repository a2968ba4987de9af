"""Approximate jobs stay within their stated error of the exact answers."""

from msgpulse.operators import activity, approx, metrics
from msgpulse.plans.inputs import mart


def test_approx_within_bounds(spark, sf001):
    dim = mart(spark, sf001).checkpoint()
    exact = {r.day: r.active_users for r in metrics.daily_active_users(dim).collect()}
    est = {r.day: r.active_users_est for r in approx.approx_daily_active_users(dim).collect()}
    assert set(exact) == set(est)
    for d, v in exact.items():
        assert est[d] == v if v <= 10 else abs(est[d] - v) <= 0.05 * v
    total = metrics.total_engaged_users(dim).first()[0]
    t_est = approx.approx_total_engaged_users(dim).first()[0]
    assert abs(t_est - total) <= 0.03 * total
    roll = {r.day: r[1] for r in activity.rolling_active_users(dim, 30).collect()}
    roll_est = {r.day: r[1] for r in approx.approx_rolling_active_users(dim, 30).collect()}
    assert set(roll) == set(roll_est)
    for d, v in roll.items():
        assert roll_est[d] == v if v <= 10 else abs(roll_est[d] - v) <= 0.05 * v


def test_quantiles_rank_error(spark, sf001):
    dim = mart(spark, sf001)
    values = sorted(r[0] for r in metrics.engaged_messages(dim).select("read_delay_seconds").collect())
    n = len(values)
    for r in approx.approx_read_delay_quantiles(dim).collect():
        v, q = r.value, r.quantile
        assert v in values
        assert sum(1 for x in values if x <= v) >= (q - 0.01) * n
        assert sum(1 for x in values if x < v) <= (q + 0.01) * n


def test_quantiles_of_an_empty_mart(spark, sf0001):
    rows = approx.approx_read_delay_quantiles(mart(spark, sf0001).limit(0)).collect()
    assert [(r.quantile, r.value) for r in rows] == [(0.5, None), (0.9, None), (0.99, None)]


def test_heavy_senders_bounds(spark, sf001):
    dim = mart(spark, sf001)
    rows = {(r.id, r.masked_from_addr) for r in dim.where(metrics.is_inbound()).select("id", "masked_from_addr").collect()}
    n = len({i for i, _ in rows})
    counts = {}
    for _, a in rows:
        counts[a] = counts.get(a, 0) + 1
    got = {r.user_address: r.messages_est for r in approx.heavy_senders(dim).collect()}
    for a, c in counts.items():
        if c >= 0.001 * n:
            assert a in got and abs(got[a] - c) <= 0.0005 * n
        if c < 0.0005 * n:
            assert a not in got
