"""Exact percentiles against numpy, with ties, negative values and groups of very different size."""

import numpy as np

from msgpulse.operators.quantiles import exact_percentiles


def test_percentiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    groups = {
        "mostly equal": np.r_[np.full(30_000, 60.0), rng.uniform(0, 500, 3_000)],
        "spread": rng.lognormal(5, 3, 5_000),
        "around zero": rng.normal(0, 20, 999),
        "pair": np.array([-1.5, 4.0]),
        "single": np.array([7.0]),
    }
    rows = [(name, float(v)) for name, values in groups.items() for v in values] + [("only null", None), ("pair", None)]
    df = spark.createDataFrame(rows, "name string, v double")
    found = {r.name: r for r in exact_percentiles(df, ["name"], "v", (0.0, 0.5, 0.9, 1.0), ("p0", "p50", "p90", "p100"), "n").collect()}
    assert set(found) == set(groups)
    for name, values in groups.items():
        row = found[name]
        assert row.n == len(values)
        assert np.allclose([row.p0, row.p50, row.p90, row.p100], np.percentile(values, [0, 50, 90, 100]), rtol=1e-12)
