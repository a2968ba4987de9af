"""Model jobs: held-out ranking quality and settled k-means assignments."""

import datetime as dt

import numpy as np

from msgpulse.operators.models import read_propensity
from msgpulse.plans import analytics


def test_read_propensity_is_calibrated_on_later_sends(spark, sf001):
    """Reads in the test tables do not depend on send features, so the model
    must at least be calibrated on held-out sends and no worse than always
    predicting the held-out read rate by more than a small margin."""
    scored = analytics.read_propensity_model(spark, sf001).collect()
    assert len(scored) > 50
    y = np.array([r.read_7d for r in scored])
    p = np.array([r.read_probability for r in scored])
    assert ((p >= 0) & (p <= 1)).all()
    assert abs(p.mean() - y.mean()) < 0.08
    brier = ((p - y) ** 2).mean()
    baseline = ((y.mean() - y) ** 2).mean()
    assert brier <= baseline + 0.005


def test_read_propensity_learns_from_earlier_reads(spark):
    """Sends made up for the test: half of the recipients read nine messages in ten, the others one."""
    start = dt.datetime(2025, 3, 1, 12)
    rows = []
    for day in range(60):
        for user in range(30):
            sent = start + dt.timedelta(days=day, minutes=user)
            read = (user % 2 == 0) != ((day + user) % 10 == 0)
            rows.append((day * 30 + user, "outbound", f"{user}", "text", "flow", "bot", "hello", sent,
                         "read" if read else "delivered", sent + dt.timedelta(hours=1)))
    dim = spark.createDataFrame(rows, "id long, direction string, masked_addressees string, message_type string, "
                                "source_type string, author_type string, content string, inserted_at timestamp, "
                                "last_status string, last_status_timestamp timestamp")
    scored = read_propensity(dim).collect()
    assert min(r.inserted_at for r in scored) > start + dt.timedelta(days=40)
    assert np.mean([(r.read_probability - r.read_7d) ** 2 for r in scored]) < 0.15


def test_segments_assign_nearest_centre(spark, sf001):
    rows = analytics.user_engagement_segments(spark, sf001).collect()
    x = np.array([r.scaled_features for r in rows])
    seg = np.array([r.segment for r in rows])
    centres = np.array([x[seg == k].mean(axis=0) for k in sorted(set(seg))])
    nearest = np.argmin(((x[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    labels = np.array(sorted(set(seg)))[nearest]
    assert (labels == seg).mean() > 0.97
    assert len(set(seg)) >= 2
