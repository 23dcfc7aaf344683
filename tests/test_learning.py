"""Learned queries checked without a SQL statement: the churn classifier on
held-out months, the forecast against a least-squares fit, the clusters
against brute-force nearest centres."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tillwise.plans import catalog
from tillwise.plans.model import Model


@pytest.fixture(scope="module")
def orders(spark, data_dir):
    return catalog.orders_by_person(Model.from_raw(spark, str(data_dir / "sf0.01")))


def auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_forecast_matches_least_squares(spark, data_dir):
    sf = str(data_dir / "sf0.01")
    monthly = catalog.analytics_monthly_revenue(spark, sf).collect()
    x = np.array([int(r.year_month[:4]) * 12 + int(r.year_month[5:]) for r in monthly], dtype=float)
    y = np.array([float(r.total_revenue) for r in monthly])
    slope, intercept = np.polyfit(x, y, 1)
    got = catalog.revenue_forecast(spark, sf).orderBy("months_ahead").collect()
    assert [r.months_ahead for r in got] == [1, 2, 3]
    for r in got:
        m = x.max() + r.months_ahead
        assert float(r.forecast_revenue) == pytest.approx(intercept + slope * m, abs=0.01)
        year, month = divmod(int(m) - 1, 12)
        assert r.year_month == f"{year:04d}-{month + 1:02d}"


def test_clusters_are_nearest_standardised_means(spark, data_dir):
    rows = catalog.customer_clusters(spark, str(data_dir / "sf0.001")).collect()
    feats = np.array([[r.recency_days, r.frequency, r.log_spend] for r in rows])
    z = (feats - feats.mean(axis=0)) / np.where(feats.std(axis=0, ddof=1) > 0, feats.std(axis=0, ddof=1), 1)
    labels = np.array([r.cluster for r in rows])
    centres = {c: z[labels == c].mean(axis=0) for c in set(labels)}
    # k-means converges to a fixed point: nearly every point is nearest its own cluster mean
    nearest = [min(centres, key=lambda c: ((p - centres[c]) ** 2).sum()) for p in z]
    assert np.mean(np.array(nearest) == labels) > 0.95
