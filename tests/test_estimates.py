"""Approximate, sampled and learned reports checked against exact answers or held-out data."""

import json

import pytest
from pyspark.sql import functions as F

from helpers import duck_rows
from shoplens.operators import sessions, sketches, users
from shoplens.plans import reports
from shoplens.sources import tables


@pytest.fixture(scope="module")
def acts(spark, sf001):
    return tables.actions(spark, sf001)


def test_sketch_counts_within_five_percent(spark, acts):
    exact = {r.date: (r.users, r.sessions) for r in users.active_users_daily(acts).collect()}
    approx = {r.date: (r.users, r.sessions) for r in sketches.active_users_daily_approx(acts).collect()}
    assert exact.keys() == approx.keys()
    for d, (u, s) in exact.items():
        assert abs(approx[d][0] - u) <= 0.05 * u and abs(approx[d][1] - s) <= 0.05 * s
    pages = acts.groupBy("page_id").agg(F.count_distinct("session_id").alias("n")).collect()
    est = {r.page_id: r.sessions for r in sketches.page_unique_sessions_approx(acts).collect()}
    for r in pages:
        assert abs(est[r.page_id] - r.n) <= 0.05 * r.n


def test_heavy_hitters_bounds(spark, acts):
    clicks = acts.where("click_category_id <> -1")
    n = clicks.count()
    exact = {str(r.click_category_id): r["count"] for r in clicks.groupBy("click_category_id").count().collect()}
    got = {r.category_id: r.est_clicks for r in sketches.category_click_heavy_hitters(acts).collect()}
    for cat, c in exact.items():
        if c >= 0.02 * n:
            assert cat in got
        if c < 0.015 * n:
            assert cat not in got
    for cat, est in got.items():
        assert abs(est - exact[cat]) <= 0.005 * n


def test_session_quantiles_are_values_near_their_rank(spark, acts):
    stats = sessions.session_stats(acts)
    got = sessions.session_length_quantiles(stats).collect()
    acts_sorted = sorted(r.actions for r in stats.select("actions").collect())
    durs = sorted(r.duration_seconds for r in stats.select("duration_seconds").collect())
    n = len(acts_sorted)
    for r in got:
        for col, values in (("actions_q", acts_sorted), ("duration_q", durs)):
            v = r[col]
            assert v in values
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            target = r.q * n
            assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n


def test_session_sample_keeps_whole_sessions(spark, acts):
    sample = sessions.session_sample(acts, 0.01, seed=42)
    kept = sample.select("session_id").distinct()
    total = acts.select("session_id").distinct().count()
    k = kept.count()
    assert abs(k - 0.01 * total) <= 4 * (total * 0.01 * 0.99) ** 0.5
    whole = acts.join(kept, "session_id", "left_semi")
    assert whole.count() == sample.count()
    assert sample.exceptAll(acts).count() == 0
    assert sessions.session_sample(acts, 0.01, seed=42).exceptAll(sample).count() == 0


def test_recommendations_are_ten_catalogue_products(spark, sf001):
    recs = reports.product_recommendations(spark, sf001)
    per_user = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("product_id").alias("d"))
    assert per_user.where("n <> 10 OR d <> 10").count() == 0
    unknown = recs.join(tables.products(spark, sf001), "product_id", "left_anti")
    assert unknown.count() == 0


def test_segments_cover_known_users_with_interests(spark, sf001):
    seg = reports.user_category_segments(spark, sf001)
    assert seg.select("user_id").distinct().count() == seg.count()
    assert seg.where("segment < 0 OR segment >= 8").count() == 0


def test_stationary_shares_on_the_real_graph_match_a_direct_solve(spark, acts):
    import numpy as np

    from shoplens.operators import pages

    transitions = sessions.page_transition_counts(acts)
    got = {r.page_id: r.share for r in pages.page_transition_stationary(transitions).collect()}
    edges = [(r.from_page, r.to_page, r.jump_count) for r in transitions.collect()]
    ids = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {p: i for i, p in enumerate(ids)}
    n = len(ids)
    P = np.zeros((n, n))
    for a, b, c in edges:
        P[idx[a], idx[b]] += c
    for i in range(n):
        P[i] = P[i] / P[i].sum() if P[i].sum() else np.full(n, 1.0 / n)
    # x (I - 0.85 P) = 0.15 / n, solved directly.
    x = np.linalg.solve((np.eye(n) - 0.85 * P).T, np.full(n, 0.15 / n))
    x = x / x.sum()
    assert set(got) == set(ids)
    for p in ids:
        assert got[p] == pytest.approx(x[idx[p]], rel=1e-6)
