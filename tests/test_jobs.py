"""Table-writing jobs as round trips, and the streaming estimate against exact counts."""

import uuid

import pytest
from shoplens.operators import ads, pages
from shoplens.plans import realtime
from shoplens.sources import tables


def test_streaming_distinct_users_within_five_percent(spark, sf001):
    exact = {(r.day, r.ad_id): r.users for r in ads.ad_daily_unique_users(ads.ad_clicks_parsed(tables.ads_log(spark, sf001))).collect()}
    approx = {(r.day, r.ad_id): r.users for r in realtime.ad_daily_unique_users_approx(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert approx[k] >= 1 and abs(approx[k] - n) <= 0.05 * n
