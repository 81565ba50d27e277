"""Approximate reports from mergeable sketches (bounded memory per group).

HyperLogLog sketches (``hll_sketch_agg``) are kept per task and merged, so
distinct counts never need the distinct values in one place; the frequent
items sketch (``approx_top_k``) finds heavy hitters with a fixed-size map.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# lgConfigK = 14: relative standard error about 0.8%, so a 5% bound is over six errors wide.
HLL_LG_K = 14


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k)).cast("bigint")


def active_users_daily_approx(actions: DataFrame) -> DataFrame:
    return actions.groupBy("date").agg(
        approx_distinct("user_id").alias("users"), approx_distinct("session_id").alias("sessions")
    )


def page_unique_sessions_approx(actions: DataFrame) -> DataFrame:
    return actions.groupBy("page_id").agg(approx_distinct("session_id").alias("sessions"))


def category_click_heavy_hitters(
    actions: DataFrame, report_share: float = 0.02, floor_share: float = 0.015, tracked: int = 10_000
) -> DataFrame:
    """Click categories with at least ``report_share`` of all clicks, from a frequent-items sketch.

    The sketch's count error is at most about 3.5 / ``tracked`` of all clicks
    (0.035% here), so reporting items whose estimate is at least halfway
    between ``floor_share`` and ``report_share`` includes every item at or above
    ``report_share`` and none below ``floor_share``.
    """
    k = math.ceil(1.0 / floor_share) + 1
    cut = (report_share + floor_share) / 2.0
    clicks = actions.where(F.col("click_category_id") != -1)
    summary = clicks.agg(
        F.call_function("approx_top_k", F.col("click_category_id"), F.lit(k), F.lit(tracked)).alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    return (
        summary.select(F.explode("top").alias("t"), "n")
        .where(F.col("t.count") >= F.lit(cut) * F.col("n"))
        .select(F.col("t.item").cast("string").alias("category_id"), F.col("t.count").cast("bigint").alias("est_clicks"))
    )
