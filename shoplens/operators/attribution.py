"""Credit for payments: the ad that a paying user clicked last."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.actions import PAY, action_kind, action_ts
from shoplens.sources.schemas import ACTION_COLUMNS

CREDIT_DAYS = 7


def last_clicks(clicks: DataFrame, moments: DataFrame) -> DataFrame:
    """moments (user_id, second, ...) with ``click``, the user's last click at or before that second, or null.

    Clicks and moments are merged in time order.  Of the clicks within one
    second only the last can be any moment's answer, so they are reduced to it
    first, and a flood of clicks stays small.  Users are cut into hours, each
    ordered by its own task; what is open at the start of an hour comes from a
    table with the last click of every hour.
    """
    ms = F.unix_millis("ts")
    click = F.struct(ms.alias("ms"), "log_offset", "ad_id")
    second = F.ceil(ms / 1000).cast("bigint")
    clicks = clicks.where("ts is not null and user_id is not null").groupBy("user_id", second.alias("second")).agg(F.max(click).alias("click"))
    hour = F.floor(F.col("second") / 3600)
    both = clicks.withColumn("_moment", F.lit(None)).unionByName(
        moments.select("user_id", "second", F.struct("*").alias("_moment")), allowMissingColumns=True
    ).withColumn("_hour", hour)
    # a click counts for moments of its own second, so it goes first
    before = Window.partitionBy("user_id", "_hour").orderBy("second", F.col("_moment").isNotNull())
    met = both.withColumn("click", F.last("click", ignorenulls=True).over(before)).where("_moment is not null")
    hours = both.groupBy("user_id", "_hour").agg(F.max("click").alias("_last"))
    earlier = Window.partitionBy("user_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("user_id", "_hour", F.last("_last", ignorenulls=True).over(earlier).alias("_open"))
    found = met.join(hours, ["user_id", "_hour"], "left").withColumn("click", F.coalesce("click", "_open"))
    return found.select("_moment.*", "click")


def ad_payment_attribution(clicks: DataFrame, actions: DataFrame, days: int = CREDIT_DAYS) -> DataFrame:
    """Per ad: its clicks, the payments credited to it, and their distinct users.

    A payment belongs to the ad of its user's latest click at or before it and
    at most ``days`` earlier.  The row without an ad holds the payments that
    have no such click, if there are any.  Repeated action rows are one payment.
    """
    payments = actions.where(action_kind() == PAY).groupBy(*ACTION_COLUMNS).agg(F.lit(1).alias("_one"))
    payments = payments.groupBy(F.col("user_id").cast("string").alias("user_id"), F.unix_seconds(action_ts()).alias("second")).agg(F.count(F.lit(1)).alias("payments"))
    timed = last_clicks(clicks, payments.where("second is not null"))
    recent = F.col("second") * 1000 - F.col("click.ms") <= days * 86_400_000
    credited = timed.select("user_id", "payments", F.when(recent, F.col("click.ad_id")).alias("ad_id"))
    untimed = payments.where("second is null").select("user_id", "payments", F.lit(None).cast("string").alias("ad_id"))
    per_ad = credited.unionByName(untimed).groupBy("ad_id").agg(F.sum("payments").alias("payments"), F.count_distinct("user_id").alias("buyers"), F.lit(0).alias("clicks"))
    per_click = clicks.groupBy("ad_id").agg(F.lit(0).alias("payments"), F.lit(0).alias("buyers"), F.count(F.lit(1)).alias("clicks"))
    total = [F.sum(c).cast("bigint").alias(c) for c in ("clicks", "payments", "buyers")]
    return per_click.unionByName(per_ad).groupBy("ad_id").agg(*total)
