"""One profile per registered user, from site actions and ad clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.actions import CLICK, ORDER, PAY, action_kind, distinct_actions, normalized_keyword


def _favourite(values: DataFrame, name: str, total: str = "_n") -> DataFrame:
    """(user_id, ``name``, ``total``): each user's most frequent value, the smallest text among equals, and all its rows.

    Rows are counted per user and value first, so a busy user's rows never meet in one task.
    """
    counts = values.groupBy("user_id", name).agg(F.count(F.lit(1)).alias("_n"))
    best = counts.groupBy("user_id").agg(F.min(F.struct((-F.col("_n")).alias("_less"), name)).alias("_best"), F.sum("_n").alias(total))
    return best.select("user_id", F.col(f"_best.{name}").alias(name), total)


def user_profiles(users: DataFrame, actions: DataFrame, clicks: DataFrame) -> DataFrame:
    """What each registered user did on the site and which ads they clicked, active or not.

    Repeated action rows count once, re-sent ad clicks each time.  Counts are 0
    and other columns null where a user did nothing of the kind.
    """
    rows = distinct_actions(actions).withColumn("kind", action_kind())
    of_kind = lambda k: F.count_if(F.col("kind") == k)
    activity = rows.groupBy("user_id").agg(
        F.count_distinct("session_id").alias("sessions"),
        of_kind(CLICK).alias("clicks"),
        of_kind(ORDER).alias("orders"),
        of_kind(PAY).alias("payments"),
        F.max("action_time").alias("last_active"),
        F.max(F.when(F.col("kind") == PAY, F.col("action_time"))).alias("last_payment"),
    )
    categories = rows.where("click_category_id <> -1").select("user_id", F.col("click_category_id").cast("string").alias("top_category"))
    keywords = rows.select("user_id", normalized_keyword().alias("top_keyword")).where("top_keyword is not null")
    ads = _favourite(clicks.select("user_id", F.col("ad_id").alias("top_ad")), "top_ad", "ad_clicks").withColumnRenamed("user_id", "_clicker")
    people = users.select("user_id", "age", "professional", "gender").dropDuplicates(["user_id"])
    for facts in (activity, _favourite(categories, "top_category").drop("_n"), _favourite(keywords, "top_keyword").drop("_n")):
        people = people.join(facts, "user_id", "left")
    people = people.join(ads, F.col("user_id").cast("string") == F.col("_clicker"), "left")
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return people.select(
        "user_id", "age", "professional", "gender", count("sessions"), count("clicks"), count("orders"), count("payments"),
        "last_active", "last_payment", "top_category", "top_keyword", count("ad_clicks"), "top_ad",
    )
