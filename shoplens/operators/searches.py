"""Search keyword reports; keywords are trimmed and lower-cased before counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.actions import action_ts, normalized_keyword
from shoplens.sources.schemas import ACTION_COLUMNS


def _searches(actions: DataFrame) -> DataFrame:
    return actions.where(F.col("search_keyword").isNotNull()).withColumn(
        "keyword", normalized_keyword()
    ).where(F.col("keyword").isNotNull())


def search_keyword_counts(actions: DataFrame) -> DataFrame:
    """Searches, distinct sessions and distinct users per normalised keyword."""
    return _searches(actions).groupBy("keyword").agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
    )


def search_keyword_top_by_area(actions: DataFrame, cities: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most searched keywords per area, ties by keyword in code-point order."""
    per_city = _searches(actions).groupBy("city_id", "keyword").agg(F.count(F.lit(1)).alias("searches"))
    per_area = (
        per_city.join(cities.select("city_id", "area"), "city_id")
        .groupBy("area", "keyword")
        .agg(F.sum("searches").cast("bigint").alias("searches"))
    )
    w = Window.partitionBy("area").orderBy(F.col("searches").desc(), F.col("keyword").asc())
    return (
        per_area.withColumn("keyword_rank", F.row_number().over(w))
        .where(F.col("keyword_rank") <= n)
        .select("area", "keyword", "searches", "keyword_rank")
    )


ANSWER_SECONDS = 60


def search_click_through(actions: DataFrame) -> DataFrame:
    """Per keyword: searches, those with a product click of their session within a minute, and their share.

    A minute after a search ends in the next clock minute.  So a search is
    answered if the session's last click of the same clock minute is not before
    it, or the first click of the next one is not too late.  One row for each
    session and minute holds both, and no session is ever gathered.
    """
    second = F.unix_seconds(action_ts())
    minute = lambda s: F.floor(s / ANSWER_SECONDS)
    clicks = actions.where(F.col("click_product_id") != -1).select("session_id", second.alias("second")).where("second is not null")
    per_minute = clicks.groupBy("session_id", minute(F.col("second")).alias("minute")).agg(F.min("second").alias("first"), F.max("second").alias("last"))
    same = per_minute.select("session_id", "minute", "last")
    following = per_minute.select("session_id", (F.col("minute") - 1).alias("minute"), F.col("first").alias("next"))
    seen = same.unionByName(following, allowMissingColumns=True).groupBy("session_id", "minute").agg(F.max("last").alias("last"), F.min("next").alias("next"))
    searches = _searches(actions).groupBy("keyword", *ACTION_COLUMNS).agg(F.lit(1).alias("_one"))
    searches = searches.groupBy("keyword", "session_id", second.alias("second")).agg(F.count(F.lit(1)).alias("n")).withColumn("minute", minute(F.col("second")))
    found = searches.join(seen, ["session_id", "minute"], "left")
    answered = F.coalesce((F.col("last") >= F.col("second")) | (F.col("next") - F.col("second") <= ANSWER_SECONDS), F.lit(False))
    counts = found.groupBy("keyword").agg(F.sum("n").alias("searches"), F.sum(F.when(answered, F.col("n")).otherwise(0)).alias("answered"))
    return counts.withColumn("click_rate", F.col("answered") / F.col("searches"))
