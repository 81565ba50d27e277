"""User and activity reports: daily actives, first-time users, retention, cohort profile."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.actions import is_click


def active_users_daily(actions: DataFrame) -> DataFrame:
    """Distinct users, distinct sessions and actions per date."""
    return actions.groupBy("date").agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("actions"),
    )


def user_daily_activity(actions: DataFrame) -> DataFrame:
    """Per user and date: actions, sessions, clicks, first and last action time."""
    return actions.groupBy("user_id", "date").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_if(is_click()).alias("clicks"),
        F.min("action_time").alias("first_time"),
        F.max("action_time").alias("last_time"),
    )


def _user_days(actions: DataFrame) -> DataFrame:
    """One row per user with the first date and the set of active dates.

    The set is bounded by the number of dates in the table, and is built from
    distinct (user, date) pairs, so a very active user costs no more than a quiet one.
    """
    return (
        actions.select("user_id", "date")
        .distinct()
        .groupBy("user_id")
        .agg(F.min("date").alias("first_date"), F.collect_set("date").alias("dates"))
    )


def daily_new_users(actions: DataFrame) -> DataFrame:
    """Active users and users seen for the first time, per date."""
    active = actions.groupBy("date").agg(F.count_distinct("user_id").alias("active_users"))
    new = _user_days(actions).groupBy(F.col("first_date").alias("date")).agg(F.count(F.lit(1)).alias("new_users"))
    return active.join(new, "date", "left").select(
        "date", "active_users", F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users")
    )


def user_retention(actions: DataFrame, days: tuple[int, ...] = (1, 7)) -> DataFrame:
    """Share of each first date's new users active again exactly k days later.

    Only (first_date, k) with first_date + k not after the table's last date are reported.
    """
    last_date = actions.select(F.max("date")).scalar()
    users = _user_days(actions)
    first = F.try_to_date(F.col("first_date"), "yyyy-MM-dd")
    flags = [
        F.array_contains("dates", F.date_add(first, k).cast("string")).cast("int").alias(f"r{k}") for k in days
    ]
    per_first = users.select("first_date", *flags).groupBy("first_date").agg(
        F.count(F.lit(1)).alias("cohort_users"), *[F.sum(f"r{k}").cast("bigint").alias(f"r{k}") for k in days]
    )
    rows = F.explode(
        F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"r{k}").alias("retained")) for k in days])
    )
    out = per_first.select("first_date", "cohort_users", rows.alias("x")).select(
        "first_date", F.col("x.k").alias("k"), "cohort_users", F.col("x.retained").alias("retained")
    )
    first_d = F.try_to_date(F.col("first_date"), "yyyy-MM-dd")
    return out.where(F.date_add(first_d, F.col("k")).cast("string") <= last_date).select(
        "first_date",
        F.col("k").cast("int").alias("k"),
        "cohort_users",
        "retained",
        (F.col("retained") / F.col("cohort_users")).alias("retention_rate"),
    )


def cohort_user_profile(cohort: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct cohort users and their actions by (professional, gender); nulls form their own group."""
    per_user = cohort.groupBy("user_id").agg(F.count(F.lit(1)).alias("actions"))
    people = users.select("user_id", "professional", "gender").dropDuplicates(["user_id"])
    return (
        per_user.join(people, "user_id")
        .groupBy("professional", "gender")
        .agg(F.count(F.lit(1)).alias("users"), F.sum("actions").cast("bigint").alias("actions"))
    )
