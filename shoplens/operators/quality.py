"""Data-quality reports over the action table: unknown references and repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.actions import dealt_out
from shoplens.sources.schemas import ACTION_COLUMNS


def _unknown_per_date(actions: DataFrame, key: str, dim: DataFrame, dim_key: str, name: str) -> DataFrame:
    """Rows per date whose ``key`` is not among the distinct ``dim_key`` values of ``dim``.

    Rows are first counted per (date, key), so hot keys collapse map-side and
    only distinct keys meet the dimension.
    """
    per_key = actions.groupBy("date", F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    known = dim.select(F.col(dim_key).alias("_k")).distinct()
    return (
        per_key.join(known, "_k", "left_anti")
        .groupBy("date")
        .agg(F.sum("_n").cast("bigint").alias(name))
    )


def action_reference_check(
    actions: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Per date: rows, and rows whose user, clicked product or city is unknown.

    Repeated dimension rows change nothing, as only distinct keys are checked.
    """
    totals = actions.groupBy("date").agg(F.count(F.lit(1)).alias("rows"))
    parts = [
        _unknown_per_date(actions, "user_id", users, "user_id", "unknown_user"),
        _unknown_per_date(
            actions.where(F.col("click_product_id") != -1), "click_product_id", products, "product_id", "unknown_product"
        ),
        _unknown_per_date(actions, "city_id", cities, "city_id", "unknown_city"),
    ]
    out = totals
    for part in parts:
        out = out.join(part, "date", "left")
    names = ("unknown_user", "unknown_product", "unknown_city")
    return out.select("date", "rows", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n) for n in names])


def duplicate_action_rows(actions: DataFrame) -> DataFrame:
    """Per date: distinct rows, extra copies and rows present more than once (nulls equal nulls)."""
    copies = dealt_out(actions, *ACTION_COLUMNS).groupBy(*ACTION_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    return copies.groupBy("date").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.sum("_c") - F.count(F.lit(1))).cast("bigint").alias("extra_copies"),
        F.count_if(F.col("_c") > 1).alias("repeated_rows"),
    )
