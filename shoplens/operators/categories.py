"""Category and product reports: action counts, top-N and the sessions behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.actions import CLICK, ORDER, PAY, category_kind_ids, product_kind_ids

COUNT_COLUMNS = ["click_count", "order_count", "pay_count"]


def _kind_counts(named: DataFrame, id_col: str, group_cols: list[str]) -> DataFrame:
    """Explode named ids and pivot the three kinds into zero-filled count columns.

    One aggregate with ``count_if`` per kind; Spark combines partial counts
    map-side, so hot categories never gather in one task.
    """
    return (
        named.select(*group_cols, "kind", F.explode("ids").alias(id_col))
        .groupBy(*group_cols, id_col)
        .agg(
            F.count_if(F.col("kind") == CLICK).alias("click_count"),
            F.count_if(F.col("kind") == ORDER).alias("order_count"),
            F.count_if(F.col("kind") == PAY).alias("pay_count"),
        )
        .select(*group_cols, id_col, *COUNT_COLUMNS)
    )


def category_action_counts(actions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Clicks, orders and payments per category id text, and per value of the columns ``by``.

    A row is a click if it has a click category, else an order if it has an
    order list, else a payment if it has a payment list.  A list names each
    of its non-empty, untrimmed tokens; repeats count again.
    """
    kind, ids = category_kind_ids()
    named = actions.select(*by, kind.alias("kind"), ids.alias("ids")).where(F.col("kind").isNotNull())
    return _kind_counts(named, "category_id", list(by))


def product_action_counts(actions: DataFrame) -> DataFrame:
    """Clicks, orders and payments per product id text, with the same reading as categories."""
    kind, ids = product_kind_ids()
    named = actions.select(kind.alias("kind"), ids.alias("ids")).where(F.col("kind").isNotNull())
    return _kind_counts(named, "product_id", [])


def top_by_counts(counts: DataFrame, id_col: str, n: int = 10) -> DataFrame:
    """First ``n`` rows by clicks, orders, payments (descending), then id text ascending.

    Planned as a TakeOrderedAndProject: each task keeps its own top ``n``
    and only those reach the final merge.
    """
    return counts.orderBy(*[F.col(c).desc() for c in COUNT_COLUMNS], F.col(id_col).asc()).limit(n)


def category_top10(actions: DataFrame, n: int = 10) -> DataFrame:
    return top_by_counts(category_action_counts(actions), "category_id", n)


def category_session_click_counts(actions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Clicks of every session on every category it clicked (click rows only)."""
    return (
        actions.where(F.col("click_category_id") != -1)
        .groupBy(*by, F.col("click_category_id").cast("string").alias("category_id"), "session_id")
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def category_top_sessions(actions: DataFrame, top_categories: DataFrame, n: int = 10) -> DataFrame:
    """For each top category, its ``n`` sessions with most clicks, ties by session id text.

    The top categories are a ``limit`` result of at most ten rows, so they are
    broadcast for the semi join.  Partial aggregation collapses each hot
    session before the shuffle, and the per-category ``row_number`` cut is
    applied on both sides of the exchange (WindowGroupLimit), so a category
    never gathers more than ``n`` rows per task.
    """
    top = F.broadcast(top_categories.select("category_id"))
    counts = category_session_click_counts(actions).join(top, "category_id", "left_semi")
    w = Window.partitionBy("category_id").orderBy(F.col("click_count").desc(), F.col("session_id").asc())
    return (
        counts.withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
        .select("category_id", "session_id", "click_count")
    )


def category_daily_counts(actions: DataFrame) -> DataFrame:
    """Click, order and payment counts per date and category."""
    return category_action_counts(actions, by=("date",))


def product_top10(actions: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` leading products with their catalogue names (null when unknown).

    The top list is at most ``n`` rows and is broadcast against the catalogue.
    """
    top = top_by_counts(product_action_counts(actions), "product_id", n)
    names = products.select(F.col("product_id").cast("string").alias("product_id"), "product_name")
    named = names.join(F.broadcast(top.select("product_id")), "product_id", "left_semi")
    return top.join(named, "product_id", "left").select(
        "product_id", "product_name", *COUNT_COLUMNS
    )


def category_funnel_rates(counts: DataFrame) -> DataFrame:
    """Orders and payments per click for each category (null where a category has no clicks)."""
    clicks = F.col("click_count")
    return counts.select(
        "category_id",
        *COUNT_COLUMNS,
        F.when(clicks > 0, F.col("order_count") / clicks).alias("orders_per_click"),
        F.when(clicks > 0, F.col("pay_count") / clicks).alias("pays_per_click"),
    )
