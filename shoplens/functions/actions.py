"""How an action row is read: its kind and the category or product ids it names.

An action row is an untagged union of search, click, order and payment.
Fields of the other kinds hold -1 (click ids) or null (text fields).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sources.schemas import ACTION_COLUMNS

CLICK, ORDER, PAY, SEARCH = "click", "order", "pay", "search"


def id_tokens(ids: Column) -> Column:
    """Split a comma-joined id list into its tokens.

    Empty tokens (a trailing comma, an empty list) are dropped; tokens are not
    trimmed, so ' 7' and '7' stay different, and a repeated id stays repeated.
    """
    return F.filter(F.split(ids, ",", -1), lambda t: t != F.lit(""))


def named_ids(click_col: str, order_col: str, pay_col: str) -> tuple[Column, Column]:
    """Kind and named ids of a row, a click winning over an order, an order over a payment.

    Returns ``(kind, ids)``; ``kind`` is null for rows that name nothing of the
    three kinds (searches and empty rows), and ``ids`` is an array of id texts.
    """
    kind = (
        F.when(F.col(click_col) != -1, F.lit(CLICK))
        .when(F.col(order_col).isNotNull(), F.lit(ORDER))
        .when(F.col(pay_col).isNotNull(), F.lit(PAY))
    )
    ids = (
        F.when(F.col(click_col) != -1, F.array(F.col(click_col).cast("string")))
        .when(F.col(order_col).isNotNull(), id_tokens(F.col(order_col)))
        .when(F.col(pay_col).isNotNull(), id_tokens(F.col(pay_col)))
    )
    return kind, ids


def category_kind_ids() -> tuple[Column, Column]:
    return named_ids("click_category_id", "order_category_ids", "pay_category_ids")


def product_kind_ids() -> tuple[Column, Column]:
    return named_ids("click_product_id", "order_product_ids", "pay_product_ids")


def action_kind() -> Column:
    """Kind of a row for session metrics: click, order, pay, search, else null."""
    return (
        F.when((F.col("click_category_id") != -1) | (F.col("click_product_id") != -1), F.lit(CLICK))
        .when(F.col("order_category_ids").isNotNull() | F.col("order_product_ids").isNotNull(), F.lit(ORDER))
        .when(F.col("pay_category_ids").isNotNull() | F.col("pay_product_ids").isNotNull(), F.lit(PAY))
        .when(F.col("search_keyword").isNotNull(), F.lit(SEARCH))
    )


def is_click() -> Column:
    return (F.col("click_category_id") != -1) | (F.col("click_product_id") != -1)


def normalized_keyword(col: str = "search_keyword") -> Column:
    """Search text with surrounding white space removed and lower-cased; null when empty."""
    kw = F.lower(F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", ""))
    return F.when(kw != F.lit(""), kw)


def action_ts(col: str | Column = "action_time") -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text read as a UTC instant, whatever the session time zone."""
    return F.try_to_timestamp(F.concat(col, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


ROWS_PER_TASK = 250_000


def dealt_out(actions: DataFrame, *by: str) -> DataFrame:
    """Actions in partitions by the columns ``by``, more of them the more rows there are.

    What has to hold whole rows then needs as much memory over years of actions
    as over a day, whatever the number of shuffle partitions.
    """
    return actions.repartition(actions.count() // ROWS_PER_TASK + 1, *by)


def distinct_actions(actions: DataFrame, by: tuple[str, ...] = tuple(ACTION_COLUMNS)) -> DataFrame:
    """One row for each action: rows that are equal in all columns, nulls included, were loaded more than once.

    Rows that are equal in the columns ``by`` come into one partition, so that
    what goes on with these needs no further shuffle.
    """
    return dealt_out(actions.select(*ACTION_COLUMNS), *by).distinct()


def product_tokens(ids: str) -> Column:
    """The ids of a comma-joined list without white space around them; empty ones are dropped."""
    trimmed = F.transform(F.split(F.col(ids), ",", -1), lambda t: F.regexp_replace(t, r"(?U)^\s+|\s+$", ""))
    return F.filter(trimmed, lambda t: t != "")
