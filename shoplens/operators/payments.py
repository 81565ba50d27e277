"""Reports on payments: how long they take after the first click, and their totals by day, area and category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.actions import PAY, action_ts, category_kind_ids, distinct_actions, product_tokens


def purchase_delays(actions: DataFrame) -> DataFrame:
    """Per product clicked: its clickers, those who then paid for it, and the median seconds between.

    The delay runs from a user's first click on the product to their first
    payment for it at or after that click, in any session.  Rows without a real
    time are left out.  The median is exact; its memory grows with the number of
    different delays, and so with the seconds that the log spans at most.
    """
    timed = actions.withColumn("second", F.unix_seconds(action_ts())).where("second is not null")
    clicks = timed.where("click_product_id <> -1").groupBy("user_id", F.col("click_product_id").alias("product_id")).agg(F.min("second").alias("clicked"))
    clicks = clicks.withColumn("product", F.col("product_id").cast("string"))
    paid = timed.where("pay_product_ids is not null").select("user_id", F.explode(product_tokens("pay_product_ids")).alias("product"), F.col("second").alias("paid")).distinct()
    bought = clicks.join(paid, ["user_id", "product"]).where("paid >= clicked").groupBy("user_id", "product_id").agg(F.min(F.col("paid") - F.col("clicked")).alias("delay"))
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"), F.median("delay").alias("median_delay"))
    clickers = clicks.groupBy("product_id").agg(F.count(F.lit(1)).alias("clickers"))
    return clickers.join(buyers, "product_id", "left").select("product_id", "clickers", F.coalesce("buyers", F.lit(0)).alias("buyers"), "median_delay")


def _totals(payments: DataFrame, *levels: str) -> DataFrame:
    """Payments, sessions and buyers for every combination of ``levels``, with the names of those grouped by."""
    names = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in levels])
    return payments.cube(*levels).agg(
        names.alias("grouped_by"), F.count(F.lit(1)).alias("payments"), F.count_distinct("session_id").alias("sessions"), F.count_distinct("user_id").alias("buyers")
    )


def payment_cube(actions: DataFrame, cities: DataFrame) -> DataFrame:
    """Payments, sessions and buyers by date, area and category, with every subtotal.

    ``grouped_by`` names the columns that a row is grouped by; the others are
    null.  A payment that names several categories counts in each of them, but
    once in totals without a category.  Payments without one are left out, and
    repeated rows are one payment.  The area of an unknown city is null.
    """
    kind, ids = category_kind_ids()
    payments = distinct_actions(actions.where(F.coalesce(kind == PAY, F.lit(False)))).select("date", "session_id", "user_id", "city_id", F.array_distinct(ids).alias("categories"))
    payments = payments.where(F.size("categories") > 0).join(cities.select("city_id", "area"), "city_id", "left")
    whole = _totals(payments, "date", "area").withColumn("category_id", F.lit(None).cast("string"))
    by_category = _totals(payments.withColumn("category_id", F.explode("categories")), "date", "area", "category_id")
    both = whole.unionByName(by_category.where(F.col("grouped_by").endswith("category_id")))
    return both.select("grouped_by", "date", "area", "category_id", "payments", "sessions", "buyers")
