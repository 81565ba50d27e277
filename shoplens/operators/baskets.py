"""Reports on what is ordered: products bought together, and products left unpaid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.actions import product_tokens
from shoplens.sources.schemas import ACTION_COLUMNS

BLOCK = 100  # products of an order that are paired in one step


def _pairs(orders: DataFrame) -> DataFrame:
    """(product_a, product_b) for every two products of each order (``products``, sorted and distinct).

    An order is cut into blocks and each two blocks make one row.  The rows of
    orders with several blocks are dealt out anew, so that the pairs of a very
    long order are made in many tasks.
    """
    blocks = F.transform(
        F.sequence(F.lit(0), F.call_function("div", F.size("products") - 1, F.lit(BLOCK)).cast("int")), lambda i: F.slice("products", i * BLOCK + 1, BLOCK)
    )
    short = orders.where(F.size("products").between(2, BLOCK)).select(F.col("products").alias("left"), F.col("products").alias("right"))
    cut = orders.where(F.size("products") > BLOCK).select(blocks.alias("blocks"))
    cut = cut.select("blocks", F.posexplode("blocks").alias("i", "left"))
    cut = cut.select("left", F.explode(F.slice("blocks", F.col("i") + 1, F.size("blocks"))).alias("right"))
    both = short.unionByName(cut.repartition(F.xxhash64("left", "right")))
    one = both.select(F.explode("left").alias("product_a"), "right")
    return one.select("product_a", F.explode("right").alias("product_b")).where("product_a < product_b")


def products_ordered_together(actions: DataFrame) -> DataFrame:
    """Pairs of products that share an order, with their lift over chance.

    ``lift`` is the share of orders with both products divided by what it would
    be if they were ordered independently.  Repeated rows are one order, and a
    product counts once in an order.
    """
    orders = actions.where("order_product_ids is not null").groupBy(*ACTION_COLUMNS).agg(F.lit(1).alias("_one"))
    orders = orders.select(F.array_sort(F.array_distinct(product_tokens("order_product_ids"))).alias("products")).where(F.size("products") > 0)
    each = orders.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    total = orders.agg(F.count(F.lit(1)).alias("total"))
    pairs = _pairs(orders).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_both"))
    for side in ("a", "b"):
        pairs = pairs.join(each.select(F.col("product").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_both").cast("double") * F.lit(total.scalar()) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def unpaid_order_products(actions: DataFrame) -> DataFrame:
    """Per product: sessions that order it, those that also pay for it then or later, and the share that do not.

    A session pays for what it ordered exactly if its last payment for the
    product is not before its first order, so two extremes for each session and
    product are enough.
    """
    def named(ids: str, time: str) -> DataFrame:
        return actions.where(F.col(ids).isNotNull()).select("session_id", F.explode(product_tokens(ids)).alias("product_id"), F.col("action_time").alias(time))

    events = named("order_product_ids", "ordered").unionByName(named("pay_product_ids", "paid"), allowMissingColumns=True)
    sessions = events.groupBy("session_id", "product_id").agg(F.min("ordered").alias("ordered"), F.max("paid").alias("paid")).where("ordered is not null")
    counts = sessions.groupBy("product_id").agg(F.count(F.lit(1)).alias("ordered_sessions"), F.count_if(F.col("paid") >= F.col("ordered")).alias("paid_sessions"))
    return counts.withColumn("unpaid_rate", (F.col("ordered_sessions") - F.col("paid_sessions")) / F.col("ordered_sessions"))
