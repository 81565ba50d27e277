"""Recommendations of products that a user has not clicked yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.actions import distinct_actions

ANYTHING = "any"  # the list of all products, for users who know most of their categories
CURIOSITY = 0.1  # how many clicks a user is taken to have made on that list


def new_product_recommendations(clicks: DataFrame, users: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most promising products for each of ``users`` (user_id) among those that the user has not clicked.

    ``clicks`` holds user_id, category_id and product_id.  A product's score is
    the number of users who clicked it times the user's own clicks in its
    category.  A user who has clicked k products of a category needs only the
    first ``n`` + k of its list, so those places are looked up and no user meets
    a whole catalogue.  The list of all products fills up what is missing.

    Columns: user_id, product_rank (from 1), product_id.
    """
    counted = clicks.groupBy("user_id", F.col("category_id").cast("string").alias("list"), "product_id").agg(F.count(F.lit(1)).alias("n"))
    anywhere = counted.groupBy("user_id", F.lit(ANYTHING).alias("list"), "product_id").agg(F.sum("n").alias("n"))
    known = counted.unionByName(anywhere)

    fans = known.groupBy("list", "product_id").agg(F.count(F.lit(1)).alias("fans"))
    lists = placed(fans)

    weight = F.when(F.col("list") == ANYTHING, F.lit(CURIOSITY)).otherwise(F.sum("n"))
    tastes = known.join(users, "user_id", "left_semi").groupBy("user_id", "list").agg(weight.alias("weight"), F.count(F.lit(1)).alias("seen"))
    looked_up = tastes.select("user_id", "list", "weight", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("seen") + n)).alias("place"))
    found = looked_up.join(lists, ["list", "place"]).groupBy("user_id", "product_id").agg(F.max(F.col("weight") * F.col("fans")).alias("score"))
    fresh = found.join(anywhere.select("user_id", "product_id"), ["user_id", "product_id"], "left_anti")
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "product_id")
    ranked = fresh.withColumn("product_rank", F.row_number().over(best)).where(F.col("product_rank") <= n)
    return ranked.select("user_id", "product_rank", "product_id")


def placed(fans: DataFrame) -> DataFrame:
    """(list, product_id, fans) with each product's ``place`` on its list, the most clicked first.

    Products with equally many users are ordered within such a tie, and ties
    are placed by how many products precede them, so that no task needs a whole list.
    """
    tie = Window.partitionBy("list", "fans").orderBy("product_id")
    sizes = fans.groupBy("list", "fans").agg(F.count(F.lit(1)).alias("_size"))
    above = Window.partitionBy("list").orderBy(F.col("fans").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("list", "fans", F.coalesce(F.sum("_size").over(above), F.lit(0)).alias("_above"))
    return fans.withColumn("_in_tie", F.row_number().over(tie)).join(sizes, ["list", "fans"]).select(
        "list", "product_id", "fans", (F.col("_above") + F.col("_in_tie")).alias("place")
    )


def recommendations_checked(actions: DataFrame, held_out_from: str, n: int = 10) -> DataFrame:
    """Recommend ``n`` products to each user who later clicks something new, and tell which of them they click.

    Only clicks dated before ``held_out_from`` are learned from.  A user's new
    products are those clicked from then on and never before.  Columns: user_id,
    product_rank, product_id, hit.
    """
    clicks = distinct_actions(actions.where("click_product_id <> -1")).select(
        "date", "user_id", F.col("click_category_id").alias("category_id"), F.col("click_product_id").alias("product_id")
    )
    known = clicks.where(F.col("date") < held_out_from)
    pairs = known.select("user_id", "product_id").distinct()
    later = clicks.where(F.col("date") >= held_out_from).select("user_id", "product_id").distinct()
    new = later.join(pairs, ["user_id", "product_id"], "left_anti")
    advised = new_product_recommendations(known, new.select("user_id").distinct(), n)
    marked = advised.join(new.withColumn("hit", F.lit(True)), ["user_id", "product_id"], "left")
    return marked.select("user_id", "product_rank", "product_id", F.coalesce("hit", F.lit(False)).alias("hit"))
