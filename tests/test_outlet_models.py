"""Purchase scores and recommendations checked on the part of the log that they did not learn from."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from helpers import spark_rows
from shoplens.operators import discovery, first_minute
from shoplens.plans.reports import HELD_OUT_FROM
from shoplens.sources import tables
from shoplens.sources.schemas import USER_VISIT_ACTION


@pytest.fixture(scope="module")
def outlet(spark, sf001):
    return tables.outlet_actions(spark, sf001)


def action(time, user=1, session="s", page=1, product=-1, category=-1, pay=None):
    """A made-up action row."""
    return (time[:10], user, session, page, time, None, category, product, None, None, None, pay, 1)


def test_opening_scores_tell_buyers_apart(outlet):
    scored = first_minute.opening_purchase_scores(outlet, HELD_OUT_FROM).withColumn("label", F.col("paid").cast("double"))
    assert BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(scored) >= 0.72
    assert scored.where("score is null or paid is null").count() == 0
    later = outlet.groupBy("session_id").agg(F.min("action_time").alias("t")).where(F.col("t") >= HELD_OUT_FROM)
    assert spark_rows(scored.select("session_id")) == spark_rows(later.select("session_id"))


def test_opening_minute_and_later_payment(spark):
    rows = [
        action("2024-06-01 10:00:00"), action("2024-06-01 10:01:00", page=2, pay="5"),  # the sixtieth second is still in the minute
        action("2024-06-01 10:00:00", session="p"), action("2024-06-01 10:01:01", session="p", page=2, pay="5"),
        action("2024-06-01 10:01:01", session="p", page=2, pay="5"), action("no time", session="q"),
    ]
    got = {r.session_id: (r.pays, r.pages, r.paid) for r in first_minute.opening_features(spark.createDataFrame(rows, USER_VISIT_ACTION)).collect()}
    assert got == {"s": (1.0, 2.0, False), "p": (0.0, 1.0, True)}


def test_own_outcome_is_not_part_of_a_habit(spark):
    sessions = spark.createDataFrame([("a", 1, True, True), ("b", 1, False, True), ("c", 2, True, True), ("d", 1, False, False), ("e", 3, False, False)], "session_id string, user_id long, paid boolean, known boolean")
    got = {r.session_id: r.habit for r in first_minute.with_habits(sessions, "known").collect()}
    average, w = 2 / 3, first_minute.HABIT_WEIGHT
    want = {"a": average * w / (1 + w), "b": (1 + average * w) / (1 + w), "c": average, "d": (1 + average * w) / (2 + w), "e": average}
    assert got == pytest.approx(want)


def test_scores_without_anything_to_learn_from(spark):
    rows = [action("2024-06-23 10:00:00"), action("2024-06-23 10:05:00", pay="5")]
    for given in (rows, []):
        scored = first_minute.opening_purchase_scores(spark.createDataFrame(given, USER_VISIT_ACTION), HELD_OUT_FROM).collect()
        assert [(r.session_id, r.paid, r.score) for r in scored] == [("s", True, 0.0)][: len(given)]


def test_recommendations_are_new_and_often_right(outlet):
    got = discovery.recommendations_checked(outlet, HELD_OUT_FROM).cache()
    users = got.groupBy("user_id").agg(F.max("hit").cast("int").alias("hit"), F.count(F.lit(1)).alias("n"), F.count_distinct("product_id").alias("products"), F.max("product_rank").alias("last"))
    assert users.agg(F.avg("hit")).first()[0] >= 0.45
    assert users.where("n <> 10 or products <> 10 or last <> 10").count() == 0
    known = outlet.where((F.col("date") < HELD_OUT_FROM) & (F.col("click_product_id") != -1)).select("user_id", F.col("click_product_id").alias("product_id"))
    assert got.join(known, ["user_id", "product_id"], "left_semi").count() == 0
    assert got.join(known, "product_id", "left_anti").count() == 0


def test_recommendations_match_scoring_every_product(spark, outlet):
    clicks = outlet.where("click_product_id <> -1 and user_id < 500000040").selectExpr("user_id", "click_category_id as category_id", "click_product_id as product_id")
    known, fans, taste = set(), {}, {}
    for r in clicks.collect():
        known.add((r.user_id, r.product_id))
        taste[r.user_id, r.category_id] = taste.get((r.user_id, r.category_id), 0) + 1
        fans.setdefault((r.category_id, r.product_id), set()).add(r.user_id)
    users = {u for u, _ in known}
    want = {}
    for u in users:
        scores = [(-max(taste.get((u, c), 0), discovery.CURIOSITY) * len(who), p) for (c, p), who in fans.items() if (u, p) not in known]
        want |= {(u, i + 1): p for i, (_, p) in enumerate(sorted(scores)[:10])}
    got = discovery.new_product_recommendations(clicks, clicks.select("user_id").distinct()).collect()
    assert {(r.user_id, r.product_rank): r.product_id for r in got} == want


def test_fewer_recommendations_only_if_products_run_out(spark):
    rows = [("2024-06-01", 1, 7), ("2024-06-01", 2, 7), ("2024-06-01", 2, 8), ("2024-06-23", 1, 8), ("2024-06-23", 2, 7)]
    actions = spark.createDataFrame([action(f"{d} 10:00:00", user=u, product=p, category=1) for d, u, p in rows], USER_VISIT_ACTION)
    got = discovery.recommendations_checked(actions, HELD_OUT_FROM).collect()
    assert [tuple(r) for r in got] == [(1, 1, 8, True)]
