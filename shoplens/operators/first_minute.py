"""Purchase scores for sessions that have only just begun."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.actions import CLICK, ORDER, PAY, SEARCH, action_kind, action_ts, distinct_actions
from shoplens.sources.workspace import settled

OPENING_SECONDS = 60
HABIT_WEIGHT = 3.0  # sessions that the average counts for in a user's habit
FEATURES = ["searches", "clicks", "orders", "pays", "pages", "seconds", "night", "habit"]


def opening_features(actions: DataFrame) -> DataFrame:
    """Per session: its user, its start, what its first minute holds, and whether a payment follows later.

    The minute is counted from the session's first action and includes its
    sixtieth second.  Repeated rows count once; rows without a real time are
    left out.
    """
    kind = F.coalesce(action_kind(), F.lit(""))
    timed = distinct_actions(actions, by=("session_id",)).select("session_id", "user_id", "page_id", "pay_product_ids", kind.alias("kind"), F.unix_seconds(action_ts()).alias("second"))
    timed = timed.where("second is not null")
    starts = timed.groupBy("session_id").agg(F.min("second").alias("start"))
    placed = timed.join(starts, "session_id").withColumn("opening", F.col("second") <= F.col("start") + OPENING_SECONDS)
    count = lambda k: F.count_if(F.col("opening") & (F.col("kind") == k)).cast("double")
    hour = F.call_function("div", F.pmod("start", F.lit(86_400)), F.lit(3600))
    return placed.groupBy("session_id", "start").agg(
        F.min(F.when(F.col("opening"), F.col("user_id"))).alias("user_id"),
        F.max(~F.col("opening") & F.col("pay_product_ids").isNotNull()).alias("paid"),
        count(SEARCH).alias("searches"),
        count(CLICK).alias("clicks"),
        count(ORDER).alias("orders"),
        count(PAY).alias("pays"),
        F.count_distinct(F.when(F.col("opening"), F.col("page_id"))).cast("double").alias("pages"),
        F.max(F.when(F.col("opening"), F.col("second") - F.col("start"))).cast("double").alias("seconds"),
    ).withColumn("night", (hour < 6).cast("double"))


def with_habits(sessions: DataFrame, known: str) -> DataFrame:
    """Add ``habit``: how often the user's other known sessions were paid, drawn towards the average of all users.

    A known session never counts for its own habit, or the model would learn
    its outcome from it.
    """
    past = sessions.where(known)
    users = past.groupBy("user_id").agg(F.count(F.lit(1)).alias("_n"), F.count_if("paid").alias("_paid"))
    average = past.agg(F.avg(F.col("paid").cast("double"))).first()[0] or 0.0
    own = F.col(known).cast("int")
    others = F.coalesce("_n", F.lit(0)) - own
    paid = F.coalesce("_paid", F.lit(0)) - own * F.col("paid").cast("int")
    habit = (paid + HABIT_WEIGHT * average) / (others + HABIT_WEIGHT)
    return sessions.join(users, "user_id", "left").withColumn("habit", habit).drop("_n", "_paid")


def opening_purchase_scores(actions: DataFrame, held_out_from: str) -> DataFrame:
    """Chance of a later payment for each session that starts at ``held_out_from`` (``yyyy-MM-dd``, UTC) or later.

    Learned from earlier sessions only: what their first minutes held and how
    often their users paid.  Columns: session_id, paid (what happened), score.
    Where all earlier sessions ended alike, or there are none, every score is
    the same.
    """
    boundary = F.unix_seconds(action_ts(F.lit(f"{held_out_from} 00:00:00")))
    # The estimators go over the sessions again and again; their actions are read once.
    sessions = settled(opening_features(actions).withColumn("known", F.col("start") < boundary), "session-openings")
    sessions = with_habits(sessions, "known")
    known, new = sessions.where("known"), sessions.where("not known")
    if known.select("paid").distinct().count() < 2:
        return new.select("session_id", "paid", F.col("habit").alias("score"))
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(labelCol="label", regParam=0.001, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(known.withColumn("label", F.col("paid").cast("double")))
    return model.transform(new).select("session_id", "paid", vector_to_array("probability")[1].alias("score"))
