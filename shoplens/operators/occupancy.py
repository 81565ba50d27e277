"""How many sessions are open at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.actions import action_ts

DAY = 86_400


def peak_open_sessions(actions: DataFrame) -> DataFrame:
    """Per UTC day with an action: the most sessions open in one second, and the first such second.

    A session is open from its first to its last action, both included.  Rows
    without a real time are left out.  Openings and closings are summed by
    second; running sums go over the seconds of one day, starting from the
    sessions that earlier days leave open, so no task holds more than a day's seconds.
    """
    timed = actions.select("session_id", F.unix_seconds(action_ts()).alias("second")).where("second is not null")
    day = F.floor(F.col("second") / DAY)
    spans = timed.groupBy("session_id").agg(F.min("second").alias("first"), F.max("second").alias("last"))
    change = lambda at, by: F.struct(at.alias("second"), F.lit(by).alias("change"))
    changes = spans.select(F.inline(F.array(change(F.col("first"), 1), change(F.col("last") + 1, -1))))
    days = timed.select(day.alias("day")).distinct()
    midnights = days.select((F.col("day") * DAY).alias("second"), F.lit(0).alias("change"))
    seconds = changes.unionByName(midnights).groupBy(day.alias("day"), "second").agg(F.sum("change").alias("change"))

    earlier = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = seconds.groupBy("day").agg(F.sum("change").alias("_net")).select("day", F.coalesce(F.sum("_net").over(earlier), F.lit(0)).alias("_carried"))
    within = Window.partitionBy("day").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    running = seconds.withColumn("open", F.sum("change").over(within)).join(carried, "day").join(days, "day", "left_semi")
    peaks = running.groupBy("day").agg(F.max(F.struct((F.col("open") + F.col("_carried")).alias("open"), (-F.col("second")).alias("before"))).alias("peak"))
    return peaks.select(
        F.date_from_unix_date(F.col("day").cast("int")).cast("string").alias("day"),
        F.col("peak.open").cast("bigint").alias("open_sessions"),
        F.timestamp_seconds(-F.col("peak.before")).alias("peak_time"),
    )
