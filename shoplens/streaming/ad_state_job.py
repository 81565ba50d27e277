"""The real-time ad job with per-user state in Spark's state store.

The ban decision needs, for each user in a micro-batch, that user's running
clicks per (day, ad) and whether they are already banned.  Here that state
lives in the streaming state store, keyed by user (``applyInPandasWithState``),
so a micro-batch reads and updates only the users present in it: a point
lookup per user, not a scan of all counters.  Everything after the decision
(tables, published top ads, views) is shared with :class:`AdClickJob`.

Each user's clicks of one micro-batch form one pandas group, so live runs
should bound micro-batches (``maxOffsetsPerTrigger`` on Kafka, the 5-second
trigger); for a catch-up run over a large backlog in one batch use
:class:`AdClickJob`, which decides bans with distributed running sums.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from shoplens.functions.adparse import clicks_of, logical_batch, rejects_of, with_reason
from shoplens.operators import ads
from shoplens.sources.sinks import run_together
from shoplens.streaming import state
from shoplens.streaming.ad_job import BLACKLIST, LAST_BATCH, REJECTS, USER_COUNTS, AdClickJob

DECISIONS = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("ad_id", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField("ban_batch", T.LongType()),
        T.StructField("max_count", T.LongType()),
        LAST_BATCH,
    ]
)
REJECT_FIELDS = [f for f in REJECTS.fields]
USER_STATE = T.StructType(
    [
        T.StructField("days", T.ArrayType(T.StringType())),
        T.StructField("ads", T.ArrayType(T.StringType())),
        T.StructField("counts", T.ArrayType(T.LongType())),
        T.StructField("ban_batch", T.LongType()),
    ]
)
COLUMNS = [f.name for f in DECISIONS.fields]


def decide_user(threshold: int):
    """The per-user step: admit this batch's clicks, update counts, ban at the threshold.

    Works on the group's clicks with vectorised pandas operations: counts per
    (day, ad, logical batch), running sums from the stored totals, and the
    first logical batch where one reaches ``threshold``.
    """

    def step(key, frames, group_state):
        import pandas as pd

        user = key[0]
        pdf = pd.concat(list(frames), ignore_index=True)
        totals: dict[tuple[str, str], int] = {}
        ban = None
        if group_state.exists:
            days, ad_ids, counts, ban = group_state.get
            totals = {(d, a): int(c) for d, a, c in zip(days, ad_ids, counts)}
        out = []
        limit = ban
        if ban is None:
            per = (
                pdf.groupby(["day", "ad_id", "batch_id"]).size().rename("n").reset_index()
                .sort_values(["day", "ad_id", "batch_id"])
            )
            prior = pd.Series([totals.get((d, a), 0) for d, a in zip(per["day"], per["ad_id"])], index=per.index)
            per["running"] = per.groupby(["day", "ad_id"])["n"].cumsum() + prior
            over = per[per["running"] >= threshold]
            if len(over):
                limit = int(over["batch_id"].min())
                reached = per.loc[per["batch_id"] <= limit, "running"].max()
                max_count = int(max([reached, *totals.values()]))
                out.append({"kind": "ban", "user_id": user, "ban_batch": limit, "max_count": max_count})
        admitted = pdf if limit is None else pdf[pdf["batch_id"] <= limit]
        for (d, a), batches in admitted.groupby(["day", "ad_id"])["batch_id"]:
            totals[(d, a)] = totals.get((d, a), 0) + len(batches)
            out.append({"kind": "user", "user_id": user, "day": d, "ad_id": a, "n": totals[(d, a)], "last_batch": int(batches.max())})
        for (d, area, city, a), batches in admitted.groupby(["day", "area", "city", "ad_id"])["batch_id"]:
            out.append({"kind": "area", "day": d, "area": area, "city": city, "ad_id": a, "n": len(batches), "last_batch": int(batches.max())})
        keys = list(totals)
        group_state.update(([k[0] for k in keys], [k[1] for k in keys], [totals[k] for k in keys], limit))
        frame = pd.DataFrame(out, columns=COLUMNS)
        for col in ("n", "ban_batch", "max_count", "last_batch"):
            frame[col] = frame[col].astype("Int64")
        yield frame

    return step


@dataclass
class AdClickStateJob(AdClickJob):
    """:class:`AdClickJob` with ban decisions taken in per-user streaming state."""

    def decisions(self, records: DataFrame) -> DataFrame:
        parsed = with_reason(records)
        clicks = clicks_of(parsed, "arrival_ts").withColumn("batch_id", logical_batch())
        decided = clicks.select("user_id", "day", "ad_id", "area", "city", "batch_id", "log_offset").groupBy(
            "user_id"
        ).applyInPandasWithState(
            decide_user(self.threshold), DECISIONS, USER_STATE, "append", GroupStateTimeout.NoTimeout
        )
        decided = decided.select(
            *COLUMNS, *[F.lit(None).cast(f.dataType).alias(f.name) for f in REJECT_FIELDS]
        )
        rejects = rejects_of(parsed).select(
            F.lit("reject").alias("kind"),
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in DECISIONS.fields[1:]],
            *[f.name for f in REJECT_FIELDS],
        )
        return decided.unionByName(rejects)

    def sink(self, batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            kind = F.col("kind")
            days = [r[0] for r in batch.where(kind == "area").select("day").distinct().collect()]
            run_together(
                lambda: state.write_epoch(
                    batch.where(kind == "reject").select(*REJECTS.fieldNames()), self.path("rejects"), epoch
                ),
                lambda: state.write_epoch(
                    batch.where(kind == "ban").select(*BLACKLIST.fieldNames()), self.path("blacklist"), epoch
                ),
                lambda: state.write_epoch(
                    batch.where(kind == "user").select("user_id", "day", "ad_id", F.col("n").alias("click_count"), "last_batch"),
                    self.path("user_totals"),
                    epoch,
                ),
                lambda: self.area_counter.write_delta(
                    batch.where(kind == "area")
                    .groupBy("day", "area", "city", "ad_id")
                    .agg(F.sum("n").cast("bigint").alias("click_count"), F.max("last_batch").alias("last_batch")),
                    epoch,
                ),
            )
            touched = batch.where(kind == "area").select("day", "area").distinct()
            totals = (
                self.area_counter.totals_through(spark, epoch, days)
                .join(touched, ["day", "area"], "left_semi")
                .groupBy("day", "area", "ad_id")
                .agg(F.sum("click_count").cast("bigint").alias("click_count"))
            )
            run_together(
                lambda: state.write_epoch(ads.top_ads_json(totals, self.top_n), self.path("top_ads"), epoch),
                lambda: self.area_counter.maybe_compact(spark, epoch),
            )
        finally:
            batch.unpersist()

    def start(self, records: DataFrame, trigger: dict | None = None, query_name: str | None = None) -> StreamingQuery:
        writer = (
            self.decisions(records)
            .writeStream.foreachBatch(self.sink)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**(trigger or {"processingTime": "5 seconds"}))
        )
        if query_name:
            writer = writer.queryName(query_name)
        return writer.start()

    def user_totals(self, spark: SparkSession) -> DataFrame:
        """Current totals per user, day and ad: the latest value each key was given."""
        table = state.read_table(spark, self.path("user_totals"), T.StructType([*USER_COUNTS.fields, LAST_BATCH]))
        return state.latest_per_key(table, ["user_id", "day", "ad_id"], ["click_count", "last_batch"])
