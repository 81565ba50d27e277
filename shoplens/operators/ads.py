"""Ad-click feed operators over DataFrames: parse, count, ban, admit and rank.

These are the batch forms of the real-time job.  Each takes records or
parsed clicks and returns a DataFrame; ``shoplens.streaming.ad_job`` applies
the same functions to every micro-batch.

Micro-batch semantics: a record belongs to the 5-second arrival interval
``floor(arrival ms / 5000)`` (its logical batch).  A user is banned in the
first logical batch where, for some (day, ad), their running click count
reaches the threshold; the whole batch in which they cross is admitted and
later ones are not.  Because every click of a user is admitted until the
ban, the ban batch follows from running counts over all parsed clicks.
"""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.adparse import CLICK_COLUMNS, clicks_of, logical_batch, rejects_of, with_reason
from shoplens.functions.shares import share_remark
from shoplens.functions.text import utc_day

BAN_THRESHOLD = 100
BEFORE = -(2**62)  # stands for all batches before the given clicks


def ad_clicks_parsed(records: DataFrame) -> DataFrame:
    """Typed clicks of the accepted records (one row per record, re-sends included)."""
    return clicks_of(with_reason(records))


def ad_click_rejects(records: DataFrame) -> DataFrame:
    """Records that are not clicks, with the reason: 'null', 'too_few_fields' or 'bad_ts'."""
    return rejects_of(with_reason(records))


def clicks_with_batch(records: DataFrame) -> DataFrame:
    """Parsed clicks plus ``arrival_ts`` and the logical batch ``batch_id`` of each record."""
    return clicks_of(with_reason(records), "arrival_ts").withColumn("batch_id", logical_batch())


def ad_user_daily_counts(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("user_id", "day", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def ad_area_city_daily_counts(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("day", "area", "city", "ad_id").agg(F.count(F.lit(1)).alias("click_count"))


def ad_area_daily_counts(area_city_counts: DataFrame) -> DataFrame:
    """Sum the per-city running counts over the cities of each day, area and ad."""
    return area_city_counts.groupBy("day", "area", "ad_id").agg(
        F.sum("click_count").cast("bigint").alias("click_count")
    )


def top_ads_json(area_counts: DataFrame, n: int = 3) -> DataFrame:
    """Per day and area, the ``n`` most clicked ads (ties by ad id text) as ``[{"ad":count},...]``.

    The ``row_number`` cut runs before and after the shuffle (WindowGroupLimit)
    and the collected list holds at most ``n`` entries per group.
    """
    w = Window.partitionBy("day", "area").orderBy(F.col("click_count").desc(), F.col("ad_id").asc())
    ranked = area_counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    grouped = ranked.groupBy("day", "area").agg(
        F.array_sort(F.collect_list(F.struct("_rn", "ad_id", "click_count"))).alias("_top")
    )
    return grouped.select("day", "area", _ranked_json("_top").alias("top_ads"))


def _ranked_json(ranked: str) -> Column:
    return F.to_json(F.transform(ranked, lambda x: F.create_map(x["ad_id"], x["click_count"])))


def top_ads_by_batch(clicks_b: DataFrame, prior: DataFrame | None = None, n: int = 3) -> DataFrame:
    """The top ads of each day and area after every logical batch that has clicks for them.

    ``prior`` (day, area, ad_id, click_count) adds counts from before these
    clicks.  Counts only grow, so an ad that is not among the ``n`` leading ones
    of those a batch changes can't lead later without being clicked again.  Each
    group thus holds ``n`` rows a batch at most: its size depends on how long
    clicks for a day keep arriving, not on how many there are.
    """
    keys = ["day", "area", "ad_id"]
    per_batch = clicks_b.groupBy(*keys, "batch_id").agg(F.count(F.lit(1)).alias("_n"))
    so_far = F.sum("_n").over(Window.partitionBy(*keys).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0))
    running = per_batch.select(*keys, "batch_id", so_far.alias("click_count"))
    if prior is not None:
        before = prior.select(*[F.col(k).alias(f"_{k}") for k in keys], F.col("click_count").alias("_before"))
        running = running.join(before, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left")
        running = running.select(*keys, "batch_id", (F.col("click_count") + F.coalesce("_before", F.lit(0))).alias("click_count"))
        touched = per_batch.select("day", "area").distinct()
        running = running.unionByName(prior.join(touched, ["day", "area"], "left_semi").select(*keys, F.lit(None).cast("bigint").alias("batch_id"), "click_count"))
    order = Window.partitionBy("day", "area", "batch_id").orderBy(F.col("click_count").desc(), F.col("ad_id").asc())
    leading = running.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= n).drop("_rn")

    def follow(group):
        """Go through the batches in order, the counts from before (without a batch) first."""
        import pandas as pd

        counts: dict[str, int] = {}
        out = []
        rows = sorted(zip(group["batch_id"].fillna(BEFORE).astype("int64").tolist(), group["ad_id"], group["click_count"].tolist()))
        day, area = group[["day", "area"]].iloc[0]
        for batch, changed in groupby(rows, key=lambda r: r[0]):
            counts.update((ad, count) for _, ad, count in changed)
            best = sorted(counts.items(), key=lambda x: (-x[1], x[0].encode()))[:n]
            counts = dict(best)
            if batch != BEFORE:
                out.append((batch, day, area, [a for a, _ in best], [c for _, c in best]))
        return pd.DataFrame(out, columns=["batch_id", "day", "area", "ads", "counts"])

    followed = leading.groupBy("day", "area").applyInPandas(follow, "batch_id long, day string, area string, ads array<string>, counts array<long>")
    ranked = F.arrays_zip(F.col("ads").alias("ad_id"), F.col("counts").alias("click_count"))
    return followed.withColumn("_top", ranked).select("batch_id", "day", "area", _ranked_json("_top").alias("top_ads"))


def ad_area_top3(clicks: DataFrame, n: int = 3) -> DataFrame:
    return top_ads_json(ad_area_daily_counts(ad_area_city_daily_counts(clicks)), n)


def ad_area_city_share(clicks: DataFrame) -> DataFrame:
    """Per day, area and ad: clicks and the share remark of its two busiest cities and the rest."""
    per_city = ad_area_city_daily_counts(clicks).withColumnRenamed("click_count", "n")
    return share_remark(per_city, ["day", "area", "ad_id"], "city", count_col="n", total_col="click_count")


def running_counts(clicks_b: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """Running clicks per (user_id, day, ad_id) at each logical batch where the key has clicks.

    Clicks are first counted per key and batch (hot users collapse map-side);
    the running sum is then a window per key ordered by batch, whose length is
    bounded by the number of 5-second intervals, not by clicks.  ``prior``
    (user_id, day, ad_id, click_count) adds counts from earlier batches.
    """
    per_batch = clicks_b.groupBy("user_id", "day", "ad_id", "batch_id").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("user_id", "day", "ad_id").orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = per_batch.withColumn("running", F.sum("n").over(w))
    if prior is not None:
        running = running.join(
            prior.select("user_id", "day", "ad_id", F.col("click_count").alias("_prior")),
            ["user_id", "day", "ad_id"],
            "left",
        ).withColumn("running", F.col("running") + F.coalesce("_prior", F.lit(0)))
    return running


def first_crossings(running: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """Per user, the first logical batch where some (day, ad) count reaches ``threshold``."""
    return (
        running.where(F.col("running") >= threshold)
        .groupBy("user_id")
        .agg(F.min("batch_id").alias("ban_batch"))
    )


def max_count_at(running: DataFrame, bans: DataFrame, prior: DataFrame | None = None) -> DataFrame:
    """For banned users, the largest per-(day, ad) count reached by their ban batch.

    Counts only grow, so a key's count at the ban batch is its largest
    running value at or before that batch; keys untouched by ``running`` keep
    their ``prior`` total.
    """
    reached = (
        running.join(bans, "user_id")
        .where(F.col("batch_id") <= F.col("ban_batch"))
        .groupBy("user_id")
        .agg(F.max("running").alias("max_count"))
    )
    if prior is not None:
        before = prior.join(bans.select("user_id"), "user_id").groupBy("user_id").agg(
            F.max("click_count").alias("_pm")
        )
        reached = reached.join(before, "user_id", "left").select(
            "user_id", F.greatest("max_count", F.coalesce("_pm", F.lit(0))).alias("max_count")
        )
    return bans.join(reached, "user_id").select("user_id", "ban_batch", F.col("max_count").cast("bigint"))


def ad_ban_batches(clicks_b: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """The logical batch in which each banned user crossed ``threshold``, with the count reached."""
    running = running_counts(clicks_b)
    return max_count_at(running, first_crossings(running, threshold))


def ad_blacklist(user_daily_counts: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """Users with some (day, ad) count at or above ``threshold``."""
    return user_daily_counts.where(F.col("click_count") >= threshold).select("user_id").distinct()


def ad_blacklist_by_day(user_daily_counts: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """Per banned user: first day with an ad at or above ``threshold``, ads over it that day, top count."""
    over = user_daily_counts.where(F.col("click_count") >= threshold)
    per_day = over.groupBy("user_id", "day").agg(
        F.count(F.lit(1)).alias("ads_over"), F.max("click_count").alias("max_count")
    )
    first = per_day.groupBy("user_id").agg(F.min(F.struct("day", "ads_over", "max_count")).alias("f"))
    return first.select(
        "user_id",
        F.col("f.day").alias("first_ban_day"),
        F.col("f.ads_over").cast("bigint").alias("ads_over"),
        F.col("f.max_count").cast("bigint").alias("max_count"),
    )


def admit(clicks_b: DataFrame, bans: DataFrame) -> DataFrame:
    """Clicks whose user has no ban or whose logical batch is at or before the ban batch."""
    joined = clicks_b.join(bans.select("user_id", "ban_batch"), "user_id", "left")
    return joined.where(F.col("ban_batch").isNull() | (F.col("batch_id") <= F.col("ban_batch"))).drop("ban_batch")


def ad_clicks_admitted(clicks_b: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    return admit(clicks_b, ad_ban_batches(clicks_b, threshold)).select(*CLICK_COLUMNS)


def _entries(user_counts: DataFrame, area_counts: DataFrame, *values: str) -> DataFrame:
    users = user_counts.select(F.lit("user:day:adsclick").alias("hash_key"), F.concat_ws(":", "user_id", "day", "ad_id").alias("field"), *values)
    areas = area_counts.select(F.lit("day:area:city:adsCount").alias("hash_key"), F.concat_ws(":", "day", "area", "city", "ad_id").alias("field"), *values)
    return users.unionByName(areas)


def counter_entries(user_counts: DataFrame, area_counts: DataFrame) -> DataFrame:
    """Key-value view of the two counters: hash key, ``:``-joined field and count.

    Fields that happen to collide (a part containing ``:``) add their counts.
    """
    entries = _entries(user_counts, area_counts, "click_count")
    return entries.groupBy("hash_key", "field").agg(F.sum("click_count").cast("bigint").alias("value"))


def counter_snapshot(user_counts: DataFrame, area_counts: DataFrame) -> DataFrame:
    """The entries of both counters, each with the last logical batch that added to it."""
    entries = _entries(user_counts, area_counts, "click_count", "last_batch")
    return entries.groupBy("hash_key", "field").agg(F.sum("click_count").cast("bigint").alias("value"), F.max("last_batch").alias("last_batch"))


def ad_counter_entries(admitted: DataFrame) -> DataFrame:
    return counter_entries(ad_user_daily_counts(admitted), ad_area_city_daily_counts(admitted))


def top3_entries(top_ads: DataFrame) -> DataFrame:
    """Key-value view of published top ads: one hash per day, areas as fields."""
    return top_ads.select(
        F.concat(F.lit("area:ads:top3:"), F.col("day")).alias("hash_key"),
        F.col("area").alias("field"),
        F.col("top_ads").alias("value"),
    )


def ad_daily_unique_users(clicks: DataFrame) -> DataFrame:
    return clicks.groupBy("day", "ad_id").agg(
        F.count_distinct("user_id").alias("users"), F.count(F.lit(1)).alias("clicks")
    )


def ad_clicks_deduplicated(clicks: DataFrame) -> DataFrame:
    """One row per distinct (ts, area, city, user_id, ad_id), the copy with the smallest offset."""
    keys = ["ts", "area", "city", "user_id", "ad_id"]
    first = clicks.groupBy(*keys).agg(F.min_by(F.struct(*CLICK_COLUMNS), F.col("log_offset")).alias("c"))
    return first.select(*[F.col(f"c.{c}").alias(c) for c in CLICK_COLUMNS])


def ad_late_click_counts(clicks_b: DataFrame) -> DataFrame:
    """Per click day: clicks, clicks arriving on a later UTC day, largest delay in whole seconds."""
    delay_ms = F.unix_millis("arrival_ts") - F.unix_millis("ts")
    return clicks_b.groupBy("day").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(utc_day(F.col("arrival_ts")) > F.col("day")).alias("late_clicks"),
        F.max(F.call_function("div", delay_ms, F.lit(1000))).cast("bigint").alias("max_delay_seconds"),
    )


def ad_unmapped_locations(clicks: DataFrame, cities: DataFrame) -> DataFrame:
    """Clicks whose (area, city) text matches no known city exactly, counted per pair.

    Clicks are first counted per (area, city) text, so only the distinct
    pairs meet the city table.
    """
    per_pair = clicks.groupBy("area", "city").agg(F.count(F.lit(1)).alias("clicks"))
    known = cities.select("area", F.col("city_name").alias("city")).distinct()
    return per_pair.join(known, ["area", "city"], "left_anti")


def ad_batch_sizes(records: DataFrame) -> DataFrame:
    """Per logical batch: records, clicks, rejects and the largest arrival lag of its clicks."""
    parsed = with_reason(records).withColumn("batch_id", logical_batch())
    ms = F.get(F.split(F.col("value"), ",", -1), 0).cast("bigint")
    lag = F.when(F.col("reason").isNull(), F.unix_millis("arrival_ts") - ms)
    return parsed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("reason").isNull()).alias("clicks"),
        F.count_if(F.col("reason").isNotNull()).alias("rejects"),
        F.max(lag).alias("max_lag_ms"),
    )


HOUR_MS = 3_600_000
BATCHES_PER_DAY = 86_400_000 // 5000


def batch_watermarks(newest: DataFrame, delay_ms: int = 2 * HOUR_MS, prior_max_ms: int | None = None) -> DataFrame:
    """(batch_id, m, before, wm) for each logical batch of ``newest`` (batch_id, m: its largest click time).

    ``before`` is the largest click time of all earlier batches (and
    ``prior_max_ms``, the largest seen before these), and the watermark ``wm``
    lies ``delay_ms`` behind it.  The running maximum is taken within each day
    of batches and then across days, over per-batch maxima only.
    """
    per_batch = newest.withColumn("_bd", F.call_function("div", F.col("batch_id"), F.lit(BATCHES_PER_DAY)))
    within = Window.partitionBy("_bd").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    per_batch = per_batch.withColumn("_prev_in_day", F.max("m").over(within))
    per_day = per_batch.groupBy("_bd").agg(F.max("m").alias("dm"))
    across = Window.orderBy("_bd").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.withColumn("_prev_days", F.max("dm").over(across))
    before = F.greatest("_prev_in_day", "_prev_days", F.lit(prior_max_ms).cast("bigint"))
    marks = per_batch.join(per_day.select("_bd", "_prev_days"), "_bd").select("batch_id", "m", before.alias("before"))
    return marks.withColumn("wm", F.col("before") - F.lit(delay_ms))


def watermark_kept(clicks_b: DataFrame, marks: DataFrame) -> DataFrame:
    """Clicks whose hour is still open when their batch arrives, with their hour start ``_start`` in epoch ms.

    Clicks whose time does not fit in a timestamp belong to no hour.
    """
    ms = F.unix_millis("ts")
    return (
        clicks_b.where("ts is not null")
        .join(marks.select("batch_id", "wm"), "batch_id")
        .withColumn("_start", ms - F.pmod(ms, F.lit(HOUR_MS)))
        .where(F.col("wm").isNull() | ((F.col("_start") + F.lit(HOUR_MS)) > F.col("wm")))
    )


def closing_batches(starts: DataFrame, marks: DataFrame) -> DataFrame:
    """(_start, emit_batch): the first batch whose watermark has reached the end of each hour, null if none has.

    Batches are first reduced to one for each hour that the watermark passes,
    so the running minimum goes over hours and not over batches.
    """
    passed = F.col("wm") - F.pmod("wm", F.lit(HOUR_MS)) - F.lit(HOUR_MS)
    steps = marks.where("wm is not null").groupBy(passed.alias("_start")).agg(F.min("batch_id").alias("_first"))
    both = starts.select("_start").distinct().unionByName(steps, allowMissingColumns=True)
    this_or_later = Window.orderBy(F.col("_start").desc())  # includes all rows of the same hour
    return both.select("_start", F.min("_first").over(this_or_later).alias("emit_batch")).distinct()


def hourly_windows(counts: DataFrame, *extra: str) -> DataFrame:
    """``_start, ad_id, click_count`` as window_start, window_end, ad_id, click_count, and ``extra`` columns."""
    return counts.select(
        F.timestamp_millis("_start").alias("window_start"),
        F.timestamp_millis(F.col("_start") + F.lit(HOUR_MS)).alias("window_end"),
        "ad_id",
        F.col("click_count").cast("bigint").alias("click_count"),
        *extra,
    )


def ad_hourly_counts_watermarked(clicks_b: DataFrame, delay_ms: int = 2 * HOUR_MS) -> DataFrame:
    """Clicks per ad and UTC hour, dropping clicks whose hour closed before their batch arrived."""
    newest = clicks_b.groupBy("batch_id").agg(F.max(F.unix_millis("ts")).alias("m"))
    kept = watermark_kept(clicks_b, batch_watermarks(newest, delay_ms))
    return hourly_windows(kept.groupBy("_start", "ad_id").agg(F.count(F.lit(1)).alias("click_count")))


def ad_click_bursts(clicks: DataFrame, min_clicks: int = 20) -> DataFrame:
    """Users clicking one ad at least ``min_clicks`` times within one UTC hour.

    An early signal of click fraud, before the daily ban threshold is
    reached.  Columns: user_id, ad_id, hour_start, clicks.
    """
    ms = F.unix_millis("ts")
    start = ms - F.pmod(ms, F.lit(HOUR_MS))
    return (
        clicks.where(F.col("ts").isNotNull())
        .groupBy("user_id", "ad_id", start.alias("_start"))
        .agg(F.count(F.lit(1)).alias("clicks"))
        .where(F.col("clicks") >= min_clicks)
        .select("user_id", "ad_id", F.timestamp_millis("_start").alias("hour_start"), "clicks")
    )


def ad_billing_statement(clicks_b: DataFrame, threshold: int = BAN_THRESHOLD) -> DataFrame:
    """Per day and ad: the clicks received, and how many of them were re-sent, blocked or billable.

    A click is re-sent if the same click came with a smaller offset, else
    blocked if its user was banned by then, else billable.  ``users`` counts the
    users of billable clicks.  Equal clicks are counted together before the
    shuffle, as only the first of them can be anything but re-sent.  Clicks whose
    time does not fit in a timestamp have no day and share a row for each ad.
    """
    keys = ["ts", "day", "area", "city", "user_id", "ad_id"]
    sent = clicks_b.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), F.min_by("batch_id", "log_offset").alias("batch_id"))
    sent = sent.join(ad_ban_batches(clicks_b, threshold).select("user_id", "ban_batch"), "user_id", "left")
    blocked = F.coalesce(F.col("batch_id") > F.col("ban_batch"), F.lit(False))
    return sent.groupBy("day", "ad_id").agg(
        F.sum("copies").alias("received"),
        F.sum(F.col("copies") - 1).alias("resent"),
        F.count_if(blocked).alias("blocked"),
        F.count_if(~blocked).alias("billable"),
        F.count_distinct(F.when(~blocked, F.col("user_id"))).alias("users"),
    )
