"""Streaming jobs over a data folder's ``ads_log``, read as a stream.

Each function runs its streaming query over the landed topic until all
available records are processed, in a fresh folder under the session's
checkpoint folder, and returns the resulting table.  The same jobs run
continuously against Kafka through ``shoplens.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.operators import ads
from shoplens.sources.tables import table_path
from shoplens.sources.workspace import new_work_dir
from shoplens.streaming import feeds
from shoplens.streaming.ad_job import AREA_COUNTS, USER_COUNTS, AdClickJob
from shoplens.streaming.sources import ads_file_stream


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads_file_stream(spark, table_path(data_dir, "ads_log"))


def run_ad_job(spark: SparkSession, data_dir: str, **options) -> AdClickJob:
    job = AdClickJob(new_work_dir(spark, "ad-click-stream"), **options)
    job.run_available(_topic(spark, data_dir))
    return job


def ad_click_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final published top ads of the real-time ad job (admitted clicks only)."""
    return run_ad_job(spark, data_dir).published(spark)


def ad_area_top3_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published top ads as hash entries: ``area:ads:top3:<day>`` -> area -> JSON."""
    return run_ad_job(spark, data_dir).top3_entries(spark)


def ingest_ads_log(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "ads-landing")
    feeds.run_to_end(feeds.land_topic(_topic(spark, data_dir), f"{root}/table", f"{root}/_checkpoint"))
    return feeds.landed_summary(spark, f"{root}/table")


def ad_clicks_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "ad-clicks-parsed")
    feeds.run_to_end(feeds.parse_stream(_topic(spark, data_dir), root))
    return feeds.parsed_clicks(spark, root)


def ad_user_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ["user_id", "day", "ad_id"]
    root = new_work_dir(spark, "ad-user-daily-counts")
    feeds.run_to_end(feeds.running_counter(_topic(spark, data_dir), keys, root))
    return feeds.counter_table(spark, root, USER_COUNTS, keys)


def ad_area_city_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    keys = ["day", "area", "city", "ad_id"]
    root = new_work_dir(spark, "ad-area-city-daily-counts")
    feeds.run_to_end(feeds.running_counter(_topic(spark, data_dir), keys, root))
    return feeds.counter_table(spark, root, AREA_COUNTS, keys)


def ad_daily_unique_users_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming estimate of distinct users per day and ad.

    The state holds a mergeable HyperLogLog sketch per (day, ad); small
    groups stay in the sketch's exact list mode, larger ones are estimated
    with about 0.8% relative error (lgConfigK 14).
    """
    from pyspark.sql import types as T

    keys = ["day", "ad_id"]
    root = new_work_dir(spark, "ad-daily-unique-users")
    sketch = {"sketch": F.hll_sketch_agg("user_id", 14)}
    feeds.run_to_end(feeds.running_counter(_topic(spark, data_dir), keys, root, sketch))
    schema = T.StructType(
        [T.StructField("day", T.StringType()), T.StructField("ad_id", T.StringType()), T.StructField("sketch", T.BinaryType())]
    )
    return feeds.counter_table(spark, root, schema, keys).select(
        *keys, F.hll_sketch_estimate("sketch").cast("bigint").alias("users")
    )


def ad_clicks_deduplicated_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "ad-clicks-dedup")
    feeds.run_to_end(feeds.dedup_stream(_topic(spark, data_dir), root))
    return feeds.deduplicated(spark, root)


def ad_hourly_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly clicks per ad from the watermarked stream: emitted hours plus those still open."""
    root = new_work_dir(spark, "ad-hourly-counts")
    feeds.run_to_end(feeds.hourly_stream(_topic(spark, data_dir), root))
    return feeds.hourly_counts(spark, root)


def ad_hourly_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly clicks per ad with the 5-second batch that closed and emitted each hour (null if still open)."""
    root = new_work_dir(spark, "ad-hourly-stream")
    feeds.run_to_end(feeds.hourly_stream(_topic(spark, data_dir), root))
    return feeds.emitted_hours(spark, root)


def ad_click_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table of records that could not be parsed, as the parsing stream writes it."""
    root = new_work_dir(spark, "ad-click-rejects")
    feeds.run_to_end(feeds.parse_stream(_topic(spark, data_dir), root))
    return feeds.parsed_rejects(spark, root)


def ad_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users that the real-time job has added to its blacklist."""
    return run_ad_job(spark, data_dir, outputs=()).blacklist(spark).select("user_id").distinct()


def ad_clicks_admitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clicks that the real-time job let through; each micro-batch reads the blacklist anew."""
    return run_ad_job(spark, data_dir, outputs=("admitted",)).admitted(spark)


def ad_counter_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both counters of the real-time job as key-value entries."""
    return run_ad_job(spark, data_dir).counter_entries(spark)


def ad_area_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ads per day and area over all clicks, republished wherever a batch changes them."""
    root = new_work_dir(spark, "ad-area-top3")
    feeds.run_to_end(feeds.publish_stream(_topic(spark, data_dir), root))
    return feeds.published_ads(spark, root)


def ad_click_stream_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the real-time job publishes in each 5-second batch."""
    return run_ad_job(spark, data_dir, outputs=("publications",)).publications(spark)
