"""The ad topic as folders of several files, and with click times at the ends of what is allowed."""

import pytest
from helpers import spark_rows

from shoplens.plans import realtime, reports
from shoplens.sources import tables

STREAMS = [
    realtime.ad_clicks_parsed,
    realtime.ad_user_daily_counts,
    realtime.ad_area_city_daily_counts,
    realtime.ad_daily_unique_users_approx,
    realtime.ad_clicks_deduplicated_stream,
    realtime.ad_hourly_counts_watermarked,
    realtime.ad_click_stream,
    realtime.ad_area_top3_entries,
    realtime.ingest_ads_log,
]
#: made up for these tests: times that fit in no timestamp, and one long before the log
FAR_TIMES = ["999999999999999999", "-999999999999999999", "-86400001"]


@pytest.fixture(scope="module")
def far_times(spark, data_root, tmp_path_factory):
    """A data folder whose ads_log is a folder of three files and holds far click times."""
    root = str(tmp_path_factory.mktemp("far-times"))
    log = tables.ads_log(spark, f"{data_root}/sf0.001")
    more = spark.createDataFrame([(10**9 + i, f"{t},North,City,5,9") for i, t in enumerate(FAR_TIMES)], "log_offset long, value string")
    more = more.selectExpr("log_offset", "1 as partition_id", "timestamp '2024-06-20 10:00:00' as arrival_ts", "value")
    log.unionByName(more).repartition(3).write.parquet(f"{root}/ads_log.parquet")
    tables.cities(spark, f"{data_root}/sf0.001").write.parquet(f"{root}/city_info.parquet")
    return root


@pytest.mark.parametrize("stream", STREAMS)
def test_folder_gives_the_rows_of_a_single_file(spark, data_root, tmp_path, stream):
    log = tables.ads_log(spark, f"{data_root}/sf0.001")
    log.repartition(3).write.parquet(f"{tmp_path}/ads_log.parquet")
    rows = spark_rows(stream(spark, str(tmp_path)))
    assert rows and rows == spark_rows(stream(spark, f"{data_root}/sf0.001"))


def test_far_click_times_are_clicks(spark, far_times):
    clicks = realtime.ad_clicks_parsed(spark, far_times)
    assert {r.day for r in clicks.where("user_id = '5' and ad_id = '9' and area = 'North'").collect()} == {None, "1969-12-30"}
    assert clicks.count() + realtime.ad_click_rejects(spark, far_times).count() == tables.ads_log(spark, far_times).count()


@pytest.mark.parametrize(
    "job",
    [*STREAMS, realtime.ad_blacklist, realtime.ad_counter_entries, realtime.ad_area_top3]
    + [getattr(reports, n) for n in ("ad_area_daily_counts", "ad_area_city_share", "ad_blacklist_by_day", "ad_ban_batches", "ad_clicks_admitted", "ad_daily_unique_users", "ad_late_click_counts", "ad_click_forecast")],
)
def test_far_click_times_stop_no_job(spark, far_times, job):
    assert job(spark, far_times).count() >= 0
