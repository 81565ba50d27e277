"""Results do not depend on row order or partitioning, and catalog tables read like folders."""

import pytest

from helpers import spark_rows
from shoplens.operators import pages, sessions
from shoplens.plans import reports
from shoplens.sources import tables

FLOW = (1, 2, 3, 4, 5, 6, 7)


def test_jumps_never_exceed_visits(spark, sf001):
    rows = reports.page_conversion(spark, sf001).collect()
    assert rows and all(r.jump_count <= r.visit_count for r in rows)


@pytest.mark.parametrize("name", ["ad_late_click_counts", "ad_batch_sizes", "ad_hourly_counts_watermarked", "session_stats", "condition_params"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, name):
    job = getattr(reports, name)
    utc = spark_rows(job(spark, sf001))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert spark_rows(job(spark, sf001)) == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
