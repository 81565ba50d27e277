"""Physical plan checks: JVM-side expressions, pushed filters, pruned columns, early top-N cuts."""

import pytest

from shoplens.plans import reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    n for n in dir(reports)
    if not n.startswith("_") and callable(getattr(reports, n)) and getattr(getattr(reports, n), "__module__", "") == reports.__name__
    and n not in {"page_transition_stationary", "session_purchase_propensity", "user_category_segments",
                  "product_recommendations", "cohort_actions_full_filters"}
]


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_plan(spark, sf001, name):
    text = plan(getattr(reports, name)(spark, sf001))
    assert "EvalPython" not in text and "FlatMapGroupsInPandas" not in text


def test_cohort_bounds_reach_the_scan(spark, sf001):
    text = plan(reports.cohort_actions(spark, sf001))
    assert "GreaterThanOrEqual(date,2024-06-03)" in text and "LessThanOrEqual(date,2024-06-27)" in text
    assert "GreaterThanOrEqual(age,22)" in text and "LessThanOrEqual(age,50)" in text


def test_area_report_reads_only_needed_columns(spark, sf001):
    text = plan(reports.area_top3_products(spark, sf001))
    assert "ReadSchema: struct<click_product_id:bigint,city_id:bigint>" in text


@pytest.mark.parametrize("name", ["area_top3_products", "category_top_sessions", "search_keyword_top_by_area", "ad_area_top3"])
def test_top_n_is_cut_before_the_shuffle(spark, sf001, name):
    text = plan(getattr(reports, name)(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_global_top_n_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan(reports.category_top10(spark, sf001))
