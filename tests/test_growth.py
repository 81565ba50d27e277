"""Jobs over long action logs: no task holds more because the log is longer, and actions are read once."""

import pytest

from shoplens.functions import actions as reading
from shoplens.operators import quality, sessions, set_reports
from shoplens.sources.schemas import  USER_VISIT_ACTION


@pytest.fixture
def log(spark):
    """Made-up actions: searches, clicks, orders and payments of 40 sessions over two days, each row twice."""
    rows = []
    for i in range(400):
        session, step = i % 40, i // 40
        day, kind = f"2024-06-{1 + (step > 7) + 20 * (session > 25):02}", (session + step * step) % 4
        ids = ["1,2" if kind == k else None for k in (1, 1, 2, 2)]
        rows.append((day, session % 9, f"s{session}", step, f"{day} 1{step}:00:00", "tea" if kind == 3 else None, -1 if kind else 7, -1 if kind else 5, *ids, 1))
    return spark.createDataFrame(rows * 2, USER_VISIT_ACTION)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [reading.distinct_actions, quality.duplicate_action_rows])
def test_longer_logs_are_dealt_to_more_tasks(log, monkeypatch, job):
    want = sorted(job(log).collect())
    monkeypatch.setattr(reading, "ROWS_PER_TASK", 50)
    assert ", 17), REPARTITION_BY_NUM" in plan(job(log))
    assert sorted(job(log).collect()) == want


def test_funnel_sorts_no_single_actions(log):
    funnel = sessions.daily_session_funnel(log)
    assert "partial_min(action_time" not in plan(funnel)
    assert sum(r.sessions for r in funnel.collect()) == 40
    assert {r.date for r in funnel.collect()} == {"2024-06-01", "2024-06-21"}


def test_hours_of_sessions_are_linked_without_another_sort(log):
    assert "SortAggregate" not in plan(sessions.page_pairs(log))


def test_sets_that_select_the_same_actions_share_a_cohort(spark):
    sets = spark.createDataFrame([(1, None, ["a"]), (2, None, ["a"]), (3, 20, ["a"]), (4, None, [])], "condition_id long, start_age int, city array<string>")
    assert {tuple(r) for r in set_reports.shared_cohorts(sets).collect()} == {(1, 1), (2, 1), (3, 3), (4, 4)}
