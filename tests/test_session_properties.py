"""Property check: hour-split session ordering equals a whole-session walk on random sessions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplens.operators import sessions
from shoplens.sources.schemas import USER_VISIT_ACTION

# Rows of made-up sessions: (session, hour, minute, second, page); few distinct
# seconds so equal times (ties broken by page) are common.
ROW = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.integers(0, 5),
    st.integers(0, 1),
    st.integers(0, 1),
    st.integers(1, 4),
)


def _rows(raw):
    return [
        (f"2024-06-0{1 + h // 24}", 1, s, p, f"2024-06-0{1 + h // 24} {h % 24:02d}:{m:02d}:{sec:02d}",
         None, -1, -1, None, None, None, None, 1)
        for s, h, m, sec, p in raw
    ]


def _walk(rows, k):
    by_session = {}
    for r in rows:
        by_session.setdefault(r[2], []).append((r[4], r[3]))
    out = {}
    for seq in by_session.values():
        pages = [p for _, p in sorted(seq)]
        for i in range(len(pages) - k + 1):
            out[tuple(pages[i:i + k])] = out.get(tuple(pages[i:i + k]), 0) + 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(ROW, min_size=1, max_size=25))
def test_pairs_triples_and_positions_match_a_walk(spark, raw):
    rows = _rows(raw)
    df = spark.createDataFrame(rows, USER_VISIT_ACTION)
    pairs = {(r.from_page, r.to_page): r.jump_count for r in sessions.page_transition_counts(df).collect()}
    assert pairs == _walk(rows, 2)
    triples = sessions.page_triples(df).groupBy("page_1", "page_2", "page_3").count().collect()
    assert {(r.page_1, r.page_2, r.page_3): r["count"] for r in triples} == _walk(rows, 3)
    positions = sessions.session_positions(df).collect()
    for sid in {r[2] for r in rows}:
        got = sorted((r.seq, r.action_time, r.page_id) for r in positions if r.session_id == sid)
        ordered = sorted((r[4], r[3]) for r in rows if r[2] == sid)
        assert [g[0] for g in got] == list(range(1, len(ordered) + 1))
        assert [(g[1], g[2]) for g in got] == ordered
