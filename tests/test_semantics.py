"""Small hand-built cases for the exact rules of the reports."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.operators import ads, categories, pages, sessions
from shoplens.sources.schemas import ADS_LOG, USER_VISIT_ACTION


def action(session="s1", page=1, time="2024-06-01 10:00:00", click_cat=-1, click_prod=-1,
           order_cats=None, pay_cats=None, city=1, user=1, date=None, keyword=None):
    return (date or time[:10], user, session, page, time, keyword, click_cat, click_prod,
            order_cats, None, pay_cats, None, city)


def actions_df(spark, rows):
    return spark.createDataFrame(rows, USER_VISIT_ACTION)


def test_click_wins_over_order_and_tokens_are_not_trimmed(spark):
    rows = [
        action(click_cat=1, order_cats="2"),
        action(order_cats="1,2", pay_cats="3"),
        action(order_cats="2,2,"),
        action(pay_cats="3"),
        action(),
        action(order_cats=" 7,7"),
    ]
    got = {r[0]: tuple(r[1:]) for r in categories.category_action_counts(actions_df(spark, rows)).collect()}
    assert got == {"1": (1, 1, 0), "2": (0, 3, 0), "3": (0, 0, 1), " 7": (0, 1, 0), "7": (0, 1, 0)}


def test_top10_ties_break_by_id_text(spark):
    rows = [action(click_cat=2), action(click_cat=10)]
    top = categories.category_top10(actions_df(spark, rows), n=1).collect()
    assert [r.category_id for r in top] == ["10"]


def test_top_category_without_clicks_has_no_sessions(spark):
    rows = [action(order_cats="5"), action(order_cats="5"), action(session="s2", click_cat=3)]
    df = actions_df(spark, rows)
    top = categories.category_top10(df)
    got = {(r.category_id, r.session_id) for r in categories.category_top_sessions(df, top).collect()}
    assert got == {("3", "s2")}


def test_jumps_are_formed_before_the_page_filter(spark):
    def session(name, pages_):
        return [action(session=name, page=p, time=f"2024-06-01 10:00:{i:02d}") for i, p in enumerate(pages_)]

    rows = session("a", [1, 2, 3]) + session("b", [1, 9, 2]) + session("c", [2, 1]) + session("d", [1])
    got = {r.page_jump: r.conversion_rate for r in pages.page_conversion(actions_df(spark, rows), [1, 2, 3, 4]).collect()}
    assert got == {"1->2": "25.00%", "2->3": "33.33%"}


def test_small_rate_has_no_leading_zero(spark):
    rows = [action(session="a", page=1, time="2024-06-01 10:00:00"), action(session="a", page=2, time="2024-06-01 10:00:01")]
    rows += [action(session=f"x{i}", page=1) for i in range(199)]
    got = pages.page_conversion(actions_df(spark, rows), [1, 2]).collect()
    assert [(r.jump_count, r.visit_count, r.conversion_rate) for r in got] == [(1, 200, ".50%")]


def records(spark, values, arrival="2024-06-01 00:00:00"):
    import datetime as dt

    base = dt.datetime.fromisoformat(arrival)
    rows = [(i, 0, base + dt.timedelta(seconds=t), v) for i, (t, v) in enumerate(values)]
    return spark.createDataFrame(rows, ADS_LOG)


def test_parsing_and_rejects(spark):
    # Made-up feed lines covering each rule.
    recs = records(spark, [(0, "0,N,A,u1,1"), (0, "0,N,A,u1,1,x"), (0, "x,N,A,u1,1"), (0, "0,N,A"), (0, None),
                           (0, ""), (0, " 5,N,A,u1,1"), (0, "1717200000000, N ,A ,u1,ad")])
    clicks = ads.ad_clicks_parsed(recs).orderBy("log_offset").collect()
    assert [(c.day, c.area, c.city, c.user_id, c.ad_id) for c in clicks] == [
        ("1970-01-01", "N", "A", "u1", "1"), ("1970-01-01", "N", "A", "u1", "1"), ("2024-06-01", " N ", "A ", "u1", "ad")]
    rejects = {r.log_offset: r.reason for r in ads.ad_click_rejects(recs).collect()}
    assert rejects == {2: "bad_ts", 3: "too_few_fields", 4: "null", 5: "too_few_fields", 6: "bad_ts"}


def test_default_threshold_counts_one_ad_and_day(spark):
    lines = [(0, "1717200000000,N,A,u1,1")] * 100 + [(0, "1717200000000,N,A,u2,1")] * 99 + [(0, "1717200000000,N,A,u2,2")] * 99
    clicks = ads.ad_clicks_parsed(records(spark, lines))
    assert [r.user_id for r in ads.ad_blacklist(ads.ad_user_daily_counts(clicks)).collect()] == ["u1"]


def test_ban_timing_admits_the_crossing_batch(spark):
    day1, day2 = "1717200000000", "1717286400000"
    lines = (
        [(0, f"{day1},N,A,u1,1")] * 2 + [(0, f"{day1},N,A,u2,1")] * 2 + [(0, f"{day1},N,A,u2,2")] * 2
        + [(5, f"{day1},N,A,u1,1")] * 2
        + [(10, f"{day2},N,A,u1,2"), (10, f"{day2},N,A,u2,1")]
    )
    cb = ads.clicks_with_batch(records(spark, lines))
    bans = ads.ad_ban_batches(cb, threshold=3).collect()
    first = cb.select(F.min("batch_id")).first()[0]
    assert [(b.user_id, b.ban_batch - first, b.max_count) for b in bans] == [("u1", 1, 4)]
    assert ads.ad_clicks_admitted(cb, threshold=3).count() == 9


def test_top_ads_json(spark):
    rows = [("d", "N", "2", 9), ("d", "N", "1", 3), ("d", "N", "4", 3), ("d", "N", "5", 3)]
    df = spark.createDataFrame(rows, "day string, area string, ad_id string, click_count bigint")
    assert ads.top_ads_json(df).first().top_ads == '[{"2":9},{"1":3},{"4":3}]'


def _random_sessions(seed=7):
    rnd = random.Random(seed)
    rows = []
    for s in range(40):
        n = rnd.choice([1, 2, 3, 5, 30])
        hour = rnd.randrange(0, 20)
        for i in range(n):
            # Hours often hold a single row so pairs and triples cross several hour boundaries.
            h = hour + (i // rnd.choice([1, 1, 2, 4]))
            t = f"2024-06-0{1 + h // 24} {h % 24:02d}:{rnd.randrange(0, 3):02d}:{rnd.randrange(0, 2):02d}"
            rows.append(action(session=f"s{s}", page=rnd.randrange(1, 6), time=t))
    return rows


def _brute(rows, k):
    by_session = {}
    for r in rows:
        by_session.setdefault(r[2], []).append((r[4], r[3]))
    out = {}
    for seq in by_session.values():
        pages_ = [p for _, p in sorted(seq)]
        for i in range(len(pages_) - k + 1):
            key = tuple(pages_[i:i + k])
            out[key] = out.get(key, 0) + 1
    return out


def test_pairs_and_triples_across_hours_match_brute_force(spark):
    rows = _random_sessions()
    df = actions_df(spark, rows)
    pairs = {(r.from_page, r.to_page): r.jump_count for r in sessions.page_transition_counts(df).collect()}
    assert pairs == _brute(rows, 2)
    triples = (
        sessions.page_triples(df).groupBy("page_1", "page_2", "page_3").count().collect()
    )
    assert {(r.page_1, r.page_2, r.page_3): r["count"] for r in triples} == _brute(rows, 3)
    paths = {r.session_id: list(r.pages) for r in sessions.session_page_paths(df).collect()}
    for sid in paths:
        assert paths[sid] == [p for _, p in sorted((r[4], r[3]) for r in rows if r[2] == sid)]


def test_stationary_shares_match_a_direct_solve(spark):
    edges = [(1, 2, 5), (2, 1, 1), (2, 3, 4), (3, 3, 2), (3, 1, 1), (4, 1, 3)]
    n_pages = [1, 2, 3, 4, 5]
    edges.append((5, 5, 0))  # page 5 appears but has no moves out.
    df = spark.createDataFrame(edges, "from_page bigint, to_page bigint, jump_count bigint")
    got = {r.page_id: r.share for r in pages.page_transition_stationary(df).collect()}
    idx = {p: i for i, p in enumerate(n_pages)}
    n = len(n_pages)
    P = np.zeros((n, n))
    for a, b, c in edges:
        P[idx[a], idx[b]] += c
    for i in range(n):
        P[i] = P[i] / P[i].sum() if P[i].sum() else np.full(n, 1.0 / n)
    G = 0.85 * P + 0.15 / n
    w, v = np.linalg.eig(G.T)
    x = np.real(v[:, np.argmin(abs(w - 1))])
    x = x / x.sum()
    for p in n_pages:
        assert got[p] == pytest.approx(x[idx[p]], rel=1e-6)


@pytest.mark.parametrize(
    "cities, remark",
    [
        (["A"] * 5 + ["B"] * 3 + ["C"] * 2, "A:50.00%, B:30.00%, 其他:20.00%"),
        (["A"], "A:100.00%, 其他:0.00%"),
        (["A"] * 31 + ["B"], "A:96.88%, B:3.12%, 其他:0.00%"),
    ],
)
def test_city_remark_sql_function(spark, cities, remark):
    from shoplens.functions.shares import register_city_remark

    register_city_remark(spark)
    df = spark.createDataFrame([(c,) for c in cities], "city string")
    df.createOrReplaceTempView("remark_cities")
    assert spark.sql("SELECT city_remark(collect_list(city)) AS r FROM remark_cities").first().r == remark
