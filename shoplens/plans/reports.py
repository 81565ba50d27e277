"""Batch report jobs over a data folder, with the standard report parameters.

Each function reads the tables it needs from ``data_dir`` and returns a lazy
DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.operators import ads, areas, attribution, baskets, categories, cohort, occupancy, pages, payments, profiles, quality, searches, sessions, sketches, users
from shoplens.operators.cohort import ReportParams
from shoplens.sources import tables

# The standard monthly report: actions logged 3 to 27 June 2024 by users aged
# 22 to 50, along the landing flow of pages 1 to 7.
STANDARD_PARAMS = ReportParams(
    start_date="2024-06-03",
    end_date="2024-06-27",
    start_age=22,
    end_age=50,
    target_page_flow=(1, 2, 3, 4, 5, 6, 7),
)

# The parameter set the offline report runs with.
REPORT_CONDITION_ID = 101


def _cohort(spark: SparkSession, data_dir: str, params: ReportParams = STANDARD_PARAMS) -> DataFrame:
    return cohort.cohort_actions(tables.actions(spark, data_dir), tables.users(spark, data_dir), params)


def cohort_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cohort(spark, data_dir)


def cohort_actions_full_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    sets = tables.task_conditions(spark, data_dir)
    return cohort.cohort_actions_by_condition(tables.actions(spark, data_dir), tables.users(spark, data_dir), sets)


def condition_params(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohort.condition_params(tables.task_conditions(spark, data_dir))


def ad_payment_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = ads.ad_clicks_parsed(tables.ads_log(spark, data_dir))
    return attribution.ad_payment_attribution(clicks, tables.actions(spark, data_dir))


def search_click_through(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches.search_click_through(tables.actions(spark, data_dir))


def products_ordered_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.products_ordered_together(tables.actions(spark, data_dir))


def unpaid_order_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.unpaid_order_products(tables.actions(spark, data_dir))


def purchase_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.purchase_delays(tables.actions(spark, data_dir))


def payment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return payments.payment_cube(tables.actions(spark, data_dir), tables.cities(spark, data_dir))


def peak_open_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return occupancy.peak_open_sessions(tables.actions(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks = ads.ad_clicks_parsed(tables.ads_log(spark, data_dir))
    return profiles.user_profiles(tables.users(spark, data_dir), tables.actions(spark, data_dir), clicks)


def ad_billing_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_billing_statement(ads.clicks_with_batch(tables.ads_log(spark, data_dir)))


def category_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_action_counts(_cohort(spark, data_dir))


def category_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_top10(_cohort(spark, data_dir))


def category_top_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    c = _cohort(spark, data_dir)
    return categories.category_top_sessions(c, categories.category_top10(c))


def category_session_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_session_click_counts(_cohort(spark, data_dir))


def category_funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_funnel_rates(categories.category_action_counts(_cohort(spark, data_dir)))


def session_exit_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_exit_pages(tables.actions(spark, data_dir))


def category_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.category_daily_counts(tables.actions(spark, data_dir))


def product_action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.product_action_counts(tables.actions(spark, data_dir))


def product_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    return categories.product_top10(tables.actions(spark, data_dir), tables.products(spark, data_dir))


def page_visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_visit_counts(_cohort(spark, data_dir), STANDARD_PARAMS.target_page_flow)


def page_jump_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_jump_counts(_cohort(spark, data_dir), STANDARD_PARAMS.target_page_flow)


def page_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_conversion(_cohort(spark, data_dir), STANDARD_PARAMS.target_page_flow)


def page_conversion_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_conversion(_cohort(spark, data_dir), STANDARD_PARAMS.target_page_flow, by_date=True)


def page_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.page_transition_counts(tables.actions(spark, data_dir))


def page_transition_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.page_transition_rates(tables.actions(spark, data_dir))


def page_transition_stationary(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.sources.workspace import checkpoint_root

    checkpoint_root(spark)
    return pages.page_transition_stationary(sessions.page_transition_counts(tables.actions(spark, data_dir)))


def top_page_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.top_page_triples(tables.actions(spark, data_dir))


def session_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_page_paths(tables.actions(spark, data_dir))


def session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_stats(tables.actions(spark, data_dir))


def session_length_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_length_quantiles(sessions.session_stats(tables.actions(spark, data_dir)))


def session_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_sample(tables.actions(spark, data_dir), rate=0.01, seed=42)


def daily_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.daily_session_funnel(tables.actions(spark, data_dir))


def area_product_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.area_product_clicks(tables.actions(spark, data_dir), tables.cities(spark, data_dir))


def area_product_city_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.area_product_city_share(tables.actions(spark, data_dir), tables.cities(spark, data_dir))


def area_top3_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.area_top3_products(tables.actions(spark, data_dir), tables.cities(spark, data_dir))


def area_top3_products_named(spark: SparkSession, data_dir: str) -> DataFrame:
    top3 = areas.area_top3_products(tables.actions(spark, data_dir), tables.cities(spark, data_dir))
    return areas.area_top3_products_named(top3, tables.products(spark, data_dir))


def area_top3_products_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.area_top3_products_daily(tables.actions(spark, data_dir), tables.cities(spark, data_dir))


def area_category_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.area_category_top3(tables.actions(spark, data_dir), tables.cities(spark, data_dir))


def area_channel_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return areas.area_channel_clicks(
        tables.actions(spark, data_dir), tables.cities(spark, data_dir), tables.products(spark, data_dir)
    )


def search_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches.search_keyword_counts(tables.actions(spark, data_dir))


def search_keyword_top_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    return searches.search_keyword_top_by_area(tables.actions(spark, data_dir), tables.cities(spark, data_dir))


def active_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.active_users_daily(tables.actions(spark, data_dir))


def active_users_daily_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.active_users_daily_approx(tables.actions(spark, data_dir))


def page_unique_sessions_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.page_unique_sessions_approx(tables.actions(spark, data_dir))


def category_click_heavy_hitters_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.category_click_heavy_hitters(tables.actions(spark, data_dir))


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_daily_activity(tables.actions(spark, data_dir))


def daily_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.daily_new_users(tables.actions(spark, data_dir))


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_retention(tables.actions(spark, data_dir))


def cohort_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.cohort_user_profile(_cohort(spark, data_dir), tables.users(spark, data_dir))


def action_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.action_reference_check(
        tables.actions(spark, data_dir),
        tables.users(spark, data_dir),
        tables.products(spark, data_dir),
        tables.cities(spark, data_dir),
    )


def duplicate_action_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_action_rows(tables.actions(spark, data_dir))


# Ad feed, computed over the whole landed topic.


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.ads_log(spark, data_dir)


def _clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_clicks_parsed(_records(spark, data_dir))


def _clicks_b(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.clicks_with_batch(_records(spark, data_dir))


def ad_click_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_click_rejects(_records(spark, data_dir))


def ad_area_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_area_daily_counts(ads.ad_area_city_daily_counts(_clicks(spark, data_dir)))


def ad_area_top3(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_area_top3(_clicks(spark, data_dir))


def ad_area_city_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_area_city_share(_clicks(spark, data_dir))


def ad_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_blacklist(ads.ad_user_daily_counts(_clicks(spark, data_dir)))


def ad_blacklist_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_blacklist_by_day(ads.ad_user_daily_counts(_clicks(spark, data_dir)))


def ad_ban_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_ban_batches(_clicks_b(spark, data_dir))


def ad_clicks_admitted(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_clicks_admitted(_clicks_b(spark, data_dir))


def ad_counter_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_counter_entries(ads.ad_clicks_admitted(_clicks_b(spark, data_dir)))


def ad_daily_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_daily_unique_users(_clicks(spark, data_dir))


def ad_clicks_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_clicks_deduplicated(_clicks(spark, data_dir))


def ad_late_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_late_click_counts(_clicks_b(spark, data_dir))


def ad_unmapped_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_unmapped_locations(_clicks(spark, data_dir), tables.cities(spark, data_dir))


def ad_batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_batch_sizes(_records(spark, data_dir))


def ad_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_click_bursts(_clicks(spark, data_dir))


def ad_hourly_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    return ads.ad_hourly_counts_watermarked(_clicks_b(spark, data_dir))


# DuckDB SQL stating the results of the jobs above, over views named as the tables.
# Each states the job's result independently of the DataFrame code; the
# tests compare the two.

_COHORT = """cohort AS (
    SELECT v.* FROM user_visit_action v
    WHERE v.date >= '2024-06-03' AND v.date <= '2024-06-27'
      AND v.user_id IN (SELECT user_id FROM user_info WHERE age >= 22 AND age <= 50))"""

COHORT_ACTIONS_SQL = f"WITH {_COHORT} SELECT * FROM cohort"


def _kind_counts_sql(source: str, click: str, order: str, pay: str, id_name: str, extra: str = "") -> str:
    """DuckDB SQL of click/order/pay counts per named id over ``source``."""
    sel = f"{extra}, " if extra else ""
    return f"""named AS (
    SELECT {sel}'click' AS kind, CAST({click} AS VARCHAR) AS {id_name} FROM {source} WHERE {click} <> -1
    UNION ALL
    SELECT {sel}'order', t FROM (SELECT {sel}unnest(string_split({order}, ',')) AS t FROM {source}
        WHERE {click} = -1 AND {order} IS NOT NULL) WHERE t <> ''
    UNION ALL
    SELECT {sel}'pay', t FROM (SELECT {sel}unnest(string_split({pay}, ',')) AS t FROM {source}
        WHERE {click} = -1 AND {order} IS NULL AND {pay} IS NOT NULL) WHERE t <> ''),
counts AS (
    SELECT {sel}{id_name},
        count(*) FILTER (WHERE kind = 'click') AS click_count,
        count(*) FILTER (WHERE kind = 'order') AS order_count,
        count(*) FILTER (WHERE kind = 'pay') AS pay_count
    FROM named GROUP BY ALL)"""


_CATEGORY_COUNTS = _kind_counts_sql("cohort", "click_category_id", "order_category_ids", "pay_category_ids", "category_id")
CATEGORY_ACTION_COUNTS_SQL = f"WITH {_COHORT}, {_CATEGORY_COUNTS} SELECT * FROM counts"
_CATEGORY_TOP10 = """top AS (
    SELECT * FROM counts ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id LIMIT 10)"""
CATEGORY_TOP10_SQL = f"WITH {_COHORT}, {_CATEGORY_COUNTS}, {_CATEGORY_TOP10} SELECT * FROM top"
CATEGORY_SESSION_CLICK_COUNTS_SQL = f"""WITH {_COHORT}
SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS click_count
FROM cohort WHERE click_category_id <> -1 GROUP BY ALL"""
CATEGORY_TOP_SESSIONS_SQL = f"""WITH {_COHORT}, {_CATEGORY_COUNTS}, {_CATEGORY_TOP10},
per_session AS (SELECT CAST(click_category_id AS VARCHAR) AS category_id, session_id, count(*) AS click_count
    FROM cohort WHERE click_category_id <> -1 GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY category_id ORDER BY click_count DESC, session_id) AS rn
    FROM per_session WHERE category_id IN (SELECT category_id FROM top))
SELECT category_id, session_id, click_count FROM ranked WHERE rn <= 10"""
CATEGORY_FUNNEL_RATES_SQL = f"""WITH {_COHORT}, {_CATEGORY_COUNTS}
SELECT *, CASE WHEN click_count > 0 THEN CAST(order_count AS DOUBLE) / click_count END AS orders_per_click,
    CASE WHEN click_count > 0 THEN CAST(pay_count AS DOUBLE) / click_count END AS pays_per_click
FROM counts"""
SESSION_EXIT_PAGES_SQL = """WITH last AS (
    SELECT session_id, arg_max(page_id, (action_time, page_id)) AS page_id FROM user_visit_action GROUP BY session_id),
per AS (SELECT page_id, count(*) AS sessions FROM last GROUP BY page_id)
SELECT page_id, sessions, CAST(sessions AS DOUBLE) / sum(sessions) OVER () AS share FROM per"""
CATEGORY_DAILY_COUNTS_SQL = "WITH " + _kind_counts_sql(
    "user_visit_action", "click_category_id", "order_category_ids", "pay_category_ids", "category_id", "date"
) + " SELECT * FROM counts"
_PRODUCT_COUNTS = _kind_counts_sql("user_visit_action", "click_product_id", "order_product_ids", "pay_product_ids", "product_id")
PRODUCT_ACTION_COUNTS_SQL = f"WITH {_PRODUCT_COUNTS} SELECT * FROM counts"
PRODUCT_TOP10_SQL = f"""WITH {_PRODUCT_COUNTS},
top AS (SELECT * FROM counts ORDER BY click_count DESC, order_count DESC, pay_count DESC, product_id LIMIT 10)
SELECT t.product_id, p.product_name, t.click_count, t.order_count, t.pay_count
FROM top t LEFT JOIN product_info p ON CAST(p.product_id AS VARCHAR) = t.product_id"""

_FLOW_STEP = "to_page = from_page + 1 AND from_page BETWEEN 1 AND 6"
PAGE_VISIT_COUNTS_SQL = f"""WITH {_COHORT}
SELECT page_id, count(*) AS visit_count FROM cohort WHERE page_id BETWEEN 1 AND 7 GROUP BY page_id"""
_PAIRS = """pairs AS (
    SELECT date, page_id AS from_page,
        lead(page_id) OVER (PARTITION BY session_id ORDER BY action_time, page_id) AS to_page
    FROM {src})"""
PAGE_JUMP_COUNTS_SQL = f"""WITH {_COHORT}, {_PAIRS.format(src="cohort")}
SELECT from_page, to_page, count(*) AS jump_count FROM pairs WHERE {_FLOW_STEP} GROUP BY ALL"""


def _rate_sql(num: str, den: str, leading_zero: bool) -> str:
    text = f"printf('%.2f%%', CAST({num} AS DOUBLE) / {den} * 100)"
    return text if leading_zero else f"regexp_replace({text}, '^0\\.', '.')"


PAGE_CONVERSION_SQL = f"""WITH {_COHORT}, {_PAIRS.format(src="cohort")},
jumps AS (SELECT from_page, to_page, count(*) AS jump_count FROM pairs WHERE {_FLOW_STEP} GROUP BY ALL),
visits AS (SELECT page_id, count(*) AS visit_count FROM cohort GROUP BY page_id)
SELECT from_page || '->' || to_page AS page_jump, jump_count, visit_count,
    {_rate_sql("jump_count", "visit_count", False)} AS conversion_rate
FROM jumps JOIN visits ON visits.page_id = jumps.from_page"""
PAGE_CONVERSION_DAILY_SQL = f"""WITH {_COHORT}, {_PAIRS.format(src="cohort")},
jumps AS (SELECT date, from_page, to_page, count(*) AS jump_count FROM pairs WHERE {_FLOW_STEP} GROUP BY ALL),
visits AS (SELECT date, page_id, count(*) AS visit_count FROM cohort GROUP BY ALL)
SELECT jumps.date, from_page || '->' || to_page AS page_jump, jump_count, visit_count,
    {_rate_sql("jump_count", "visit_count", False)} AS conversion_rate
FROM jumps JOIN visits ON visits.page_id = jumps.from_page AND visits.date = jumps.date"""
PAGE_TRANSITION_COUNTS_SQL = f"""WITH {_PAIRS.format(src="user_visit_action")}
SELECT from_page, to_page, count(*) AS jump_count FROM pairs WHERE to_page IS NOT NULL GROUP BY ALL"""
PAGE_TRANSITION_RATES_SQL = f"""WITH {_PAIRS.format(src="user_visit_action")},
jumps AS (SELECT from_page, to_page, count(*) AS jump_count FROM pairs WHERE to_page IS NOT NULL GROUP BY ALL),
visits AS (SELECT page_id, count(*) AS visit_count FROM user_visit_action GROUP BY page_id)
SELECT from_page, to_page, jump_count, visit_count, CAST(jump_count AS DOUBLE) / visit_count AS rate
FROM jumps JOIN visits ON visits.page_id = jumps.from_page"""
TOP_PAGE_TRIPLES_SQL = """WITH t AS (
    SELECT page_id AS page_1,
        lead(page_id, 1) OVER w AS page_2, lead(page_id, 2) OVER w AS page_3
    FROM user_visit_action WINDOW w AS (PARTITION BY session_id ORDER BY action_time, page_id))
SELECT page_1, page_2, page_3, count(*) AS occurrences FROM t WHERE page_3 IS NOT NULL
GROUP BY ALL ORDER BY occurrences DESC, page_1, page_2, page_3 LIMIT 20"""
SESSION_PAGE_PATHS_SQL = """SELECT session_id, min(user_id) AS user_id,
    list(page_id ORDER BY action_time, page_id) AS pages, count(*) AS action_count
FROM user_visit_action GROUP BY session_id"""

_KIND = """CASE WHEN click_category_id <> -1 OR click_product_id <> -1 THEN 'click'
    WHEN order_category_ids IS NOT NULL OR order_product_ids IS NOT NULL THEN 'order'
    WHEN pay_category_ids IS NOT NULL OR pay_product_ids IS NOT NULL THEN 'pay'
    WHEN search_keyword IS NOT NULL THEN 'search' END"""
SESSION_STATS_SQL = f"""WITH k AS (SELECT *, {_KIND} AS kind FROM user_visit_action)
SELECT session_id, min(user_id) AS user_id,
    CAST(min(action_time) AS TIMESTAMP) AS first_time, CAST(max(action_time) AS TIMESTAMP) AS last_time,
    CAST(epoch(CAST(max(action_time) AS TIMESTAMP)) - epoch(CAST(min(action_time) AS TIMESTAMP)) AS BIGINT) AS duration_seconds,
    count(*) AS actions,
    count(*) FILTER (WHERE kind = 'search') AS searches, count(*) FILTER (WHERE kind = 'click') AS clicks,
    count(*) FILTER (WHERE kind = 'order') AS orders, count(*) FILTER (WHERE kind = 'pay') AS pays,
    count(DISTINCT page_id) AS distinct_pages
FROM k GROUP BY session_id"""
DAILY_SESSION_FUNNEL_SQL = f"""WITH k AS (SELECT *, {_KIND} AS kind FROM user_visit_action),
s AS (SELECT session_id, substr(min(action_time), 1, 10) AS date,
    bool_or(kind = 'search') AS s, bool_or(kind = 'click') AS c, bool_or(kind = 'order') AS o, bool_or(kind = 'pay') AS p
    FROM k GROUP BY session_id)
SELECT date, count(*) AS sessions, count(*) FILTER (WHERE s) AS with_search, count(*) FILTER (WHERE c) AS with_click,
    count(*) FILTER (WHERE o) AS with_order, count(*) FILTER (WHERE p) AS with_pay
FROM s GROUP BY date"""

_AREA_CLICKS = """clicks AS (
    SELECT v.date, c.area, c.city_id, c.city_name, v.click_product_id AS product_id, v.click_category_id AS category_id
    FROM user_visit_action v JOIN city_info c ON c.city_id = v.city_id)"""
AREA_PRODUCT_CLICKS_SQL = f"""WITH {_AREA_CLICKS}
SELECT area, city_id, city_name, product_id, count(*) AS click_count FROM clicks WHERE product_id <> -1 GROUP BY ALL"""


def _share_sql(item: str) -> str:
    return f"""WITH {_AREA_CLICKS},
per_city AS (SELECT area, {item}, city_name, count(*) AS n FROM clicks WHERE {item} <> -1 GROUP BY ALL),
ranked AS (SELECT *, sum(n) OVER (PARTITION BY area, {item}) AS total,
    row_number() OVER (PARTITION BY area, {item} ORDER BY n DESC, city_name) AS rn FROM per_city),
shares AS (SELECT area, {item}, CAST(max(total) AS BIGINT) AS click_count,
    string_agg(city_name || ':' || {_rate_sql("n", "total", True)}, ', ' ORDER BY rn) FILTER (WHERE rn <= 2)
    || ', 其他:' || {_rate_sql("max(total) - sum(n) FILTER (WHERE rn <= 2)", "max(total)", True)} AS remark
    FROM ranked GROUP BY area, {item})"""


AREA_PRODUCT_CITY_SHARE_SQL = _share_sql("product_id") + " SELECT * FROM shares"
AREA_TOP3_PRODUCTS_SQL = _share_sql("product_id") + """
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS INTEGER) AS ranks FROM shares)
WHERE ranks <= 3"""
AREA_CATEGORY_TOP3_SQL = _share_sql("category_id") + """
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY area ORDER BY click_count DESC) AS INTEGER) AS ranks FROM shares)
WHERE ranks <= 3"""
AREA_TOP3_PRODUCTS_NAMED_SQL = f"""WITH top AS ({AREA_TOP3_PRODUCTS_SQL})
SELECT t.area, t.product_id, p.product_name, json_extract_string(p.extend_info, '$.channel') AS channel,
    t.click_count, t.remark, t.ranks
FROM top t LEFT JOIN product_info p ON p.product_id = t.product_id"""
AREA_TOP3_PRODUCTS_DAILY_SQL = f"""WITH {_AREA_CLICKS},
per_area AS (SELECT date, area, product_id, count(*) AS click_count FROM clicks WHERE product_id <> -1 GROUP BY ALL)
SELECT * FROM (SELECT *, CAST(rank() OVER (PARTITION BY date, area ORDER BY click_count DESC) AS INTEGER) AS ranks
    FROM per_area) WHERE ranks <= 3"""
AREA_CHANNEL_CLICKS_SQL = f"""WITH {_AREA_CLICKS},
ch AS (SELECT c.area, json_extract_string(p.extend_info, '$.channel') AS channel
    FROM clicks c LEFT JOIN product_info p ON p.product_id = c.product_id WHERE c.product_id <> -1),
per AS (SELECT area, channel, count(*) AS click_count FROM ch GROUP BY ALL)
SELECT area, channel, click_count, CAST(click_count AS DOUBLE) / sum(click_count) OVER (PARTITION BY area) AS share FROM per"""

_KEYWORDS = """kw AS (SELECT *, lower(trim(search_keyword)) AS keyword FROM user_visit_action
    WHERE search_keyword IS NOT NULL AND trim(search_keyword) <> '')"""
SEARCH_KEYWORD_COUNTS_SQL = f"""WITH {_KEYWORDS}
SELECT keyword, count(*) AS searches, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS users
FROM kw GROUP BY keyword"""
SEARCH_KEYWORD_TOP_BY_AREA_SQL = f"""WITH {_KEYWORDS},
per AS (SELECT c.area, kw.keyword, count(*) AS searches FROM kw JOIN city_info c ON c.city_id = kw.city_id GROUP BY ALL)
SELECT area, keyword, searches, keyword_rank FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY area ORDER BY searches DESC, keyword) AS INTEGER) AS keyword_rank FROM per)
WHERE keyword_rank <= 3"""

ACTIVE_USERS_DAILY_SQL = """SELECT date, count(DISTINCT user_id) AS users, count(DISTINCT session_id) AS sessions,
    count(*) AS actions FROM user_visit_action GROUP BY date"""
USER_DAILY_ACTIVITY_SQL = """SELECT user_id, date, count(*) AS actions, count(DISTINCT session_id) AS sessions,
    count(*) FILTER (WHERE click_category_id <> -1 OR click_product_id <> -1) AS clicks,
    min(action_time) AS first_time, max(action_time) AS last_time
FROM user_visit_action GROUP BY user_id, date"""
_FIRST = "firsts AS (SELECT user_id, min(date) AS first_date FROM user_visit_action GROUP BY user_id)"
DAILY_NEW_USERS_SQL = f"""WITH {_FIRST},
active AS (SELECT date, count(DISTINCT user_id) AS active_users FROM user_visit_action GROUP BY date),
new AS (SELECT first_date AS date, count(*) AS new_users FROM firsts GROUP BY first_date)
SELECT a.date, a.active_users, coalesce(n.new_users, 0) AS new_users FROM active a LEFT JOIN new n ON n.date = a.date"""
USER_RETENTION_SQL = f"""WITH {_FIRST},
days AS (SELECT DISTINCT user_id, date FROM user_visit_action),
ks AS (SELECT unnest([1, 7]) AS k),
f AS (SELECT f.user_id, f.first_date, ks.k FROM firsts f, ks
    WHERE strftime(CAST(f.first_date AS DATE) + ks.k, '%Y-%m-%d') <= (SELECT max(date) FROM user_visit_action))
SELECT f.first_date, CAST(f.k AS INTEGER) AS k, count(*) AS cohort_users, count(d.user_id) AS retained,
    CAST(count(d.user_id) AS DOUBLE) / count(*) AS retention_rate
FROM f LEFT JOIN days d ON d.user_id = f.user_id AND d.date = strftime(CAST(f.first_date AS DATE) + f.k, '%Y-%m-%d')
GROUP BY f.first_date, f.k"""
COHORT_USER_PROFILE_SQL = f"""WITH {_COHORT},
per_user AS (SELECT user_id, count(*) AS actions FROM cohort GROUP BY user_id),
people AS (SELECT DISTINCT user_id, professional, gender FROM user_info)
SELECT professional, gender, count(*) AS users, CAST(sum(actions) AS BIGINT) AS actions
FROM per_user JOIN people USING (user_id) GROUP BY ALL"""
ACTION_REFERENCE_CHECK_SQL = """SELECT date, count(*) AS rows,
    count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_user,
    count(*) FILTER (WHERE click_product_id <> -1 AND click_product_id NOT IN (SELECT product_id FROM product_info)) AS unknown_product,
    count(*) FILTER (WHERE city_id NOT IN (SELECT city_id FROM city_info)) AS unknown_city
FROM user_visit_action GROUP BY date"""
DUPLICATE_ACTION_ROWS_SQL = """WITH c AS (SELECT date, count(*) AS n FROM user_visit_action
    GROUP BY date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
        order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id)
SELECT date, count(*) AS distinct_rows, CAST(sum(n) - count(*) AS BIGINT) AS extra_copies,
    count(*) FILTER (WHERE n > 1) AS repeated_rows FROM c GROUP BY date"""

_PARSED = """r AS (SELECT *, string_split(value, ',') AS f FROM ads_log),
clicks AS (
    SELECT log_offset, epoch_ms(CAST(f[1] AS BIGINT)) AS ts, strftime(epoch_ms(CAST(f[1] AS BIGINT)), '%Y-%m-%d') AS day,
        f[2] AS area, f[3] AS city, f[4] AS user_id, f[5] AS ad_id, arrival_ts,
        epoch_ms(arrival_ts) // 5000 AS batch_id
    FROM r WHERE value IS NOT NULL AND len(f) >= 5 AND regexp_full_match(f[1], '-?[0-9]{1,18}'))"""
AD_CLICKS_PARSED_SQL = f"WITH {_PARSED} SELECT log_offset, ts, day, area, city, user_id, ad_id FROM clicks"
AD_CLICK_REJECTS_SQL = """WITH r AS (SELECT *, string_split(value, ',') AS f FROM ads_log)
SELECT log_offset, arrival_ts, value,
    CASE WHEN value IS NULL THEN 'null' WHEN len(f) < 5 THEN 'too_few_fields' ELSE 'bad_ts' END AS reason
FROM r WHERE value IS NULL OR len(f) < 5 OR NOT regexp_full_match(f[1], '-?[0-9]{1,18}')"""
AD_USER_DAILY_COUNTS_SQL = f"WITH {_PARSED} SELECT user_id, day, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL"
AD_AREA_CITY_DAILY_COUNTS_SQL = f"WITH {_PARSED} SELECT day, area, city, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL"
AD_AREA_DAILY_COUNTS_SQL = f"WITH {_PARSED} SELECT day, area, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL"
_TOP_ADS = """ranked AS (SELECT *, row_number() OVER (PARTITION BY day, area ORDER BY click_count DESC, ad_id) AS rn FROM counts)
SELECT day, area, '[' || string_agg('{{' || to_json(ad_id) || ':' || click_count || '}}', ',' ORDER BY rn) || ']' AS top_ads
FROM ranked WHERE rn <= 3 GROUP BY day, area"""
AD_AREA_TOP3_SQL = f"""WITH {_PARSED},
counts AS (SELECT day, area, ad_id, count(*) AS click_count FROM clicks GROUP BY ALL),
{_TOP_ADS.format()}"""
AD_BLACKLIST_SQL = f"""WITH {_PARSED}
SELECT DISTINCT user_id FROM (SELECT user_id, day, ad_id, count(*) AS n FROM clicks GROUP BY ALL) WHERE n >= 100"""
AD_BLACKLIST_BY_DAY_SQL = f"""WITH {_PARSED},
over AS (SELECT user_id, day, ad_id, count(*) AS n FROM clicks GROUP BY ALL HAVING count(*) >= 100),
per_day AS (SELECT user_id, day, count(*) AS ads_over, max(n) AS max_count FROM over GROUP BY ALL)
SELECT user_id, day AS first_ban_day, ads_over, max_count FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY day) AS rn FROM per_day) WHERE rn = 1"""
_BANS = """per_batch AS (SELECT user_id, day, ad_id, batch_id, count(*) AS n FROM clicks GROUP BY ALL),
running AS (SELECT *, sum(n) OVER (PARTITION BY user_id, day, ad_id ORDER BY batch_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running FROM per_batch),
bans AS (SELECT user_id, min(batch_id) AS ban_batch FROM running WHERE running >= 100 GROUP BY user_id),
ban_batches AS (SELECT b.user_id, b.ban_batch, max(r.running) AS max_count
    FROM bans b JOIN running r ON r.user_id = b.user_id AND r.batch_id <= b.ban_batch GROUP BY ALL)"""
AD_BAN_BATCHES_SQL = f"WITH {_PARSED}, {_BANS} SELECT * FROM ban_batches"
_ADMITTED = """admitted AS (SELECT c.* FROM clicks c LEFT JOIN ban_batches b ON b.user_id = c.user_id
    WHERE b.ban_batch IS NULL OR c.batch_id <= b.ban_batch)"""
AD_CLICKS_ADMITTED_SQL = f"""WITH {_PARSED}, {_BANS}, {_ADMITTED}
SELECT log_offset, ts, day, area, city, user_id, ad_id FROM admitted"""
AD_COUNTER_ENTRIES_SQL = f"""WITH {_PARSED}, {_BANS}, {_ADMITTED},
entries AS (
    SELECT 'user:day:adsclick' AS hash_key, concat_ws(':', user_id, day, ad_id) AS field, count(*) AS value
    FROM admitted GROUP BY user_id, day, ad_id
    UNION ALL
    SELECT 'day:area:city:adsCount', concat_ws(':', day, area, city, ad_id), count(*)
    FROM admitted GROUP BY day, area, city, ad_id)
SELECT hash_key, field, CAST(sum(value) AS BIGINT) AS value FROM entries GROUP BY ALL"""
AD_CLICK_STREAM_SQL = f"""WITH {_PARSED}, {_BANS}, {_ADMITTED},
counts AS (SELECT day, area, ad_id, count(*) AS click_count FROM admitted GROUP BY ALL),
{_TOP_ADS.format()}"""
AD_DAILY_UNIQUE_USERS_SQL = f"""WITH {_PARSED}
SELECT day, ad_id, count(DISTINCT user_id) AS users, count(*) AS clicks FROM clicks GROUP BY ALL"""
AD_CLICKS_DEDUPLICATED_SQL = f"""WITH {_PARSED}
SELECT log_offset, ts, day, area, city, user_id, ad_id FROM (
    SELECT *, row_number() OVER (PARTITION BY ts, area, city, user_id, ad_id ORDER BY log_offset) AS rn FROM clicks)
WHERE rn = 1"""
AD_LATE_CLICK_COUNTS_SQL = f"""WITH {_PARSED}
SELECT day, count(*) AS clicks,
    count(*) FILTER (WHERE strftime(arrival_ts AT TIME ZONE 'UTC', '%Y-%m-%d') > day) AS late_clicks,
    max(CAST(trunc((epoch_ms(arrival_ts) - epoch_ms(ts)) / 1000) AS BIGINT)) AS max_delay_seconds
FROM clicks GROUP BY day"""
AD_UNMAPPED_LOCATIONS_SQL = f"""WITH {_PARSED}
SELECT area, city, count(*) AS clicks FROM clicks c
WHERE NOT EXISTS (SELECT 1 FROM city_info k WHERE k.area = c.area AND k.city_name = c.city)
GROUP BY ALL"""
AD_CLICK_BURSTS_SQL = f"""WITH {_PARSED}
SELECT user_id, ad_id, epoch_ms(epoch_ms(ts) - epoch_ms(ts) % 3600000) AS hour_start, count(*) AS clicks
FROM clicks GROUP BY ALL HAVING count(*) >= 20"""
AD_BATCH_SIZES_SQL = f"""WITH {_PARSED},
recs AS (SELECT epoch_ms(arrival_ts) // 5000 AS batch_id, count(*) AS records FROM ads_log GROUP BY ALL),
cl AS (SELECT batch_id, count(*) AS clicks, max(epoch_ms(arrival_ts) - epoch_ms(ts)) AS max_lag_ms FROM clicks GROUP BY ALL)
SELECT r.batch_id, r.records, coalesce(cl.clicks, 0) AS clicks, r.records - coalesce(cl.clicks, 0) AS rejects, cl.max_lag_ms
FROM recs r LEFT JOIN cl USING (batch_id)"""
AD_AREA_CITY_SHARE_SQL = f"""WITH {_PARSED},
per_city AS (SELECT day, area, ad_id, city, count(*) AS n FROM clicks GROUP BY ALL),
ranked AS (SELECT *, sum(n) OVER (PARTITION BY day, area, ad_id) AS total,
    row_number() OVER (PARTITION BY day, area, ad_id ORDER BY n DESC, city) AS rn FROM per_city)
SELECT day, area, ad_id, CAST(max(total) AS BIGINT) AS click_count,
    string_agg(city || ':' || {_rate_sql("n", "total", True)}, ', ' ORDER BY rn) FILTER (WHERE rn <= 2)
    || ', 其他:' || {_rate_sql("max(total) - sum(n) FILTER (WHERE rn <= 2)", "max(total)", True)} AS remark
FROM ranked GROUP BY day, area, ad_id"""


# Learned reports.


def session_purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.operators import models

    return models.session_purchase_propensity(tables.actions(spark, data_dir), tables.users(spark, data_dir))


def user_category_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.operators import models

    return models.user_category_segments(tables.actions(spark, data_dir), tables.users(spark, data_dir))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.operators import models

    return models.product_recommendations(tables.actions(spark, data_dir), tables.products(spark, data_dir))


# The outlet shop's log up to 21 June 2024 is learned from, the rest shows how good the result is.
HELD_OUT_FROM = "2024-06-22"


def session_purchase_propensity_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.operators import first_minute

    return first_minute.opening_purchase_scores(tables.outlet_actions(spark, data_dir), HELD_OUT_FROM)


def product_recommendations_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.operators import discovery

    return discovery.recommendations_checked(tables.outlet_actions(spark, data_dir), HELD_OUT_FROM)


def ad_click_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    from shoplens.operators import models

    return models.ad_click_forecast(ads.ad_area_daily_counts(ads.ad_area_city_daily_counts(_clicks(spark, data_dir))))

INGEST_ADS_LOG_SQL = """SELECT strftime(arrival_ts AT TIME ZONE 'UTC', '%Y-%m-%d') AS arrival_day, count(*) AS records,
    min(log_offset) AS min_offset, max(log_offset) AS max_offset
FROM ads_log GROUP BY ALL"""
INGEST_VISIT_ACTIONS_SQL = """WITH v AS (
    SELECT *, coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
        AND regexp_full_match(action_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND page_id >= 1, false) AS ok
    FROM user_visit_action)
SELECT date, count(*) FILTER (WHERE ok) AS rows_loaded,
    count(*) FILTER (WHERE ok AND substr(action_time, 1, 10) <> date) AS rows_late,
    count(*) FILTER (WHERE NOT ok) AS rows_rejected
FROM v GROUP BY date HAVING count(*) FILTER (WHERE ok) > 0"""

VISIT_ACTIONS_ENRICHED_SQL = f"""WITH a AS (SELECT DISTINCT *, try_strptime(action_time, '%Y-%m-%d %H:%M:%S') AS action_ts, {_KIND} AS kind FROM user_visit_action
    WHERE regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL
        AND regexp_full_match(action_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
        AND try_strptime(action_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL AND page_id >= 1)
SELECT strftime(action_ts, '%Y-%m-%d') AS action_day, action_ts, coalesce(kind, 'none') AS kind, user_id, session_id, page_id, search_keyword,
    click_category_id, click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids, city_id,
    u.age, u.professional, u.gender, p.product_name, json_extract_string(p.extend_info, '$.channel') AS channel, c.city_name, c.area
FROM a LEFT JOIN (SELECT DISTINCT user_id, age, professional, gender FROM user_info) u USING (user_id)
LEFT JOIN product_info p ON p.product_id = a.click_product_id AND p.product_id <> -1 LEFT JOIN city_info c USING (city_id)"""


_ORDERED_IDS = "list_filter(list_transform(string_split({ids}, ','), lambda t: trim(t)), lambda t: t <> '')"
PRODUCTS_ORDERED_TOGETHER_SQL = f"""WITH o AS (
    SELECT row_number() OVER () AS id, list_distinct({_ORDERED_IDS.format(ids='order_product_ids')}) AS ps
    FROM (SELECT DISTINCT * FROM user_visit_action WHERE order_product_ids IS NOT NULL)),
p AS (SELECT id, unnest(ps) AS product FROM o),
n AS (SELECT product, count(*) AS n FROM p GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_both, any_value(na.n) AS orders_a, any_value(nb.n) AS orders_b,
    count(*) * (SELECT count(*) FROM o WHERE len(ps) > 0)::DOUBLE / (any_value(na.n) * any_value(nb.n)) AS lift
FROM p a JOIN p b ON a.id = b.id AND a.product < b.product
JOIN n na ON na.product = a.product JOIN n nb ON nb.product = b.product GROUP BY a.product, b.product"""
UNPAID_ORDER_PRODUCTS_SQL = f"""WITH o AS (SELECT session_id, unnest({_ORDERED_IDS.format(ids='order_product_ids')}) AS product_id, action_time FROM user_visit_action),
p AS (SELECT session_id, unnest({_ORDERED_IDS.format(ids='pay_product_ids')}) AS product_id, action_time FROM user_visit_action),
f AS (SELECT session_id, product_id, min(action_time) AS first FROM o GROUP BY ALL),
s AS (SELECT *, EXISTS (SELECT 1 FROM p WHERE p.session_id = f.session_id AND p.product_id = f.product_id AND p.action_time >= f.first) AS paid FROM f)
SELECT product_id, count(*) AS ordered_sessions, count(*) FILTER (WHERE paid) AS paid_sessions,
    (count(*) - count(*) FILTER (WHERE paid)) / count(*) AS unpaid_rate
FROM s GROUP BY product_id"""
_TIME = "try_strptime(action_time, '%Y-%m-%d %H:%M:%S')"
SEARCH_CLICK_THROUGH_SQL = f"""WITH {_KEYWORDS},
s AS (SELECT DISTINCT *, {_TIME} AS t FROM kw),
c AS (SELECT session_id, {_TIME} AS t FROM user_visit_action WHERE click_product_id <> -1),
a AS (SELECT keyword, EXISTS (SELECT 1 FROM c WHERE c.session_id = s.session_id AND c.t >= s.t AND c.t <= s.t + INTERVAL 60 SECOND) AS answered FROM s)
SELECT keyword, count(*) AS searches, count(*) FILTER (WHERE answered) AS answered, count(*) FILTER (WHERE answered) / count(*) AS click_rate
FROM a GROUP BY keyword"""
AD_PAYMENT_ATTRIBUTION_SQL = f"""WITH {_PARSED},
p AS (SELECT row_number() OVER () AS id, CAST(user_id AS VARCHAR) AS user_id, {_TIME} AS t
    FROM (SELECT DISTINCT * FROM user_visit_action WHERE {_KIND} = 'pay')),
m AS (SELECT p.id, arg_max(c.ad_id, (c.ts, c.log_offset)) AS ad_id FROM p JOIN clicks c
    ON c.user_id = p.user_id AND c.ts <= p.t AND c.ts >= p.t - INTERVAL 7 DAY GROUP BY p.id),
credit AS (SELECT m.ad_id, count(*) AS payments, count(DISTINCT p.user_id) AS buyers FROM p LEFT JOIN m ON m.id = p.id GROUP BY m.ad_id),
ads AS (SELECT ad_id, count(*) AS clicks FROM clicks GROUP BY ad_id)
SELECT coalesce(ads.ad_id, credit.ad_id) AS ad_id, coalesce(clicks, 0) AS clicks, coalesce(payments, 0) AS payments, coalesce(buyers, 0) AS buyers
FROM ads FULL JOIN credit ON ads.ad_id = credit.ad_id"""


_REAL = f"regexp_full_match(action_time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') AND {_TIME} IS NOT NULL"
PURCHASE_DELAYS_SQL = f"""WITH a AS (SELECT *, {_TIME} AS t FROM user_visit_action WHERE {_REAL}),
c AS (SELECT user_id, click_product_id AS product_id, min(t) AS clicked FROM a WHERE click_product_id <> -1 GROUP BY ALL),
p AS (SELECT user_id, unnest({_ORDERED_IDS.format(ids='pay_product_ids')}) AS product, t FROM a),
d AS (SELECT c.*, (SELECT epoch(min(p.t)) FROM p WHERE p.user_id = c.user_id AND p.product = CAST(c.product_id AS VARCHAR) AND p.t >= c.clicked) - epoch(clicked) AS delay FROM c)
SELECT product_id, count(*) AS clickers, count(delay) AS buyers, median(delay) AS median_delay FROM d GROUP BY product_id"""
PAYMENT_CUBE_SQL = """WITH p AS (
    SELECT row_number() OVER () AS id, a.date, c.area, session_id, user_id, list_distinct(list_filter(string_split(pay_category_ids, ','), lambda t: t <> '')) AS ids
    FROM (SELECT DISTINCT * FROM user_visit_action WHERE click_category_id = -1 AND order_category_ids IS NULL AND pay_category_ids IS NOT NULL) a
    LEFT JOIN city_info c USING (city_id)),
e AS (SELECT id, date, area, session_id, user_id, unnest(ids) AS category_id FROM p)
SELECT concat_ws(',', CASE WHEN grouping(date) = 0 THEN 'date' END, CASE WHEN grouping(area) = 0 THEN 'area' END,
        CASE WHEN grouping(category_id) = 0 THEN 'category_id' END) AS grouped_by, date, area, category_id,
    count(DISTINCT id) AS payments, count(DISTINCT session_id) AS sessions, count(DISTINCT user_id) AS buyers
FROM e GROUP BY CUBE (date, area, category_id)"""
PEAK_OPEN_SESSIONS_SQL = f"""WITH a AS (SELECT session_id, {_TIME} AS t FROM user_visit_action WHERE {_REAL}),
s AS (SELECT session_id, min(t) AS first, max(t) AS last FROM a GROUP BY session_id),
d AS (SELECT DISTINCT date_trunc('day', t)::TIMESTAMP AS day FROM a),
m AS (SELECT day, day AS t FROM d UNION SELECT date_trunc('day', first)::TIMESTAMP, first FROM s),
n AS (SELECT m.day, m.t, count(s.session_id) AS n FROM m LEFT JOIN s ON s.first <= m.t AND s.last >= m.t GROUP BY ALL)
SELECT strftime(day, '%Y-%m-%d') AS day, max(n) AS open_sessions, arg_min(t, (-n, t)) AS peak_time FROM n GROUP BY n.day"""
USER_PROFILES_SQL = f"""WITH {_PARSED}, {_KEYWORDS},
a AS (SELECT DISTINCT *, {_KIND} AS kind FROM user_visit_action),
k AS (SELECT user_id, keyword, count(*) AS n FROM (SELECT DISTINCT * FROM kw) GROUP BY ALL),
g AS (SELECT user_id, CAST(click_category_id AS VARCHAR) AS category, count(*) AS n FROM a WHERE click_category_id <> -1 GROUP BY ALL),
c AS (SELECT user_id, ad_id, count(*) AS n FROM clicks GROUP BY ALL),
s AS (SELECT user_id, count(DISTINCT session_id) AS sessions, count(*) FILTER (WHERE kind = 'click') AS clicks, count(*) FILTER (WHERE kind = 'order') AS orders,
    count(*) FILTER (WHERE kind = 'pay') AS payments, max(action_time) AS last_active, max(action_time) FILTER (WHERE kind = 'pay') AS last_payment FROM a GROUP BY user_id)
SELECT u.user_id, u.age, u.professional, u.gender, coalesce(sessions, 0) AS sessions, coalesce(s.clicks, 0) AS clicks, coalesce(orders, 0) AS orders,
    coalesce(payments, 0) AS payments, last_active, last_payment,
    (SELECT arg_min(category, (-n, category)) FROM g WHERE g.user_id = u.user_id) AS top_category,
    (SELECT arg_min(keyword, (-n, keyword)) FROM k WHERE k.user_id = u.user_id) AS top_keyword,
    CAST(coalesce((SELECT sum(n) FROM c WHERE c.user_id = CAST(u.user_id AS VARCHAR)), 0) AS BIGINT) AS ad_clicks,
    (SELECT arg_min(ad_id, (-n, ad_id)) FROM c WHERE c.user_id = CAST(u.user_id AS VARCHAR)) AS top_ad
FROM (SELECT DISTINCT user_id, age, professional, gender FROM user_info) u LEFT JOIN s USING (user_id)"""
AD_BILLING_STATEMENT_SQL = f"""WITH {_PARSED}, {_BANS}, {_ADMITTED},
c AS (SELECT *, row_number() OVER (PARTITION BY ts, area, city, user_id, ad_id ORDER BY log_offset) > 1 AS again,
    log_offset NOT IN (SELECT log_offset FROM admitted) AS barred FROM clicks)
SELECT day, ad_id, count(*) AS received, count(*) FILTER (WHERE again) AS resent, count(*) FILTER (WHERE barred AND NOT again) AS blocked,
    count(*) FILTER (WHERE NOT barred AND NOT again) AS billable, count(DISTINCT user_id) FILTER (WHERE NOT barred AND NOT again) AS users
FROM c GROUP BY day, ad_id"""
