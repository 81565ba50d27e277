"""DuckDB SQL stating each job's result, by job name, for checking the jobs against an independent engine."""

from shoplens.plans import reports as r

DUCKDB_SQL = {
    "cohort_actions": r.COHORT_ACTIONS_SQL,
    "category_action_counts": r.CATEGORY_ACTION_COUNTS_SQL,
    "category_top10": r.CATEGORY_TOP10_SQL,
    "category_top_sessions": r.CATEGORY_TOP_SESSIONS_SQL,
    "category_session_click_counts": r.CATEGORY_SESSION_CLICK_COUNTS_SQL,
    "category_daily_counts": r.CATEGORY_DAILY_COUNTS_SQL,
    "category_funnel_rates": r.CATEGORY_FUNNEL_RATES_SQL,
    "session_exit_pages": r.SESSION_EXIT_PAGES_SQL,
    "product_action_counts": r.PRODUCT_ACTION_COUNTS_SQL,
    "product_top10": r.PRODUCT_TOP10_SQL,
    "page_visit_counts": r.PAGE_VISIT_COUNTS_SQL,
    "page_jump_counts": r.PAGE_JUMP_COUNTS_SQL,
    "page_conversion": r.PAGE_CONVERSION_SQL,
    "page_conversion_daily": r.PAGE_CONVERSION_DAILY_SQL,
    "page_transition_counts": r.PAGE_TRANSITION_COUNTS_SQL,
    "page_transition_rates": r.PAGE_TRANSITION_RATES_SQL,
    "top_page_triples": r.TOP_PAGE_TRIPLES_SQL,
    "session_page_paths": r.SESSION_PAGE_PATHS_SQL,
    "session_stats": r.SESSION_STATS_SQL,
    "daily_session_funnel": r.DAILY_SESSION_FUNNEL_SQL,
    "area_product_clicks": r.AREA_PRODUCT_CLICKS_SQL,
    "area_product_city_share": r.AREA_PRODUCT_CITY_SHARE_SQL,
    "area_top3_products": r.AREA_TOP3_PRODUCTS_SQL,
    "area_top3_products_named": r.AREA_TOP3_PRODUCTS_NAMED_SQL,
    "area_top3_products_daily": r.AREA_TOP3_PRODUCTS_DAILY_SQL,
    "area_category_top3": r.AREA_CATEGORY_TOP3_SQL,
    "area_channel_clicks": r.AREA_CHANNEL_CLICKS_SQL,
    "search_keyword_counts": r.SEARCH_KEYWORD_COUNTS_SQL,
    "search_keyword_top_by_area": r.SEARCH_KEYWORD_TOP_BY_AREA_SQL,
    "active_users_daily": r.ACTIVE_USERS_DAILY_SQL,
    "user_daily_activity": r.USER_DAILY_ACTIVITY_SQL,
    "daily_new_users": r.DAILY_NEW_USERS_SQL,
    "user_retention": r.USER_RETENTION_SQL,
    "cohort_user_profile": r.COHORT_USER_PROFILE_SQL,
    "action_reference_check": r.ACTION_REFERENCE_CHECK_SQL,
    "duplicate_action_rows": r.DUPLICATE_ACTION_ROWS_SQL,
    "ad_clicks_parsed": r.AD_CLICKS_PARSED_SQL,
    "ad_click_rejects": r.AD_CLICK_REJECTS_SQL,
    "ad_user_daily_counts": r.AD_USER_DAILY_COUNTS_SQL,
    "ad_area_city_daily_counts": r.AD_AREA_CITY_DAILY_COUNTS_SQL,
    "ad_area_daily_counts": r.AD_AREA_DAILY_COUNTS_SQL,
    "ad_area_top3": r.AD_AREA_TOP3_SQL,
    "ad_area_city_share": r.AD_AREA_CITY_SHARE_SQL,
    "ad_blacklist": r.AD_BLACKLIST_SQL,
    "ad_blacklist_by_day": r.AD_BLACKLIST_BY_DAY_SQL,
    "ad_ban_batches": r.AD_BAN_BATCHES_SQL,
    "ad_clicks_admitted": r.AD_CLICKS_ADMITTED_SQL,
    "ad_counter_entries": r.AD_COUNTER_ENTRIES_SQL,
    "ad_click_stream": r.AD_CLICK_STREAM_SQL,
    "ad_daily_unique_users": r.AD_DAILY_UNIQUE_USERS_SQL,
    "ad_clicks_deduplicated": r.AD_CLICKS_DEDUPLICATED_SQL,
    "ad_late_click_counts": r.AD_LATE_CLICK_COUNTS_SQL,
    "ad_unmapped_locations": r.AD_UNMAPPED_LOCATIONS_SQL,
    "ad_batch_sizes": r.AD_BATCH_SIZES_SQL,
    "ad_click_bursts": r.AD_CLICK_BURSTS_SQL,
    "ad_payment_attribution": r.AD_PAYMENT_ATTRIBUTION_SQL,
    "search_click_through": r.SEARCH_CLICK_THROUGH_SQL,
    "products_ordered_together": r.PRODUCTS_ORDERED_TOGETHER_SQL,
    "unpaid_order_products": r.UNPAID_ORDER_PRODUCTS_SQL,
    "purchase_delays": r.PURCHASE_DELAYS_SQL,
    "payment_cube": r.PAYMENT_CUBE_SQL,
    "peak_open_sessions": r.PEAK_OPEN_SESSIONS_SQL,
    "user_profiles": r.USER_PROFILES_SQL,
    "ad_billing_statement": r.AD_BILLING_STATEMENT_SQL,
    "ingest_ads_log": r.INGEST_ADS_LOG_SQL,
}
