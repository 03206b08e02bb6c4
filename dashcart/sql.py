"""Reference SQL for the queries whose result plain SQL can state.

Each constant lives beside the code of its query; this module only gathers
them by query name and prefixes the staging CTEs they use. The SQL is written
for DuckDB over the raw tables registered as views under their own names.
"""

from __future__ import annotations

from .operators import (checks, churn, customers, dates, metrics, neighbours, operations, orders, products, quality,
                        repeat_business, sessions, staging, store_days, utilities)
from .plans import questions, rebuild, reports
from .sources import io
from .streaming import incremental


def reference_sql() -> dict[str, str]:
    plain = {
        "clean_orders": staging.STAGED_ORDERS_SQL,
        "clean_order_items": staging.STAGED_ORDER_ITEMS_SQL,
        "clean_customers": staging.STAGED_CUSTOMERS_SQL,
        "clean_products": staging.STAGED_PRODUCTS_SQL,
        "clean_stores": staging.STAGED_STORES_SQL,
        "clean_riders": staging.STAGED_RIDERS_SQL,
        "clean_issues": staging.STAGED_ISSUES_SQL,
        "clean_events": staging.STAGED_EVENTS_SQL,
        "clean_spend": staging.STAGED_SPEND_SQL,
        "basket_rollup": orders.BASKET_ROLLUP_SQL,
        "issue_rollup_by_order": orders.ISSUES_PER_ORDER_SQL,
        "issue_rollup_by_product": orders.ISSUES_PER_PRODUCT_SQL,
        "delivery_performance": orders.DELIVERY_PERFORMANCE_SQL,
        "order_financials": orders.ORDER_MONEY_SQL,
        "promo_day_flag": orders.CALENDAR_PROMO_SQL,
        "enrich_orders": orders.ENRICHED_ORDERS_SQL,
        "primary_product": orders.PRIMARY_PRODUCT_SQL,
        "fact_orders": orders.FACT_ORDERS_SQL,
        "customer_dimension_keys": orders.CUSTOMER_DIMENSION_KEYS_SQL,
        "revenue_daily": metrics.REVENUE_DAILY_SQL,
        "marketing_attribution": metrics.MARKETING_ATTRIBUTION_SQL,
        "customer_order_stats": customers.CUSTOMER_ORDER_STATS_SQL,
        "recent_vs_lifetime": customers.RECENT_VS_LIFETIME_SQL,
        "rfm_scores": customers.RFM_SQL,
        "rfm_segments_corrected": customers.RFM_BEST_IS_FIVE_SQL,
        "customer_history": customers.CUSTOMER_HISTORY_SQL,
        "churn_features": customers.CHURN_FEATURES_SQL,
        "dim_customers": customers.DIM_CUSTOMERS_SQL,
        "customer_ltv": customers.CUSTOMER_LTV_SQL,
        "customer_segments": reports.SEGMENT_VALUE_SQL,
        "value_tiers": reports.VALUE_TIER_SQL,
        "product_performance": reports.PRODUCT_SCORECARD_SQL,
        "resample_trend": reports.WEEKLY_REVENUE_SQL,
        "cancellation_stats": customers.CANCELLATION_SQL,
        "customer_preferences": customers.PREFERENCES_SQL,
        "recent_engagement": customers.RECENT_ENGAGEMENT_SQL,
        "store_fleet": operations.STORE_FLEET_SQL,
        "store_order_stats": operations.STORE_ORDER_STATS_SQL,
        "rider_stats": operations.RIDER_STATS_SQL,
        "product_sales": products.PRODUCT_SALES_SQL,
        "product_profitability": products.PRODUCT_PROFITABILITY_SQL,
        "dim_products": products.DIM_PRODUCTS_SQL,
        "daily_conversion": metrics.DAILY_FUNNEL_SQL,
        "funnel_stages": metrics.FUNNEL_STAGES_SQL,
        "check_not_null": checks.ORDERS_WITHOUT_STORE_SQL,
        "check_unique": checks.REPEATED_CUSTOMER_IDS_SQL,
        "check_accepted_values": checks.UNEXPECTED_STATUSES_SQL,
        "check_range": checks.QUANTITY_OUT_OF_RANGE_SQL,
        "check_at_least_one": checks.STORES_WITHOUT_DELIVERY_TIMES_SQL,
        "check_expression": checks.DISCOUNT_ABOVE_REVENUE_SQL,
        "check_forbidden_values": checks.FORBIDDEN_EVENT_TYPES_SQL,
        "check_not_constant": checks.SINGLE_RIDER_STORES_SQL,
        "check_not_empty": checks.EMPTY_FIRST_NAMES_SQL,
        "check_fill_rate": checks.LOW_DELIVERY_TIME_FILL_SQL,
        "check_recency": checks.STALE_STORES_SQL,
        "check_sequential": checks.SPEND_DAY_GAPS_SQL,
        "check_unique_combination": checks.REPEATED_SPEND_DAYS_SQL,
        "check_fewer_rows": checks.ISSUES_NOT_BELOW_LINES_SQL,
        "table_diff": checks.PRICE_DISAGREEMENTS_SQL,
        "check_references": checks.ORPHAN_KEYS_SQL,
        "check_same_frequencies": checks.ROW_FAN_OUT_SQL,
        "check_equal_rowcount": checks.DAILY_ROW_COUNT_GAPS_SQL,
        "check_disjoint_ranges": checks.OVERLAPPING_TRIPS_SQL,
        "table_health": quality.TABLE_HEALTH_SQL,
        "health_summary": quality.HEALTH_SUMMARY_SQL,
        "run_checks": quality.DECLARED_TESTS_SQL,
        "churn_training_set": churn.CHURN_TRAINING_SQL,
        "streaming_daily_conversion": metrics.DAILY_FUNNEL_SQL,
        "streaming_store_daily": incremental.STORE_DAY_TOTALS_SQL,
        "unusual_store_days": store_days.UNUSUAL_STORE_DAYS_SQL,
        "nearest_stores": neighbours.NEAREST_STORES_SQL,
        "session_conversion": sessions.SESSION_CONVERSION_SQL,
        "cohort_retention": repeat_business.COHORT_RETENTION_SQL,
        "basket_affinity": repeat_business.BASKET_AFFINITY_SQL,
        "pivot_values": utilities.STATUS_PIVOT_SQL,
        "unpivot_columns": utilities.PRICE_FIELDS_SQL,
        "union_tables": utilities.PEOPLE_DIRECTORY_SQL,
        "frequent_values": utilities.EVENT_TYPE_FREQUENCY_SQL,
        "blank_to_null": utilities.BLANK_EVENTS_SQL,
        "select_except": utilities.CUSTOMERS_WITHOUT_CONTACTS_SQL,
        "null_safe_measures": utilities.ORDER_BILLS_SQL,
        "histogram": utilities.DELIVERY_TIME_HISTOGRAM_SQL,
        "site_distances": utilities.SAME_CITY_STORE_DISTANCES_SQL,
        "deduplicate": utilities.LATEST_ORDER_COPY_SQL,
        "revenue_trend": reports.REVENUE_TREND_SQL,
        "monthly_kpis": reports.MONTH_KPIS_SQL,
        "business_kpis": reports.KPI_CARDS_SQL,
        "revenue_by_platform": reports.PLATFORM_SPLIT_SQL,
        "issues_summary": reports.ISSUE_TOTALS_SQL,
        "data_coverage": reports.COVERAGE_SQL,
        "conversion_trend": reports.CONVERSION_TREND_SQL,
        "conversion_funnel": reports.FUNNEL_TOTALS_SQL,
        "marketing_roi": reports.CHANNEL_ROI_SQL,
        "marketing_roi_long": reports.CHANNEL_ROI_LONG_SQL,
        "marketing_trend": reports.SPEND_TREND_SQL,
        "top_products": reports.TOP_PRODUCTS_SQL,
        "category_breakdown": reports.CATEGORY_SHARES_SQL,
        "margin_by_category": reports.CATEGORY_MARGINS_SQL,
        "top_issue_products": reports.TOP_ISSUE_PRODUCTS_SQL,
        "dim_stores": operations.DIM_STORES_SQL,
        "dim_riders": operations.DIM_RIDERS_SQL,
        "delivery_time_by_city": questions.CITY_DELIVERY_TIME_SQL,
        "delivery_time_by_membership": questions.MEMBERSHIP_DELIVERY_TIME_SQL,
        "top_stores_by_revenue": questions.TOP_STORES_SQL,
        "rider_on_time": questions.RIDER_ON_TIME_SQL,
        "top_perishables": questions.PERISHABLE_SELLERS_SQL,
        "issues_by_category": questions.CATEGORY_ISSUES_SQL,
        "best_store_last_month": questions.BEST_STORE_SQL,
        "category_revenue_trend": questions.CATEGORY_MONTHS_SQL,
        "monthly_revenue": questions.MONTHLY_REVENUE_SQL,
        "star_metrics": questions.STORE_CITY_PLATFORM_MEASURES_SQL,
        "adhoc_sql": questions.DELIVERED_REVENUE_BY_CITY_SQL,
        "dim_date": dates.CALENDAR_SQL,
        "load_raw_tables": io.RAW_LOAD_STATUS_SQL,
        "quarantine_feeds": io.QUARANTINE_COUNTS_SQL,
        "export_tables_csv": io.CSV_EXPORT_STATUS_SQL,
        "publish_staging": io.STAGING_STATUS_SQL,
        "warehouse_rebuild": rebuild.REBUILD_STATUS_SQL,
    }
    return {name: staging.with_staging(sql).strip() for name, sql in plain.items()}
