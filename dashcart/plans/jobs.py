"""One job per published query: ``job(spark, folder, **params) -> DataFrame``.

``folder`` holds the nine raw feeds (``<table>.parquet``). Each job builds the
models it needs through ``Warehouse`` and returns a DataFrame over the whole
tables. Jobs of published models store the model in its layer first and return
the stored rows; jobs that load, export or rebuild return a status table.
"""

from __future__ import annotations

import datetime as dt
import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (audience, checks, churn, customers, neighbours, operations, orders, quality, repeat_business, sessions, store_days,
                         utilities)
from ..sources import io
from ..sources.raw import READ_ERRORS, RawTables, read_raw
from ..sources.schemas import RAW_TABLES
from . import questions, reports
from .warehouse import DEFAULT_AS_OF, DEFAULT_CALENDAR_START, Warehouse, to_date


ORDER_BILL = (("billed_amount", "sum", ["revenue", "delivery_fee"]), ("discounted_revenue", "difference", ["revenue", "discount"]),
              ("fee_ratio", "ratio", ["delivery_fee", "revenue"]))


def _w(spark, folder, as_of=DEFAULT_AS_OF) -> Warehouse:
    return Warehouse(spark, folder, as_of)


def _published(model: DataFrame, layer: str, name: str) -> DataFrame:
    """Store a model in its layer as a new version and return the stored rows: staging and intermediate models as views."""
    publish = io.publish_view if layer in ("staging", "intermediate") else io.publish_table
    return publish(model, io.default_root(model.sparkSession), layer, name)


def _range(start, end, as_of):
    s, e = reports.default_range(as_of)
    return (to_date(start) if start else s), (to_date(end) if end else e)


# staging ---------------------------------------------------------------------
def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    return _published(_w(spark, folder).stg_orders, "staging", "stg_orders")


def clean_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return _published(_w(spark, folder).stg_order_items, "staging", "stg_order_items")


def clean_customers(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _published(_w(spark, folder, as_of).stg_customers, "staging", "stg_customers")


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    return _published(_w(spark, folder).stg_products, "staging", "stg_products")


def clean_stores(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _published(_w(spark, folder, as_of).stg_dark_stores, "staging", "stg_dark_stores")


def clean_riders(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _published(_w(spark, folder, as_of).stg_delivery_partners, "staging", "stg_delivery_partners")


def clean_issues(spark: SparkSession, folder: str) -> DataFrame:
    return _published(_w(spark, folder).stg_order_issues, "staging", "stg_order_issues")


def clean_events(spark: SparkSession, folder: str) -> DataFrame:
    return _published(_w(spark, folder).stg_events, "staging", "stg_events")


def clean_spend(spark: SparkSession, folder: str) -> DataFrame:
    return _published(_w(spark, folder).stg_marketing_spend, "staging", "stg_marketing_spend")


# orders ----------------------------------------------------------------------
def basket_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return orders.basket_rollup(_w(spark, folder).stg_order_items)


def issue_rollup_by_order(spark: SparkSession, folder: str) -> DataFrame:
    return orders.issue_rollup(_w(spark, folder).stg_order_issues, "order_id")


def issue_rollup_by_product(spark: SparkSession, folder: str) -> DataFrame:
    return orders.issue_rollup(_w(spark, folder).stg_order_issues, "product_id")


def delivery_performance(spark: SparkSession, folder: str) -> DataFrame:
    return orders.delivery_performance(_w(spark, folder).stg_orders)


def order_financials(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return orders.order_financials(w.stg_orders, w.stg_order_issues)


def enrich_orders(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _published(_w(spark, folder, as_of).int_orders_enriched, "intermediate", "int_orders_enriched")


def primary_product(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).primary_product


def fact_orders(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _published(_w(spark, folder, as_of).fact_orders, "marts", "fact_orders")


def customer_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer id, its surrogate key and how often the order fact repeats that customer's orders."""
    w = _w(spark, folder)
    return orders.customer_dimension_keys(w.stg_customers, w.stg_orders)


def promo_day_flag(spark: SparkSession, folder: str) -> DataFrame:
    return orders.promo_day_flag(read_raw(spark, folder, "delivery_orders"))


def revenue_daily(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _published(_w(spark, folder, as_of).revenue_daily, "metrics", "revenue_daily")


# customers -------------------------------------------------------------------
def customer_order_stats(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _w(spark, folder, as_of).customer_order_stats


def customer_preferences(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_preferences(_w(spark, folder).stg_orders)


def cancellation_stats(spark: SparkSession, folder: str) -> DataFrame:
    return customers.cancellation_stats(_w(spark, folder).stg_orders)


def rfm_scores(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customers.rfm_scores(_w(spark, folder, as_of).customer_order_stats)


def rfm_segments_corrected(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return customers.rfm_scores(_w(spark, folder, as_of).customer_order_stats, best_is_five=True)


def customer_history(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _w(spark, folder, as_of).int_customer_orders


def recent_vs_lifetime(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    w = _w(spark, folder, as_of)
    return customers.recent_vs_lifetime(w.stg_orders, w.stg_order_issues, w.as_of, days)


def recent_engagement(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    w = _w(spark, folder, as_of)
    return customers.recent_engagement(w.stg_events, w.as_of, days)


def churn_features(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _published(_w(spark, folder, as_of).int_customer_churn_features, "intermediate", "int_customer_churn_features")


def dim_customers(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _published(_w(spark, folder, as_of).dim_customers, "marts", "dim_customers")


def customer_ltv(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _published(_w(spark, folder, as_of).customer_ltv, "metrics", "customer_ltv")


def churn_training_set(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return churn.churn_training_set(_w(spark, folder, as_of).int_customer_churn_features)


def churn_scores(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _w(spark, folder, as_of).churn_scores


def churn_risk_bands(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return _w(spark, folder, as_of).churn_risk_bands


def churn_summary(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return churn.churn_summary(_w(spark, folder, as_of).churn_risk_bands)


def top_churn_risks(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, n: int = 25) -> DataFrame:
    return churn.top_churn_risks(_w(spark, folder, as_of).churn_risk_bands, n)


def churn_backtest(spark: SparkSession, folder: str, train_date=dt.date(2026, 4, 2), test_date=dt.date(2026, 5, 17), horizon: int = 45) -> DataFrame:
    """How well the churn model, fitted on one date's knowledge, foretold who left after a later date."""
    w = _w(spark, folder)
    return churn.churn_backtest(w.stg_customers, w.stg_orders, w.stg_order_issues, w.stg_events, to_date(train_date), to_date(test_date), horizon)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly retention of the customers who first bought in a month."""
    return repeat_business.cohort_retention(_w(spark, folder).stg_orders)


def basket_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products bought together, with confidence and lift."""
    w = _w(spark, folder)
    return repeat_business.basket_affinity(w.stg_order_items, w.stg_orders)


def active_customers(spark: SparkSession, folder: str, start=dt.date(2024, 1, 1), end=dt.date(2026, 6, 30)) -> DataFrame:
    """Different customers per day, week and 30 days. Daily summaries are stored, from which ``audience.active_customers`` answers other ranges."""
    sketches = _published(audience.daily_customer_sketches(_w(spark, folder).stg_orders), "metrics", "daily_customer_sketches")
    return audience.active_customers(sketches, to_date(start), to_date(end))


# products, stores, riders ----------------------------------------------------
def product_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).product_sales


def product_profitability(spark: SparkSession, folder: str) -> DataFrame:
    return _w(spark, folder).int_product_revenue


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    return _published(_w(spark, folder).dim_products, "marts", "dim_products")


def product_performance(spark: SparkSession, folder: str) -> DataFrame:
    return _published(_w(spark, folder).product_performance, "metrics", "product_performance")


def store_fleet(spark: SparkSession, folder: str) -> DataFrame:
    return operations.store_fleet(_w(spark, folder).stg_delivery_partners)


def store_order_stats(spark: SparkSession, folder: str) -> DataFrame:
    return operations.store_order_stats(_w(spark, folder).stg_orders)


def dim_stores(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, normalize_store_ids: bool = False) -> DataFrame:
    return _published(_w(spark, folder, as_of).dim_dark_stores_for(normalize_store_ids), "marts", "dim_dark_stores")


def unusual_store_days(spark: SparkSession, folder: str, start=dt.date(2024, 1, 1), end=dt.date(2026, 6, 30)) -> DataFrame:
    """Orders per store and day beside what is normal for the weekday."""
    return store_days.unusual_store_days(_w(spark, folder).stg_orders, to_date(start), to_date(end))


def nearest_stores(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k nearest other dark stores of every store, in any city."""
    return neighbours.nearest_sites(_w(spark, folder).stg_dark_stores, k)


def rider_stats(spark: SparkSession, folder: str) -> DataFrame:
    return operations.rider_stats(_w(spark, folder).stg_orders)


def dim_riders(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, normalize_store_ids: bool = False) -> DataFrame:
    return _published(_w(spark, folder, as_of).dim_delivery_partners_for(normalize_store_ids), "marts", "dim_delivery_partners")


def dim_date(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, start=DEFAULT_CALENDAR_START) -> DataFrame:
    return Warehouse(spark, folder, as_of, start).dim_date


# metric tables and reports ---------------------------------------------------
def daily_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return _published(_w(spark, folder).conversion_rate, "metrics", "conversion_rate")


def session_conversion(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """App sessions per day and how many went from view to cart to purchase."""
    return sessions.session_conversion(_w(spark, folder).stg_events, dt.timedelta(minutes=gap_minutes))


def funnel_stages(spark: SparkSession, folder: str) -> DataFrame:
    return _published(_w(spark, folder).funnel_stages, "metrics", "funnel_stages")


def marketing_attribution(spark: SparkSession, folder: str) -> DataFrame:
    return _published(_w(spark, folder).marketing_performance, "metrics", "marketing_performance")


def monthly_kpis(spark: SparkSession, folder: str, date=dt.date(2026, 6, 15), as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.monthly_kpis(_w(spark, folder, as_of).revenue_daily, date)


def business_kpis(spark: SparkSession, folder: str, start=None, end=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    s, e = _range(start, end, as_of)
    return reports.business_kpis(_w(spark, folder, as_of).revenue_daily, s, e)


def revenue_trend(spark: SparkSession, folder: str, start=None, end=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    s, e = _range(start, end, as_of)
    return reports.revenue_trend(_w(spark, folder, as_of).revenue_daily, s, e)


def resample_trend(spark: SparkSession, folder: str, grain: str = "weekly", start=None, end=None,
                   as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.resample_trend(revenue_trend(spark, folder, start, end, as_of), grain)


def revenue_by_platform(spark: SparkSession, folder: str, start=None, end=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    s, e = _range(start, end, as_of)
    return reports.revenue_by_platform(_w(spark, folder, as_of).revenue_daily, s, e)


def top_products(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return reports.top_products(_w(spark, folder).product_performance, n)


def category_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.category_breakdown(_w(spark, folder).product_performance)


def customer_segments(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.customer_segments(_w(spark, folder, as_of).customer_ltv)


def value_tiers(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.value_tiers(_w(spark, folder, as_of).customer_ltv)


def conversion_funnel(spark: SparkSession, folder: str, start=None, end=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    s, e = _range(start, end, as_of)
    return reports.conversion_funnel(_w(spark, folder).funnel_stages, s, e)


def conversion_trend(spark: SparkSession, folder: str, start=None, end=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    s, e = _range(start, end, as_of)
    return reports.conversion_trend(_w(spark, folder).conversion_rate, s, e)


def margin_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.margin_by_category(_w(spark, folder).product_performance)


def issues_summary(spark: SparkSession, folder: str, start=None, end=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    s, e = _range(start, end, as_of)
    return reports.issues_summary(_w(spark, folder, as_of).revenue_daily, s, e)


def top_issue_products(spark: SparkSession, folder: str, n: int = 15) -> DataFrame:
    return reports.top_issue_products(_w(spark, folder).product_performance, n)


def marketing_roi(spark: SparkSession, folder: str, start=None, end=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    s, e = _range(start, end, as_of)
    return reports.marketing_roi(_w(spark, folder).marketing_performance, s, e)


def marketing_roi_long(spark: SparkSession, folder: str, start=None, end=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.marketing_roi_long(marketing_roi(spark, folder, start, end, as_of))


def marketing_trend(spark: SparkSession, folder: str, start=None, end=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    s, e = _range(start, end, as_of)
    return reports.marketing_trend(_w(spark, folder).marketing_performance, s, e)


def data_coverage(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return reports.data_coverage(_w(spark, folder, as_of).revenue_daily)


# star-schema questions ---------------------------------------------------------
def delivery_time_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return questions.delivery_time_by_city(_w(spark, folder).fact_orders)


def delivery_time_by_membership(spark: SparkSession, folder: str) -> DataFrame:
    return questions.delivery_time_by_membership(_w(spark, folder).fact_orders)


def top_stores_by_revenue(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    w = _w(spark, folder)
    return questions.top_stores_by_revenue(w.fact_orders, w.dim_dark_stores, n)


def rider_on_time(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return questions.rider_on_time(w.fact_orders, w.dim_delivery_partners)


def issues_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return questions.issues_by_category(_w(spark, folder).dim_products)


def monthly_revenue(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    w = _w(spark, folder)
    return questions.monthly_revenue(w.fact_orders, w.dim_date, year)


def top_perishables(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return questions.top_perishables(_w(spark, folder).dim_products, n)


def best_store_last_month(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    w = _w(spark, folder, as_of)
    return questions.best_store_last_month(w.fact_orders, w.dim_dark_stores, w.as_of)


def category_revenue_trend(spark: SparkSession, folder: str, start=dt.date(2025, 7, 1),
                           end=dt.date(2026, 6, 30)) -> DataFrame:
    w = _w(spark, folder)
    return questions.category_revenue_trend(w.stg_order_items, w.stg_orders, w.stg_products, start, end)


def star_metrics(spark: SparkSession, folder: str, measures=("revenue", "orders", "delivery_time", "on_time_rate"),
                 by=("dim_dark_stores.city_name", "platform"), where=None) -> DataFrame:
    w = _w(spark, folder)
    dims = {"dim_customers": w.dim_customers, "dim_dark_stores": w.dim_dark_stores,
            "dim_delivery_partners": w.dim_delivery_partners, "dim_products": w.dim_products, "dim_date": w.dim_date}
    return questions.star_metrics(w.fact_orders, dims, list(measures), list(by), where)


# data quality ------------------------------------------------------------------
def check_not_null(spark: SparkSession, folder: str, table: str = "delivery_orders", column: str = "store_id"):
    return checks.check_not_null(read_raw(spark, folder, table), column)


def check_unique(spark: SparkSession, folder: str, table: str = "customers", column: str = "customer_id"):
    return checks.check_unique(read_raw(spark, folder, table), column)


def check_accepted_values(spark: SparkSession, folder: str, column: str = "order_status",
                          values=("DELIVERED", "CANCELLED", "FAILED_DELIVERY")) -> DataFrame:
    return checks.check_accepted_values(_w(spark, folder).stg_orders, column, list(values))


def check_range(spark: SparkSession, folder: str, column: str = "quantity", lo=1, hi=50, inclusive: bool = True):
    return checks.check_range(_w(spark, folder).stg_order_items, column, lo, hi, inclusive)


def check_at_least_one(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_at_least_one(_w(spark, folder).stg_orders, "actual_delivery_minutes", "store_id")


def check_same_frequencies(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    w = _w(spark, folder, as_of)
    return checks.check_same_frequencies(w.stg_orders, "order_id", w.fact_orders, "order_id")


def check_equal_rowcount(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    w = _w(spark, folder, as_of)
    return checks.check_equal_rowcount(w.stg_orders, w.fact_orders, "order_date")


def check_fewer_rows(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    return checks.check_fewer_rows(w.stg_order_issues, w.stg_order_items, "product_id")


def table_diff(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    a = w.stg_products.select("product_id", F.col("selling_price").alias("price")).distinct()
    b = w.stg_order_items.select("product_id", F.col("unit_price").alias("price")).distinct()
    return checks.table_diff(a, b, ["product_id", "price"])


def check_expression(spark: SparkSession, folder: str) -> DataFrame:
    o = _w(spark, folder).stg_orders
    return checks.check_expression(o, F.col("discount") <= F.col("revenue"), ["order_id", "revenue", "discount"])


def check_disjoint_ranges(spark: SparkSession, folder: str, gaps: str = "allowed") -> DataFrame:
    o = _w(spark, folder).stg_orders
    trips = (o.where((F.col("order_status") == orders.DELIVERED) & F.col("rider_id").isNotNull()
                     & (F.col("rider_id") != ""))
             .select("rider_id", "order_id", F.col("order_timestamp").alias("lower_bound"),
                     F.timestamp_add("MINUTE", F.col("actual_delivery_minutes"), F.col("order_timestamp"))
                     .alias("upper_bound")))
    return checks.check_disjoint_ranges(trips, "lower_bound", "upper_bound", "rider_id", "order_id", gaps)


def check_forbidden_values(spark: SparkSession, folder: str, values=("app_open", "search")) -> DataFrame:
    return checks.check_forbidden_values(_w(spark, folder).stg_events, "event_type", list(values))


def check_not_constant(spark: SparkSession, folder: str) -> DataFrame:
    o = _w(spark, folder).stg_orders
    rows = o.where((F.col("order_status") == orders.DELIVERED) & F.col("rider_id").isNotNull())
    return checks.check_not_constant(rows, "rider_id", "store_id")


def check_not_empty(spark: SparkSession, folder: str, trim: bool = True) -> DataFrame:
    return checks.check_not_empty(_w(spark, folder).stg_customers, "first_name", trim, ["customer_id", "first_name"])


def check_fill_rate(spark: SparkSession, folder: str, at_least: float = 0.99, at_most: float = 1.0) -> DataFrame:
    o = _w(spark, folder).stg_orders.where(F.col("order_status") == orders.DELIVERED)
    return checks.check_fill_rate(o, "actual_delivery_minutes", "store_id", at_least, at_most)


def check_recency(spark: SparkSession, folder: str, as_of=dt.datetime(2026, 7, 1), n: int = 2,
                  unit: str = "day") -> DataFrame:
    return checks.check_recency(_w(spark, folder).stg_orders, "order_timestamp", "store_id", as_of, n, unit)


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    w = _w(spark, folder)
    rels = [("orders.customer_id", w.stg_orders, "customer_id", w.stg_customers, "customer_id"),
            ("orders.store_id", w.stg_orders, "store_id", w.stg_dark_stores, "store_id"),
            ("orders.rider_id", w.stg_orders, "rider_id", w.stg_delivery_partners, "rider_id"),
            ("order_items.order_id", w.stg_order_items, "order_id", w.stg_orders, "order_id"),
            ("order_items.product_id", w.stg_order_items, "product_id", w.stg_products, "product_id"),
            ("order_issues.order_id", w.stg_order_issues, "order_id", w.stg_orders, "order_id"),
            ("events.customer_id", w.stg_events, "customer_id", w.stg_customers, "customer_id")]
    out = None
    for name, child, col, parent, field in rels:
        part = checks.check_references(child, col, parent, field, name)
        out = part if out is None else out.unionByName(part)
    return out


def check_sequential(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_sequential(_w(spark, folder).stg_marketing_spend, "spend_date", "channel", 1, "day")


def check_unique_combination(spark: SparkSession, folder: str) -> DataFrame:
    return checks.check_unique_combination(_w(spark, folder).stg_marketing_spend, ["spend_date", "channel"])


def table_health(spark: SparkSession, folder: str) -> DataFrame:
    """Health of the monitored staging tables; one whose feed cannot be read is reported, not raised."""
    w = _w(spark, folder)

    def readable(model: str) -> DataFrame | None:
        try:
            return getattr(w, model)
        except READ_ERRORS:
            return None

    return quality.table_health(spark, {name: readable(f"stg_{name}") for name, _, _ in quality.HEALTH_TABLES})


def health_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.health_summary(table_health(spark, folder))


def run_checks(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, root: str | None = None) -> DataFrame:
    """The declared data tests over the raw feeds and the marts.

    With ``root`` the marts are read from a previous ``warehouse_rebuild`` under
    that folder (the production path: scans of stored tables); without it they
    are built from the feeds for this run.
    """
    w = Warehouse(spark, folder, as_of, stored=root)
    raw = {t: w.raw[t] for t in RAW_TABLES}
    return quality.run_checks(raw, {name: w.model(name) for layer, name in Warehouse.MODELS if layer == "marts"})


# table utilities ---------------------------------------------------------------
def deduplicate(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_raw(spark, folder, "delivery_orders")
    return utilities.deduplicate(raw, ["order_id"], [("order_datetime", True)])


def pivot_values(spark: SparkSession, folder: str) -> DataFrame:
    return utilities.pivot_values(_w(spark, folder).stg_orders, "store_id", "order_status",
                                  ["DELIVERED", "CANCELLED", "FAILED_DELIVERY"])


def unpivot_columns(spark: SparkSession, folder: str) -> DataFrame:
    return utilities.unpivot_columns(_w(spark, folder).stg_products, ["product_id"],
                                     ["mrp", "selling_price", "cost_price"], "decimal(18,2)")


def union_tables(spark: SparkSession, folder: str) -> DataFrame:
    raw = RawTables(spark, folder)
    return utilities.union_tables({"customers": raw["customers"], "delivery_partners": raw["delivery_partners"]})


def frequent_values(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return utilities.frequent_values(_w(spark, folder).stg_events, "event_type", n)


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    return utilities.blank_to_null(read_raw(spark, folder, "app_events"))


def select_except(spark: SparkSession, folder: str, table: str = "customers", drop=("name", "email"), prefix: str = "",
                  suffix: str = "", rename: dict[str, str] | None = None) -> DataFrame:
    """A raw table without some columns: by default the customer accounts without names and emails, for sharing."""
    return utilities.select_except(read_raw(spark, folder, table), list(drop), prefix, suffix, rename)


def null_safe_measures(spark: SparkSession, folder: str, table: str = "stg_orders",
                       keep=("order_id", "revenue", "discount", "delivery_fee"), measures=ORDER_BILL) -> DataFrame:
    """Measures that survive missing values over a staged table: by default what each order cost the customer."""
    return utilities.null_safe_measures(_w(spark, folder).model(table), list(keep), list(measures))


def histogram(spark: SparkSession, folder: str, lo: float = 0, hi: float = 60, n: int = 12) -> DataFrame:
    o = _w(spark, folder).stg_orders.where(F.col("order_status") == orders.DELIVERED)
    return utilities.histogram(o, "actual_delivery_minutes", lo, hi, n)


def site_distances(spark: SparkSession, folder: str) -> DataFrame:
    return utilities.site_distances(_w(spark, folder).stg_dark_stores, "store_id", "city_name", "latitude",
                                    "longitude")


def url_breakdown(spark: SparkSession, folder: str, param: str = "utm_source") -> DataFrame:
    return utilities.url_breakdown(spark.read.parquet(os.path.join(folder, "pages.parquet")), "url", param)


# sources, sinks and publishing ---------------------------------------------------
def load_raw_tables(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return io.load_raw_tables(spark, folder, root or io.default_root(spark))


def quarantine_feeds(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Split each raw feed into rows that pass the declared tests of raw tables and rows set aside with a reason."""
    raw = RawTables(spark, folder)
    return io.quarantine_feeds(spark, {t: raw[t] for t in RAW_TABLES}, io.REQUIRED_VALUES, root or io.default_root(spark))


def publish_staging(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    w = _w(spark, folder, as_of)
    rows = []
    for name in Warehouse.STAGING:
        df = _published(w.model(name), "staging", name)
        rows.append(("staging", name, df.count()))
    return spark.createDataFrame(rows, "layer string, table_name string, rows bigint")


def export_tables_csv(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    raw = RawTables(spark, folder)
    target = target or os.path.join(io.default_root(spark), "exports")
    return io.export_tables_csv(spark, {t: raw[t] for t in RAW_TABLES}, target)


def adhoc_sql(spark: SparkSession, folder: str, sql: str | None = None, root: str | None = None, **args) -> DataFrame:
    """Run a trusted SELECT over the marts and metric tables it names (default: revenue by store city).

    With ``root`` they are read from a previous ``warehouse_rebuild`` under that folder, else built from the feeds.
    """
    w = Warehouse(spark, folder, stored=root)
    sql = sql or ("SELECT store_city, SUM(revenue) AS revenue, COUNT(*) AS orders FROM fact_orders "
                  "WHERE order_status = :status GROUP BY store_city")
    if not args and ":status" in sql:
        args = {"status": orders.DELIVERED}
    named = set(re.findall(r"\w+", sql.lower()))
    for layer, name in Warehouse.MODELS:
        if layer in ("marts", "metrics") and name in named:
            w.model(name).createOrReplaceTempView(name)
    return io.adhoc_sql(spark, sql, **args)



# whole pipeline, dashboard and streams -------------------------------------------
def warehouse_rebuild(spark: SparkSession, folder: str, root: str | None = None, as_of=DEFAULT_AS_OF,
                      calendar_start=DEFAULT_CALENDAR_START) -> DataFrame:
    from .rebuild import warehouse_rebuild as rebuild
    return rebuild(spark, folder, root, as_of, calendar_start)


def dashboard_overview(spark: SparkSession, folder: str, start=None, end=None, as_of=DEFAULT_AS_OF) -> DataFrame:
    from .dashboard import dashboard_overview as overview
    s, e = _range(start, end, as_of)
    return overview(_w(spark, folder, as_of), s, e)


def streaming_daily_conversion(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    from ..streaming.incremental import streaming_daily_conversion as run
    return run(spark, os.path.join(folder, "app_events.parquet"), base)


def streaming_store_daily(spark: SparkSession, folder: str, base: str | None = None) -> DataFrame:
    from ..streaming.incremental import streaming_store_daily as run
    return run(spark, os.path.join(folder, "delivery_orders.parquet"), base)
