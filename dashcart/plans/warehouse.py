"""Wiring of the whole model graph over one folder of raw feeds.

``Warehouse`` builds each model lazily, once per instance, as a DataFrame
composed from the operator functions: staging -> intermediate -> star schema ->
metric tables. Nothing is collected; callers decide what to write or show.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..operators import churn, dates, customers, metrics, operations, orders, products, staging
from ..sources import io
from ..sources.raw import RawTables

DEFAULT_AS_OF = staging.DEFAULT_AS_OF
DEFAULT_CALENDAR_START = dt.date(2022, 1, 1)


def to_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


class Warehouse:
    """All models of the quick-commerce warehouse over the raw feeds in ``folder``.

    With ``stored``, the root folder of an earlier rebuild, models are read from
    their current stored version where there is one, instead of being built.
    """

    def __init__(self, spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF,
                 calendar_start=DEFAULT_CALENDAR_START, raw: RawTables | None = None, stored: str | None = None):
        self.spark = spark
        self.folder = folder
        self.as_of = to_date(as_of)
        self.calendar_start = to_date(calendar_start)
        self.raw = raw or RawTables(spark, folder)
        self.stored = stored

    # staging ---------------------------------------------------------------
    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.clean_orders(self.raw["delivery_orders"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.clean_order_items(self.raw["order_items"])

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.clean_customers(self.raw["customers"], self.as_of)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.clean_products(self.raw["products"])

    @cached_property
    def stg_dark_stores(self) -> DataFrame:
        return staging.clean_stores(self.raw["dark_stores"], self.as_of)

    @cached_property
    def stg_delivery_partners(self) -> DataFrame:
        return staging.clean_riders(self.raw["delivery_partners"], self.as_of)

    @cached_property
    def stg_order_issues(self) -> DataFrame:
        return staging.clean_issues(self.raw["order_issues"])

    @cached_property
    def stg_events(self) -> DataFrame:
        return staging.clean_events(self.raw["app_events"])

    @cached_property
    def stg_marketing_spend(self) -> DataFrame:
        return staging.clean_spend(self.raw["marketing_spend"])

    STAGING = ["stg_orders", "stg_order_items", "stg_customers", "stg_products", "stg_dark_stores",
               "stg_delivery_partners", "stg_order_issues", "stg_events", "stg_marketing_spend"]

    # intermediate ----------------------------------------------------------
    @cached_property
    def int_orders_enriched(self) -> DataFrame:
        return orders.enrich_orders(self.stg_orders, self.stg_order_items, self.stg_customers,
                                    self.stg_dark_stores, self.stg_delivery_partners, self.stg_order_issues)

    @cached_property
    def keyed_orders(self) -> DataFrame:
        """``int_orders_enriched`` with the working columns from which the order fact is made too."""
        return orders.enrich_orders(self.stg_orders, self.stg_order_items, self.stg_customers, self.stg_dark_stores,
                                    self.stg_delivery_partners, self.stg_order_issues, self.stg_products,
                                    orders.customer_dimension_keys(self.stg_customers, self.stg_orders), repeat=False)

    @cached_property
    def customer_order_stats(self) -> DataFrame:
        return customers.customer_order_stats(self.stg_orders, self.stg_order_issues, self.as_of)

    def customer_history(self, best_is_five: bool = False) -> DataFrame:
        return customers.customer_history(self.stg_orders, self.stg_customers, self.stg_order_issues, self.as_of,
                                          best_is_five)

    @cached_property
    def int_customer_orders(self) -> DataFrame:
        return self.customer_history()

    @cached_property
    def int_customer_churn_features(self) -> DataFrame:
        return customers.churn_features(self.stg_customers, self.stg_orders, self.stg_order_issues,
                                        self.stg_events, self.as_of)

    @cached_property
    def product_sales(self) -> DataFrame:
        return products.product_sales(self.stg_order_items, self.stg_orders)

    @cached_property
    def int_product_revenue(self) -> DataFrame:
        return products.product_profitability(self.product_sales, self.stg_products, self.stg_order_issues)

    # star schema -----------------------------------------------------------
    @cached_property
    def dim_customers(self) -> DataFrame:
        return customers.dim_customers(self.stg_customers, self.int_customer_orders,
                                       self.int_customer_churn_features)

    @cached_property
    def dim_products(self) -> DataFrame:
        return products.dim_products(self.stg_products, self.int_product_revenue)

    def dim_dark_stores_for(self, normalize_store_ids: bool = False) -> DataFrame:
        return operations.dim_stores(self.stg_dark_stores, self.stg_delivery_partners, self.stg_orders,
                                     normalize_store_ids)

    @cached_property
    def dim_dark_stores(self) -> DataFrame:
        return self.dim_dark_stores_for()

    def dim_delivery_partners_for(self, normalize_store_ids: bool = False) -> DataFrame:
        return operations.dim_riders(self.stg_delivery_partners, self.stg_dark_stores, self.stg_orders,
                                     normalize_store_ids)

    @cached_property
    def dim_delivery_partners(self) -> DataFrame:
        return self.dim_delivery_partners_for()

    @cached_property
    def dim_date(self) -> DataFrame:
        return dates.dim_date(self.spark, self.as_of, self.calendar_start)

    @cached_property
    def primary_product(self) -> DataFrame:
        return orders.primary_product(self.stg_order_items, self.stg_products)

    @cached_property
    def fact_orders(self) -> DataFrame:
        start, end = orders.calendar_bounds(self.as_of, self.calendar_start)
        keys = orders.customer_dimension_keys(self.stg_customers, self.stg_orders)
        keyed = orders.enrich_orders(self.stg_orders, self.stg_order_items, self.stg_customers, self.stg_dark_stores,
                                     self.stg_delivery_partners, self.stg_order_issues, self.stg_products, keys)
        return orders.fact_orders(keyed, self.stg_dark_stores, self.stg_delivery_partners, start, end)

    # metric tables ---------------------------------------------------------
    @cached_property
    def revenue_daily(self) -> DataFrame:
        return metrics.revenue_daily(self.fact_orders)

    @cached_property
    def conversion_rate(self) -> DataFrame:
        return metrics.daily_conversion(self.stg_events)

    @cached_property
    def funnel_stages(self) -> DataFrame:
        return metrics.funnel_stages(self.conversion_rate)

    @cached_property
    def marketing_performance(self) -> DataFrame:
        return metrics.marketing_attribution(self.stg_marketing_spend, self.stg_orders)

    @cached_property
    def customer_ltv(self) -> DataFrame:
        return customers.customer_ltv(self.dim_customers)

    @cached_property
    def product_performance(self) -> DataFrame:
        return products.product_performance(self.dim_products)

    # churn model -----------------------------------------------------------
    @cached_property
    def churn_scores(self) -> DataFrame:
        return churn.churn_scores(self.int_customer_churn_features)

    @cached_property
    def churn_risk_bands(self) -> DataFrame:
        return churn.churn_risk_bands(self.churn_scores, self.dim_customers)

    # the published model list: (layer, name)
    MODELS = ([("staging", n) for n in STAGING]
              + [("intermediate", n) for n in ["int_orders_enriched", "int_customer_orders",
                                                "int_customer_churn_features", "int_product_revenue"]]
              + [("marts", n) for n in ["fact_orders", "dim_customers", "dim_products", "dim_dark_stores",
                                        "dim_delivery_partners", "dim_date"]]
              + [("metrics", n) for n in ["revenue_daily", "conversion_rate", "funnel_stages",
                                          "marketing_performance", "customer_ltv", "product_performance"]])

    def model(self, name: str) -> DataFrame:
        """A published model by name: its stored rows if this warehouse reads stored models and has it, else built from the feeds."""
        if self.stored and name not in self.__dict__:
            layer = next(layer for layer, known in self.MODELS if known == name)
            rows = io.stored_table(self.spark, self.stored, layer, name)
            if rows is not None:
                self.__dict__[name] = rows
        return getattr(self, name)
