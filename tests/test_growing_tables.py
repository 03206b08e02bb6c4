"""Tasks of growing tables stay small, and rows are not shuffled more often than needed."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from dashcart.operators import checks, customers, metrics, products, repeat_business
from dashcart.operators.orders import DELIVERED
from dashcart.plans import reports
from dashcart.plans.warehouse import Warehouse


@pytest.fixture()
def no_broadcast(spark):
    """Joins as they are between large tables."""
    names = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in names}
    for k in names:
        spark.conf.set(k, "-1")
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _plan(df) -> str:
    """The plan that ran."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def _orders(spark):
    """Made-up orders 0..99 of ten customers; every fourth is cancelled."""
    i = F.col("id")
    money = [F.lit(10).cast("decimal(18,2)").alias(c) for c in ("revenue", "discount", "delivery_fee")]
    return spark.range(100).select(
        i.cast("string").alias("order_id"), (i % 10).cast("string").alias("customer_id"),
        F.when(i % 4 == 0, "CANCELLED").otherwise(DELIVERED).alias("order_status"), F.lit(dt.date(2026, 1, 1)).alias("order_date"),
        F.lit(9).cast("bigint").alias("actual_delivery_minutes"), F.lit(True).alias("is_on_time"), F.lit(2).cast("bigint").alias("item_count"), *money)


def _items(spark):
    """Two made-up lines per order, of the products 0 and 1; the first order's lines are there twice."""
    i, price = F.col("id"), F.lit(5).cast("decimal(18,2)")
    lines = spark.range(200).select(
        i.cast("string").alias("item_id"), F.floor(i / 2).cast("string").alias("order_id"), (i % 2).cast("string").alias("product_id"),
        F.lit(1).cast("bigint").alias("quantity"), price.alias("unit_price"), F.lit(False).alias("is_substituted"), price.alias("line_revenue"))
    return lines.union(lines.where(F.col("order_id").isin("1")))


def test_baskets_are_not_gathered_in_few_tasks(spark, no_broadcast):
    pairs = repeat_business.basket_affinity(_items(spark), _orders(spark))
    assert "REPARTITION_BY_NUM" in _plan(pairs)
    assert [(r.product_a, r.product_b, r.orders_together, r.orders_a) for r in pairs.collect()] == [("0", "1", 75, 75)]


def test_customer_statistics_keep_orders_dealt_out(spark, no_broadcast):
    issues = spark.range(3).select(F.col("id").cast("string").alias("issue_id"), F.lit("1").alias("order_id"),
                                   F.lit(1).cast("decimal(18,2)").alias("refund_amount"), F.lit("Item missing").alias("issue_type"))
    stats = customers.customer_order_stats(_orders(spark), issues)
    assert "REPARTITION_BY_NUM" in _plan(stats)
    assert sum(r.total_orders for r in stats.collect()) == 75


def test_customer_dimension_keeps_customers_dealt_out(spark, data_dir, no_broadcast):
    w = Warehouse(spark, f"{data_dir}/sf0.001")
    tiers = reports.value_tiers(w.customer_ltv)
    assert re.search(r"hashpartitioning\(customer_id#\d+, \d+\), REPARTITION_BY_NUM", _plan(tiers))
    assert sum(r.customers for r in tiers.collect()) == w.customer_ltv.count() > 0


def test_reference_check_keeps_keys_dealt_out(spark, no_broadcast):
    found = checks.check_references(_items(spark), "order_id", _orders(spark).where("order_id <> '1'"), "order_id", "lines")
    assert "REPARTITION_BY_NUM" in _plan(found)
    assert [tuple(r) for r in found.collect()] == [("lines", "1", 4)]


def test_product_sales_do_not_repeat_lines_for_distinct_counts(spark, no_broadcast):
    sales = products.product_sales(_items(spark), _orders(spark))
    plan = _plan(sales)
    assert "Expand" not in plan and "REPARTITION_BY_NUM" in plan
    assert sorted((r.product_id, r.total_orders, r.total_line_items, r.total_units_sold) for r in sales.collect()) == [("0", 75, 75, 76), ("1", 75, 75, 76)]


def test_daily_revenue_shuffles_the_fact_once(spark):
    text = [c for c in metrics.REVENUE_DAILY_KEYS if c not in ("order_date", "is_pass_member")]
    numbers = [c for c in metrics.REVENUE_DAILY_INPUTS if c not in ("has_order_issue", "is_on_time")]
    i = F.col("id")
    fact = spark.range(40).select(
        F.date_add(F.lit(dt.date(2026, 1, 1)), (i % 2).cast("int")).alias("order_date"), *[F.concat(F.lit("x"), (i % 2).cast("string")).alias(c) for c in text],
        (i % 2 == 0).alias("is_pass_member"), i.cast("string").alias("order_id"), (i % 4).cast("string").alias("customer_sk"),
        *[F.lit(1).cast("int" if c.startswith("is_") else "decimal(18,2)" if c in ("revenue", "discount", "delivery_fee", "refund_amount", "net_revenue")
                        else "bigint").alias(c) for c in numbers],
        F.lit(False).alias("has_order_issue"), F.lit(True).alias("is_on_time"))
    daily = metrics.revenue_daily(fact)
    assert _plan(daily).count("Exchange hashpartitioning") == 1
    assert [(r.total_orders, r.unique_customers) for r in daily.collect()] == [(20, 2), (20, 2)]
