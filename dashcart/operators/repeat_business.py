"""Repeat business: monthly retention of customer cohorts, and products bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import MONEY
from ..functions.session import deal_out
from .orders import DELIVERED


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Per month of first purchase and month since: how many of those customers bought again, and for how much.

    Double-loaded orders count once. The orders are reduced to one row per
    customer and month before any window, so a customer with very many orders
    has at most one row per calendar month. Months without purchases have rows
    too, up to the month of the latest delivered order.
    """
    once = (orders.where(F.col("order_status") == DELIVERED)
            .select("order_id", "customer_id", F.trunc("order_date", "month").alias("month"), "revenue").distinct())
    active = once.groupBy("customer_id", "month").agg(F.sum("revenue").alias("_revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    cells = (active.withColumn("cohort_month", first).groupBy("cohort_month", "month")
             .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("_revenue").alias("revenue")))
    # From here on there is at most one row per pair of calendar months.
    latest = F.max("month").over(Window.partitionBy(F.lit(1)))
    months = F.months_between("month", "cohort_month").cast("int")
    cells = cells.withColumns({"_latest": latest, "months_since": months})
    cohorts = cells.where("months_since = 0").select(
        "cohort_month", F.col("active_customers").alias("cohort_customers"),
        F.explode(F.sequence(F.lit(0), F.months_between("_latest", "cohort_month").cast("int"))).alias("months_since"))
    bought = F.coalesce(F.col("active_customers"), F.lit(0))
    return (cohorts.join(cells.select("cohort_month", "months_since", "active_customers", "revenue"),
                         ["cohort_month", "months_since"], "left")
            .select("cohort_month", "months_since", "cohort_customers", bought.cast("bigint").alias("active_customers"),
                    (100.0 * bought / F.col("cohort_customers")).alias("retention_pct"),
                    F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("revenue")))


def basket_affinity(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Every pair of products that share a delivered order: how often, and how much more often than by chance.

    A basket is the set of products on one order's lines, however often these
    were loaded. Pairs are formed within single baskets and counted map-side, so a product on
    a tenth of all lines only adds to counts; the result is bounded by the catalogue, not by the orders.
    Baskets are dealt out over all partitions, as a task keeps a count for every pair that it meets.
    """
    delivered = orders.where(F.col("order_status") == DELIVERED).select("order_id")
    lines = (items.where(F.col("quantity") > 0).join(deal_out(delivered, "order_id"), "order_id", "left_semi")
             .select("order_id", "product_id").distinct())
    pairs = (lines.withColumnRenamed("product_id", "product_a").join(lines.withColumnRenamed("product_id", "product_b"), "order_id")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    sold = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    baskets = lines.select("order_id").distinct().count()
    together, a, b = F.col("orders_together"), F.col("orders_a"), F.col("orders_b")
    return (pairs.join(sold.select(F.col("product_id").alias("product_a"), F.col("n").alias("orders_a")), "product_a")
            .join(sold.select(F.col("product_id").alias("product_b"), F.col("n").alias("orders_b")), "product_b")
            .select("product_a", "product_b", "orders_together", "orders_a", "orders_b",
                    (together / a).alias("confidence_ab"), (together / b).alias("confidence_ba"),
                    (together.cast("double") * F.lit(baskets) / (a.cast("double") * b)).alias("lift")))


# Reference SQL (DuckDB over the raw tables, staging CTEs added by ``staging.with_staging``).
COHORT_RETENTION_SQL = """
WITH o AS (SELECT DISTINCT order_id, customer_id, CAST(date_trunc('month', order_date) AS DATE) AS m, revenue
           FROM stg_orders WHERE order_status = 'DELIVERED'),
     c AS (SELECT customer_id, min(m) AS cohort_month FROM o GROUP BY customer_id),
     n AS (SELECT cohort_month, count(*) AS cohort_customers FROM c GROUP BY cohort_month),
     g AS (SELECT cohort_month, cohort_customers,
                  unnest(range(0, date_diff('month', cohort_month, (SELECT max(m) FROM o)) + 1)) AS months_since FROM n),
     s AS (SELECT c.cohort_month, date_diff('month', c.cohort_month, o.m) AS months_since,
                  count(DISTINCT o.customer_id) AS active, sum(o.revenue) AS revenue
           FROM o JOIN c ON o.customer_id = c.customer_id GROUP BY ALL)
SELECT g.cohort_month, CAST(g.months_since AS INTEGER) AS months_since, g.cohort_customers,
       coalesce(s.active, 0) AS active_customers, 100.0 * coalesce(s.active, 0) / g.cohort_customers AS retention_pct,
       CAST(coalesce(s.revenue, 0) AS DECIMAL(18, 2)) AS revenue
FROM g LEFT JOIN s ON g.cohort_month = s.cohort_month AND g.months_since = s.months_since
"""

BASKET_AFFINITY_SQL = """
WITH l AS (SELECT DISTINCT order_id, product_id FROM stg_order_items WHERE quantity > 0
             AND order_id IN (SELECT order_id FROM stg_orders WHERE order_status = 'DELIVERED')),
     p AS (SELECT product_id, count(*) AS n FROM l GROUP BY product_id),
     t AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
           FROM l x JOIN l y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL)
SELECT t.product_a, t.product_b, t.orders_together, a.n AS orders_a, b.n AS orders_b,
       t.orders_together / a.n AS confidence_ab, t.orders_together / b.n AS confidence_ba,
       t.orders_together * (SELECT count(DISTINCT order_id) FROM l) / (a.n * b.n) AS lift
FROM t JOIN p a ON t.product_a = a.product_id JOIN p b ON t.product_b = b.product_id
"""
