"""Days on which a store had far fewer or far more orders than is normal for it on that weekday."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import upper_trim


def _median(values: Column) -> Column:
    """Median of an array, the mean of the middle two if their number is even."""
    ordered, n = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))) / 2


def unusual_store_days(orders: DataFrame, start: dt.date, end: dt.date, weeks: int = 8, fewest: int = 4, limit: float = 3.5) -> DataFrame:
    """Orders per store and day, what was to be expected, and whether the day is unusual.

    The baseline of a day is the same weekday in each of the ``weeks`` before. Its
    median is the expectation, and the median absolute difference from it the
    spread, so that one odd week among them does not hide the next. Days without
    orders count as 0 from a store's first order on. With fewer than ``fewest``
    weeks of history there is no verdict. Repeated orders count once.
    """
    daily = (orders.where(F.col("order_date").between(F.lit(start), F.lit(end)) & (F.trim("store_id") != ""))
             .select(upper_trim("store_id").alias("store_id"), "order_date", "order_id").distinct()
             .groupBy("store_id", "order_date").agg(F.count(F.lit(1)).alias("orders")))
    # From here on there is one row per store and day.
    days = daily.groupBy("store_id").agg(F.min("order_date").alias("first")) \
        .select("store_id", F.explode(F.sequence("first", F.lit(end))).alias("order_date"))
    by_day = Window.partitionBy("store_id").orderBy("order_date")
    rows = (days.join(daily, ["store_id", "order_date"], "left").withColumn("orders", F.coalesce("orders", F.lit(0)).cast("bigint"))
            .withColumn("before", F.array_compact(F.array(*[F.lag("orders", 7 * k).over(by_day) for k in range(1, weeks + 1)])))
            .withColumn("expected_orders", F.when(F.size("before") >= fewest, _median(F.col("before")))))
    apart = _median(F.transform("before", lambda n: F.abs(n - F.col("expected_orders"))))
    return (rows.withColumn("score", (F.col("orders") - F.col("expected_orders")) / F.greatest(1.4826 * apart, F.lit(1.0)))
            .select("store_id", "order_date", "orders", "expected_orders", "score", (F.abs("score") > limit).alias("is_unusual")))


# Reference SQL (DuckDB over the raw tables, staging CTEs added by the staging module).
UNUSUAL_STORE_DAYS_SQL = """
WITH o AS (
  SELECT upper(trim(store_id)) AS store_id, order_date, count(DISTINCT order_id) AS orders FROM stg_orders
  WHERE trim(store_id) <> '' AND order_date BETWEEN DATE '2024-01-01' AND DATE '2026-06-30' GROUP BY 1, 2
), d AS (
  SELECT store_id, CAST(unnest(generate_series(min(order_date), DATE '2026-06-30', INTERVAL 1 DAY)) AS DATE) AS order_date FROM o GROUP BY store_id
), f AS (
  SELECT d.store_id, d.order_date, coalesce(o.orders, 0) AS orders FROM d LEFT JOIN o USING (store_id, order_date)
), b AS (
  SELECT f.store_id, f.order_date, f.orders, median(p.orders) AS expected, count(p.orders) AS n
  FROM f LEFT JOIN f p ON p.store_id = f.store_id AND p.order_date < f.order_date AND p.order_date >= f.order_date - 56
       AND (f.order_date - p.order_date) % 7 = 0
  GROUP BY ALL
), s AS (
  SELECT b.store_id, b.order_date, b.orders, CASE WHEN b.n >= 4 THEN b.expected END AS expected_orders,
         greatest(1.4826 * median(abs(p.orders - b.expected)), 1) AS spread
  FROM b LEFT JOIN f p ON p.store_id = b.store_id AND p.order_date < b.order_date AND p.order_date >= b.order_date - 56
       AND (b.order_date - p.order_date) % 7 = 0
  GROUP BY b.store_id, b.order_date, b.orders, b.n, b.expected
)
SELECT store_id, order_date, orders, expected_orders, (orders - expected_orders) / spread AS score,
       abs((orders - expected_orders) / spread) > 3.5 AS is_unusual
FROM s
"""
