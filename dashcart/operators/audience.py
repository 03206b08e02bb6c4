"""How many different people ordered, over any stretch of days, without counting anyone twice.

Distinct counts of single days cannot be added up. So each day keeps a sketch of
its customers, a few kilobytes however many there are, and the sketches of
several days merge into that of all of them. Orders are read once, for the sketches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def daily_customer_sketches(orders: DataFrame, precision: int = 15) -> DataFrame:
    """A HyperLogLog sketch of the customers per order date; the standard error is 1.04 / sqrt(2**precision), 0.6% by default."""
    return (orders.where(F.col("customer_id") != "").groupBy("order_date")
            .agg(F.hll_sketch_agg("customer_id", precision).alias("customers")))


def _merged(a: Column, b: Column) -> Column:
    return F.coalesce(F.hll_union(a, b), a, b)


def active_customers(sketches: DataFrame, start: dt.date, end: dt.date, widths: tuple[int, ...] = (1, 7, 30)) -> DataFrame:
    """Per date from ``start`` to ``end``: different customers in the ``width`` days up to it, for each width.

    Merging a day twice changes nothing, so stretches double in length until two
    overlapping ones cover the width: thirty days take five merges, not thirty.
    There is one small row per calendar day, whatever the number of orders.
    """
    first = start - dt.timedelta(days=max(widths) - 1)
    days = sketches.sparkSession.range((end - first).days + 1).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("order_date"))
    rows, by_date = days.join(sketches, "order_date", "left").withColumnRenamed("customers", "days_1"), Window.orderBy("order_date")
    known = 1
    while 2 * known <= max(widths):
        rows = rows.withColumn(f"days_{2 * known}", _merged(F.col(f"days_{known}"), F.lag(f"days_{known}", known).over(by_date)))
        known *= 2
    counts = []
    for width in widths:
        half = 1 << width.bit_length() - 1
        whole = F.col(f"days_{half}")
        if width > half:
            whole = _merged(whole, F.lag(f"days_{half}", width - half).over(by_date))
        counts.append(F.coalesce(F.hll_sketch_estimate(whole), F.lit(0)).cast("double").alias(f"customers_{width}d"))
    return rows.select("order_date", *counts).where(F.col("order_date") >= F.lit(start))
