"""Fixed answers to the business questions the analytics assistant advertises,
plus ``star_metrics``, which groups named measures by any star-schema attribute.

Dimensions are joined only when a question needs them; the fixed-size store,
rider, product and calendar dimensions are small enough for Spark's size-checked
broadcast join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expr import MONEY, pct
from ..operators import operations, orders, products
from ..operators.orders import DELIVERED
from ..operators.staging import half_up_sql


def _d(x) -> dt.date:
    return x if isinstance(x, dt.date) else dt.date.fromisoformat(str(x))


def delivery_time_by_city(fact: DataFrame) -> DataFrame:
    return fact.groupBy("store_city").agg(F.avg("actual_delivery_minutes").alias("avg_delivery_minutes"),
                                          F.count(F.lit(1)).alias("orders"))


def delivery_time_by_membership(fact: DataFrame) -> DataFrame:
    return fact.groupBy("is_pass_member").agg(F.avg("actual_delivery_minutes").alias("avg_delivery_minutes"),
                                              F.count(F.lit(1)).alias("orders"))


def top_stores_by_revenue(fact: DataFrame, stores: DataFrame, n: int = 10) -> DataFrame:
    """Stores by order revenue over all statuses (the stated revenue rule)."""
    j = fact.select("store_sk", "revenue").join(stores.select("store_sk", "store_id", "city_name", "locality"),
                                                "store_sk", "inner")
    return (j.groupBy("store_id", "city_name", "locality")
            .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("orders"))
            .orderBy(F.col("revenue").desc_nulls_last(), F.col("store_id").asc()).limit(n)
            .select("store_id", "city_name", "locality", "revenue", "orders"))


def rider_on_time(fact: DataFrame, riders: DataFrame) -> DataFrame:
    """On-time % per known rider; undelivered orders count as late."""
    j = fact.select("rider_sk", "is_on_time").join(riders.select("rider_sk", "rider_id", "full_name"),
                                                   "rider_sk", "inner")
    g = j.groupBy("rider_id", "full_name").agg(F.count(F.lit(1)).alias("deliveries"),
                                               F.count_if(F.col("is_on_time")).alias("_on_time"))
    return g.select("rider_id", "full_name", "deliveries", pct(F.col("_on_time"), F.col("deliveries")).alias("on_time_pct"))


def issues_by_category(dim_products: DataFrame) -> DataFrame:
    return dim_products.groupBy("category_name").agg(F.sum("total_issues").cast("bigint").alias("total_issues"),
                                                      F.count(F.lit(1)).alias("products"))


def monthly_revenue(fact: DataFrame, dim_date: DataFrame, year: int = 2025) -> DataFrame:
    """Revenue (all statuses) and orders per month of ``year`` through the calendar dimension."""
    cal = dim_date.where(F.col("year") == year).select("date_key", "month_number", "month_name")
    j = fact.select("order_date_key", "revenue").join(cal, F.col("order_date_key") == F.col("date_key"), "inner")
    return (j.groupBy("month_number", "month_name")
            .agg(F.sum("revenue").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("orders"))
            .select(F.col("month_number").cast("int").alias("month_number"), "month_name", "revenue", "orders"))


def top_perishables(dim_products: DataFrame, n: int = 10) -> DataFrame:
    return (dim_products.where(F.col("is_perishable"))
            .orderBy(F.col("total_units_sold").desc(), F.col("product_id").asc()).limit(n)
            .select("product_id", "product_name", "category_name", "total_units_sold", "total_revenue"))


def best_store_last_month(fact: DataFrame, stores: DataFrame, as_of) -> DataFrame:
    """The store with the highest on-time % in the calendar month before ``as_of`` (ties: lowest id)."""
    a = _d(as_of)
    this_month = a.replace(day=1)
    prev_month = (this_month - dt.timedelta(days=1)).replace(day=1)
    rows = fact.where(F.col("store_sk").isNotNull()
                      & (F.col("order_date") >= F.lit(prev_month)) & (F.col("order_date") < F.lit(this_month)))
    j = rows.select("store_sk", "is_on_time").join(stores.select("store_sk", "store_id", "city_name", "locality"),
                                                   "store_sk", "inner")
    g = j.groupBy("store_id", "city_name", "locality").agg(F.count(F.lit(1)).alias("orders"),
                                                           F.count_if(F.col("is_on_time")).alias("_on_time"))
    return (g.select("store_id", "city_name", "locality", "orders",
                     (F.col("_on_time").cast("double") * 100 / F.col("orders")).alias("on_time_pct"))
            .orderBy(F.col("on_time_pct").desc(), F.col("store_id").asc()).limit(1))


def category_revenue_trend(items: DataFrame, orders: DataFrame, products: DataFrame, start, end) -> DataFrame:
    """Delivered line revenue and units per category and month, from basket lines."""
    o = orders.where((F.col("order_status") == DELIVERED)
                     & F.col("order_date").between(F.lit(_d(start)), F.lit(_d(end)))).select("order_id", "order_date")
    j = (items.select("order_id", "product_id", "quantity", "line_revenue").join(o, "order_id", "inner")
         .join(products.select("product_id", "category_name"), "product_id", "inner"))
    return (j.groupBy("category_name", F.trunc("order_date", "month").alias("month"))
            .agg(F.sum("line_revenue").cast(MONEY).alias("revenue"), F.sum("quantity").cast("bigint").alias("units")))


# Named measures over the star schema. ``profit`` lives on the product dimension.
def _measures() -> dict[str, Column]:
    return {
        "revenue": F.sum("revenue").cast(MONEY),
        "orders": F.count(F.lit(1)),
        "delivery_time": F.avg("actual_delivery_minutes"),
        "on_time_rate": F.count_if(F.col("is_on_time")).cast("double") * 100 / F.count(F.lit(1)),
    }


_DIM_KEYS = {"dim_customers": "customer_sk", "dim_dark_stores": "store_sk", "dim_delivery_partners": "rider_sk",
             "dim_products": ("primary_product_sk", "product_sk"), "dim_date": ("order_date_key", "date_key")}


def star_metrics(fact: DataFrame, dims: dict[str, DataFrame], measures: list[str], by: list[str],
                 where: Column | None = None) -> DataFrame:
    """Named measures (revenue, orders, delivery_time, on_time_rate, profit) grouped by star attributes.

    ``by`` names fact columns or ``dimension.attribute`` pairs; only the named
    dimensions are joined. ``profit`` is the product dimension's gross profit and
    is valid only when grouping the product dimension itself (no fact join).
    """
    if measures == ["profit"]:
        base = dims["dim_products"]
        keys = [b.split(".", 1)[-1] for b in by]
        df = base if where is None else base.where(where)
        return df.groupBy(*keys).agg(F.sum("gross_profit").cast(MONEY).alias("profit"))
    df = fact
    group_cols = []
    for b in by:
        if "." in b:
            dim, attr = b.split(".", 1)
            key = _DIM_KEYS[dim]
            fk, pk = (key, key) if isinstance(key, str) else key
            alias = f"{dim}__{attr}"
            if alias not in df.columns:
                d = dims[dim].select(F.col(pk).alias(f"_{dim}_pk"), F.col(attr).alias(alias))
                df = df.join(d, df[fk] == d[f"_{dim}_pk"], "left")
            group_cols.append(F.col(alias).alias(attr))
        else:
            group_cols.append(F.col(b))
    if where is not None:
        df = df.where(where)
    m = _measures()
    return df.groupBy(*group_cols).agg(*[m[name].alias(name) for name in measures])



# Reference SQL (DuckDB over the raw tables) for the questions at their default parameters.
_FACT = f"WITH f AS ({orders.FACT_ORDERS_SQL})"

CITY_DELIVERY_TIME_SQL = f"""{_FACT}
SELECT store_city, avg(actual_delivery_minutes) AS avg_delivery_minutes, count(*) AS orders FROM f GROUP BY store_city
"""

MEMBERSHIP_DELIVERY_TIME_SQL = f"""{_FACT}
SELECT is_pass_member, avg(actual_delivery_minutes) AS avg_delivery_minutes, count(*) AS orders
FROM f GROUP BY is_pass_member
"""

TOP_STORES_SQL = f"""{_FACT}, ds AS ({operations.DIM_STORES_SQL})
SELECT ds.store_id, ds.city_name, ds.locality, CAST(sum(f.revenue) AS DECIMAL(18, 2)) AS revenue, count(*) AS orders
FROM f JOIN ds ON f.store_sk = ds.store_sk
GROUP BY ds.store_id, ds.city_name, ds.locality ORDER BY revenue DESC NULLS LAST, ds.store_id LIMIT 10
"""

RIDER_ON_TIME_SQL = f"""{_FACT}, dr AS ({operations.DIM_RIDERS_SQL})
SELECT dr.rider_id, dr.full_name, count(*) AS deliveries,
       {half_up_sql('100 * count(*) FILTER (WHERE f.is_on_time)', 'count(*)', 2)} AS on_time_pct
FROM f JOIN dr ON f.rider_sk = dr.rider_sk GROUP BY dr.rider_id, dr.full_name
"""

PERISHABLE_SELLERS_SQL = f"""WITH p AS ({products.DIM_PRODUCTS_SQL})
SELECT product_id, product_name, category_name, total_units_sold, total_revenue FROM p
WHERE is_perishable ORDER BY total_units_sold DESC, product_id LIMIT 10
"""

CATEGORY_ISSUES_SQL = f"""WITH p AS ({products.DIM_PRODUCTS_SQL})
SELECT category_name, CAST(sum(total_issues) AS BIGINT) AS total_issues, count(*) AS products
FROM p GROUP BY category_name
"""

BEST_STORE_SQL = f"""{_FACT}, ds AS ({operations.DIM_STORES_SQL})
SELECT ds.store_id, ds.city_name, ds.locality, count(*) AS orders,
       100.0 * count(*) FILTER (WHERE f.is_on_time) / count(*) AS on_time_pct
FROM f JOIN ds ON f.store_sk = ds.store_sk
WHERE f.order_date >= DATE '2026-06-01' AND f.order_date < DATE '2026-07-01'
GROUP BY ds.store_id, ds.city_name, ds.locality ORDER BY on_time_pct DESC, ds.store_id LIMIT 1
"""

CATEGORY_MONTHS_SQL = """
SELECT p.category_name, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
       CAST(sum(i.line_revenue) AS DECIMAL(18, 2)) AS revenue, CAST(sum(i.quantity) AS BIGINT) AS units
FROM stg_order_items i
JOIN stg_orders o ON i.order_id = o.order_id AND o.order_status = 'DELIVERED'
     AND o.order_date BETWEEN DATE '2025-07-01' AND DATE '2026-06-30'
JOIN stg_products p ON i.product_id = p.product_id
GROUP BY p.category_name, month
"""

MONTHLY_REVENUE_SQL = f"""{_FACT}
SELECT CAST(month(order_date) AS INTEGER) AS month_number, strftime(order_date, '%B') AS month_name,
       CAST(sum(revenue) AS DECIMAL(18, 2)) AS revenue, count(*) AS orders
FROM f WHERE order_date_key IS NOT NULL AND year(order_date) = 2025 GROUP BY 1, 2
"""

STORE_CITY_PLATFORM_MEASURES_SQL = f"""{_FACT}, ds AS ({operations.DIM_STORES_SQL})
SELECT ds.city_name, f.platform, CAST(sum(f.revenue) AS DECIMAL(18, 2)) AS revenue, count(*) AS orders,
       avg(f.actual_delivery_minutes) AS delivery_time,
       CAST(count(*) FILTER (WHERE f.is_on_time) AS DOUBLE) * 100 / count(*) AS on_time_rate
FROM f LEFT JOIN ds ON f.store_sk = ds.store_sk
GROUP BY ds.city_name, f.platform
"""

DELIVERED_REVENUE_BY_CITY_SQL = f"""{_FACT}
SELECT store_city, CAST(sum(revenue) AS DECIMAL(28, 2)) AS revenue, count(*) AS orders FROM f WHERE order_status = 'DELIVERED'
GROUP BY store_city
"""
