"""Dashboard reports over the stored marts and metric tables.

Every report takes the mart it reads as a DataFrame and typed parameters and
returns a lazy DataFrame; it never reads the clock. Date ranges are inclusive.
Several reports keep the dashboard's established definitions on purpose (sums of
per-group distinct counts, unweighted means of ratios); the docstrings say so.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import MONEY, mean_round, pct, safe_div
from ..operators import customers, metrics, products
from ..operators.staging import half_up_sql, signed_half_up_sql


def default_range(as_of, days: int = 90) -> tuple[dt.date, dt.date]:
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    return as_of - dt.timedelta(days=days), as_of


def _in_range(df: DataFrame, col: str, start, end) -> DataFrame:
    return df.where(F.col(col).between(F.lit(_d(start)), F.lit(_d(end))))


def _d(x) -> dt.date:
    return x if isinstance(x, dt.date) else dt.date.fromisoformat(str(x))


def _dbl_ratio(num, den):
    return safe_div(num.cast("double"), den.cast("double"))


def monthly_kpis(daily: DataFrame, date) -> DataFrame:
    """Net revenue, orders, revenue per order, summed per-group customers and items for the month of ``date``.

    ``month_customers`` adds up each group's distinct customers, so a person who
    ordered in several groups counts several times (the dashboard's definition).
    """
    d = _d(date)
    m = daily.where((F.col("order_year") == d.year) & (F.col("order_month") == d.month))
    g = m.agg(F.sum("net_revenue").cast(MONEY).alias("month_revenue"),
              F.sum("total_orders").cast("bigint").alias("month_orders"),
              F.sum("unique_customers").cast("bigint").alias("month_customers"),
              F.sum("total_items_sold").cast("bigint").alias("month_items_sold"))
    return g.select("month_revenue", "month_orders",
                    _dbl_ratio(F.col("month_revenue"), F.col("month_orders")).alias("month_aov"),
                    "month_customers", "month_items_sold")


def business_kpis(daily: DataFrame, start, end) -> DataFrame:
    """KPI cards for a date range; minutes and on-time are unweighted means of the groups' values."""
    r = _in_range(daily, "order_date", start, end)
    g = r.agg(F.sum("gross_revenue").cast(MONEY).alias("gmv"), F.sum("net_revenue").cast(MONEY).alias("net_revenue"),
              F.sum("total_discount").alias("_disc"), F.sum("delivered_orders").alias("_dlv"),
              F.sum("total_orders").alias("_all"), F.avg("avg_delivery_minutes").alias("avg_delivery_minutes"),
              F.avg("on_time_pct").alias("on_time_pct"))
    return g.select("gmv", "net_revenue", _dbl_ratio(F.col("_disc"), F.col("gmv")).alias("discount_drag_rate"),
                    _dbl_ratio(F.col("_dlv"), F.col("_all")).alias("fulfilment_rate_pct"),
                    "avg_delivery_minutes", "on_time_pct")


def revenue_trend(daily: DataFrame, start, end) -> DataFrame:
    """Delivered gross revenue (fees excluded) and orders of every status per day."""
    return (_in_range(daily, "order_date", start, end).groupBy("order_date")
            .agg(F.sum("gross_revenue").cast(MONEY).alias("revenue"), F.sum("total_orders").cast("bigint").alias("orders")))


def resample_trend(trend: DataFrame, grain: str = "weekly") -> DataFrame:
    """Sum a daily trend into weeks ending Sunday or calendar months; empty periods between are 0."""
    d = F.col("order_date")
    if grain == "weekly":
        period, step = F.next_day(F.date_sub(d, 1), "Sun"), F.expr("INTERVAL 7 DAYS")
    elif grain == "monthly":
        period, step = F.trunc(d, "month"), F.expr("INTERVAL 1 MONTH")
    else:
        raise ValueError("grain must be 'weekly' or 'monthly'")
    sums = trend.groupBy(period.alias("_p")).agg(F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
    # The spine has one row per period between the first and last: bounded by the calendar.
    bounds = sums.agg(F.min("_p").alias("_lo"), F.max("_p").alias("_hi")).where(F.col("_lo").isNotNull())
    spine = bounds.select(F.explode(F.sequence("_lo", "_hi", step)).alias("_p"))
    out = spine.join(F.broadcast(sums), "_p", "left")
    label = F.col("_p") if grain == "weekly" else F.last_day("_p")
    return out.select(label.alias("period_end"),
                      F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY)).cast(MONEY).alias("revenue"),
                      F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"))


def revenue_by_platform(daily: DataFrame, start, end) -> DataFrame:
    return (_in_range(daily, "order_date", start, end).groupBy("platform")
            .agg(F.sum("gross_revenue").cast(MONEY).alias("revenue"), F.sum("total_orders").cast("bigint").alias("orders")))


def top_products(perf: DataFrame, n: int = 20) -> DataFrame:
    """The n products with the highest delivered revenue (ties by product id)."""
    return (perf.orderBy(F.col("total_revenue").desc(), F.col("product_id").asc()).limit(n)
            .select("product_id", "product_name", "category_name", "brand_name",
                    F.col("total_revenue").alias("revenue"), F.col("total_units_sold").alias("units"),
                    F.col("realised_margin_pct").alias("margin_pct"), "sales_performance"))


def category_breakdown(perf: DataFrame) -> DataFrame:
    """Revenue, units and share of revenue per category (case variants stay separate)."""
    g = perf.groupBy(F.col("category_name").alias("category")).agg(
        F.sum("total_revenue").cast(MONEY).alias("revenue"), F.sum("total_units_sold").cast("bigint").alias("units"))
    # ``g`` has one row per category, so a window over all of it is small.
    return (g.withColumn("_total", F.sum("revenue").over(Window.partitionBy()))
            .select("category", "revenue", "units",
                    safe_div(F.col("revenue").cast("double") * 100, F.col("_total").cast("double"))
                    .alias("revenue_share_pct")))


def customer_segments(ltv: DataFrame) -> DataFrame:
    return ltv.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("lifetime_revenue").cast(MONEY).alias("total_ltv"),
        F.avg(F.col("lifetime_revenue").cast("double")).alias("avg_ltv"),
        F.avg(F.col("total_orders").cast("double")).alias("avg_orders"))


def value_tiers(ltv: DataFrame) -> DataFrame:
    return ltv.groupBy("value_tier").agg(F.count(F.lit(1)).alias("customers"),
                                         F.avg(F.col("lifetime_revenue").cast("double")).alias("avg_ltv"))


def conversion_funnel(stages: DataFrame, start, end) -> DataFrame:
    """Daily stage counts summed over a range (a customer active on several days counts once per day)."""
    g = (_in_range(stages, "event_date", start, end).groupBy("stage_name", "stage_order")
         .agg(F.sum("user_count").cast("bigint").alias("user_count")))
    # ``g`` has one row per stage (four), so a window over all of it is tiny.
    first = F.max(F.when(F.col("stage_name") == "Page Views", F.col("user_count"))).over(Window.partitionBy())
    return (g.withColumn("_first", first)
            .select("stage_name", "stage_order", "user_count",
                    safe_div(F.col("user_count").cast("double") * 100, F.col("_first").cast("double"))
                    .alias("pct_of_first")))


def conversion_trend(conversion: DataFrame, start, end) -> DataFrame:
    """Daily purchase conversion (purchasers / page viewers, a 0-1 fraction)."""
    return (_in_range(conversion, "event_date", start, end)
            .select("event_date", F.col("overall_conversion_pct").alias("conversion_rate")))


def margin_by_category(perf: DataFrame) -> DataFrame:
    """Unweighted mean realised margin (unsold products count as 0), profit and revenue per category."""
    return perf.groupBy(F.col("category_name").alias("category")).agg(
        mean_round("realised_margin_pct", 1).alias("avg_margin_pct"),
        F.sum("gross_profit").cast(MONEY).alias("total_profit"),
        F.sum("total_revenue").cast(MONEY).alias("total_revenue"))


def issues_summary(daily: DataFrame, start, end) -> DataFrame:
    """Issue and refund totals; the rate divides issue orders of any status by delivered orders."""
    g = _in_range(daily, "order_date", start, end).agg(
        F.sum("orders_with_issues").cast("bigint").alias("total_orders_with_issues"),
        F.sum("total_issues").cast("bigint").alias("total_issues_count"),
        F.sum("total_refunds").cast(MONEY).alias("total_refunded_inr"),
        F.sum("delivered_orders").alias("_dlv"))
    return g.select("total_orders_with_issues", "total_issues_count", "total_refunded_inr",
                    pct(F.col("total_orders_with_issues"), F.col("_dlv")).alias("avg_issue_rate_pct"))


def top_issue_products(perf: DataFrame, n: int = 15) -> DataFrame:
    return (perf.orderBy(F.col("total_issues").desc(), F.col("product_id").asc()).limit(n)
            .select("product_id", "product_name", F.col("category_name").alias("category"), "total_issues",
                    "substitution_count", "issue_rate_pct"))


def marketing_roi(attribution: DataFrame, start, end) -> DataFrame:
    """Per channel: spend, attributed revenue and unweighted mean ROAS and CTR (2 places)."""
    return (_in_range(attribution, "spend_date", start, end).groupBy("channel")
            .agg(F.sum("spend_inr").cast(MONEY).alias("total_spend"),
                 F.sum("attributed_revenue").cast(MONEY).alias("total_revenue"),
                 mean_round("roas", 2).alias("avg_roas"), mean_round("ctr_pct", 2).alias("avg_ctr")))


def marketing_roi_long(roi: DataFrame) -> DataFrame:
    """Spend and revenue per channel in long form: (channel, metric, amount)."""
    arr = F.array(F.struct(F.lit("Spend").alias("metric"), F.col("total_spend").alias("amount")),
                  F.struct(F.lit("Revenue").alias("metric"), F.col("total_revenue").alias("amount")))
    return roi.select("channel", F.inline(arr))


def marketing_trend(attribution: DataFrame, start, end) -> DataFrame:
    return (_in_range(attribution, "spend_date", start, end).groupBy("spend_date")
            .agg(F.sum("spend_inr").cast(MONEY).alias("spend"), F.sum("attributed_revenue").cast(MONEY).alias("revenue")))


def data_coverage(daily: DataFrame, months: int = 5) -> DataFrame:
    """First and last order date and the group-row counts of the latest ``months`` months."""
    per_month = daily.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("rows"), F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi"))
    # One row per calendar month: the window over all months is bounded by the calendar.
    everything = Window.partitionBy()
    return (per_month.select("order_year", "order_month", "rows", F.min("_lo").over(everything).alias("min_date"),
                             F.max("_hi").over(everything).alias("max_date"))
            .orderBy(F.col("order_year").desc(), F.col("order_month").desc()).limit(months))


# Reference SQL (DuckDB over the raw tables) for the reports at their default parameters:
# as_of 2026-07-01, so the range is 2026-04-02 to 2026-07-01, and the month of 2026-06-15.
_DAILY = f"WITH rd AS ({metrics.REVENUE_DAILY_SQL})"
_IN_RANGE = "order_date BETWEEN DATE '2026-04-02' AND DATE '2026-07-01'"

REVENUE_TREND_SQL = f"""{_DAILY}
SELECT order_date, CAST(sum(gross_revenue) AS DECIMAL(18, 2)) AS revenue, CAST(sum(total_orders) AS BIGINT) AS orders
FROM rd WHERE {_IN_RANGE} GROUP BY order_date
"""

MONTH_KPIS_SQL = f"""{_DAILY}
SELECT CAST(sum(net_revenue) AS DECIMAL(18, 2)) AS month_revenue, CAST(sum(total_orders) AS BIGINT) AS month_orders,
       CAST(sum(net_revenue) AS DOUBLE) / nullif(sum(total_orders), 0) AS month_aov,
       CAST(sum(unique_customers) AS BIGINT) AS month_customers,
       CAST(sum(total_items_sold) AS BIGINT) AS month_items_sold
FROM rd WHERE order_year = 2026 AND order_month = 6
"""

KPI_CARDS_SQL = f"""{_DAILY}
SELECT CAST(sum(gross_revenue) AS DECIMAL(18, 2)) AS gmv, CAST(sum(net_revenue) AS DECIMAL(18, 2)) AS net_revenue,
       CAST(sum(total_discount) AS DOUBLE) / nullif(CAST(sum(gross_revenue) AS DOUBLE), 0) AS discount_drag_rate,
       CAST(sum(delivered_orders) AS DOUBLE) / nullif(sum(total_orders), 0) AS fulfilment_rate_pct,
       avg(avg_delivery_minutes) AS avg_delivery_minutes, avg(on_time_pct) AS on_time_pct
FROM rd WHERE {_IN_RANGE}
"""

PLATFORM_SPLIT_SQL = f"""{_DAILY}
SELECT platform, CAST(sum(gross_revenue) AS DECIMAL(18, 2)) AS revenue, CAST(sum(total_orders) AS BIGINT) AS orders
FROM rd WHERE {_IN_RANGE} GROUP BY platform
"""

ISSUE_TOTALS_SQL = f"""{_DAILY}
SELECT CAST(sum(orders_with_issues) AS BIGINT) AS total_orders_with_issues,
       CAST(sum(total_issues) AS BIGINT) AS total_issues_count,
       CAST(sum(total_refunds) AS DECIMAL(18, 2)) AS total_refunded_inr,
       {half_up_sql('100 * sum(orders_with_issues)', 'sum(delivered_orders)', 2)} AS avg_issue_rate_pct
FROM rd WHERE {_IN_RANGE}
"""

COVERAGE_SQL = f"""{_DAILY}
SELECT m.order_year, m.order_month, m.rows, s.min_date, s.max_date
FROM (SELECT order_year, order_month, count(*) AS rows FROM rd GROUP BY 1, 2
      ORDER BY order_year DESC, order_month DESC LIMIT 5) m,
     (SELECT min(order_date) AS min_date, max(order_date) AS max_date FROM rd) s
"""

_EVENTS_IN_RANGE = "event_date BETWEEN DATE '2026-04-02' AND DATE '2026-07-01'"

CONVERSION_TREND_SQL = f"""WITH c AS ({metrics.DAILY_FUNNEL_SQL})
SELECT event_date, overall_conversion_pct AS conversion_rate FROM c WHERE {_EVENTS_IN_RANGE}
"""

FUNNEL_TOTALS_SQL = f"""WITH s AS ({metrics.FUNNEL_STAGES_SQL}),
g AS (SELECT stage_name, stage_order, CAST(sum(user_count) AS BIGINT) AS user_count FROM s
      WHERE {_EVENTS_IN_RANGE} GROUP BY stage_name, stage_order)
SELECT stage_name, stage_order, user_count,
       100.0 * user_count / nullif((SELECT user_count FROM g WHERE stage_name = 'Page Views'), 0) AS pct_of_first
FROM g
"""

_SPEND_IN_RANGE = "spend_date BETWEEN DATE '2026-04-02' AND DATE '2026-07-01'"

CHANNEL_ROI_SQL = f"""WITH m AS ({metrics.MARKETING_ATTRIBUTION_SQL})
SELECT channel, CAST(sum(spend_inr) AS DECIMAL(18, 2)) AS total_spend,
       CAST(sum(attributed_revenue) AS DECIMAL(18, 2)) AS total_revenue,
       {half_up_sql('sum(CAST(round(roas * 100) AS HUGEINT))', '100 * count(roas)', 2)} AS avg_roas,
       {half_up_sql('sum(CAST(round(ctr_pct * 10000) AS HUGEINT))', '10000 * count(ctr_pct)', 2)} AS avg_ctr
FROM m WHERE {_SPEND_IN_RANGE} GROUP BY channel
"""

CHANNEL_ROI_LONG_SQL = f"""WITH r AS ({CHANNEL_ROI_SQL})
SELECT channel, 'Spend' AS metric, total_spend AS amount FROM r
UNION ALL SELECT channel, 'Revenue', total_revenue FROM r
"""

SPEND_TREND_SQL = f"""WITH m AS ({metrics.MARKETING_ATTRIBUTION_SQL})
SELECT spend_date, CAST(sum(spend_inr) AS DECIMAL(18, 2)) AS spend,
       CAST(sum(attributed_revenue) AS DECIMAL(18, 2)) AS revenue
FROM m WHERE {_SPEND_IN_RANGE} GROUP BY spend_date
"""

_PERF = f"WITH perf AS ({products.DIM_PRODUCTS_SQL})"

TOP_PRODUCTS_SQL = f"""{_PERF}
SELECT product_id, product_name, category_name, brand_name, total_revenue AS revenue, total_units_sold AS units,
       realised_margin_pct AS margin_pct, sales_performance
FROM perf ORDER BY total_revenue DESC, product_id LIMIT 20
"""

CATEGORY_SHARES_SQL = f"""{_PERF}, g AS (SELECT category_name AS category, CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS revenue,
       CAST(sum(total_units_sold) AS BIGINT) AS units FROM perf GROUP BY category_name)
SELECT category, revenue, units,
       100.0 * CAST(revenue AS DOUBLE) / nullif((SELECT CAST(sum(revenue) AS DOUBLE) FROM g), 0) AS revenue_share_pct
FROM g
"""

CATEGORY_MARGINS_SQL = f"""{_PERF}
SELECT category_name AS category,
       {signed_half_up_sql('sum(CAST(round(realised_margin_pct * 100) AS HUGEINT))', '100 * count(realised_margin_pct)', 1)}
            AS avg_margin_pct,
       CAST(sum(gross_profit) AS DECIMAL(18, 2)) AS total_profit, CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS total_revenue
FROM perf GROUP BY category_name
"""

TOP_ISSUE_PRODUCTS_SQL = f"""{_PERF}
SELECT product_id, product_name, category_name AS category, total_issues, substitution_count, issue_rate_pct
FROM perf ORDER BY total_issues DESC, product_id LIMIT 15
"""

_LTV = f"WITH ltv AS ({customers.CUSTOMER_LTV_SQL})"

SEGMENT_VALUE_SQL = f"""{_LTV}
SELECT rfm_segment, count(*) AS customers, CAST(sum(lifetime_revenue) AS DECIMAL(18, 2)) AS total_ltv,
       avg(CAST(lifetime_revenue AS DOUBLE)) AS avg_ltv, avg(CAST(total_orders AS DOUBLE)) AS avg_orders
FROM ltv GROUP BY rfm_segment
"""

VALUE_TIER_SQL = f"""{_LTV}
SELECT value_tier, count(*) AS customers, avg(CAST(lifetime_revenue AS DOUBLE)) AS avg_ltv FROM ltv GROUP BY value_tier
"""

PRODUCT_SCORECARD_SQL = f"""{_PERF}
SELECT * EXCLUDE (product_sk, shelf_life_days) FROM perf
"""

WEEKLY_REVENUE_SQL = f"""WITH t AS ({REVENUE_TREND_SQL}),
w AS (SELECT CAST(order_date + INTERVAL ((7 - dayofweek(order_date)) % 7) DAY AS DATE) AS period_end,
             sum(revenue) AS revenue, sum(orders) AS orders FROM t GROUP BY 1),
spine AS (SELECT CAST(unnest(generate_series(min(period_end), max(period_end), INTERVAL 7 DAY)) AS DATE)
          AS period_end FROM w)
SELECT spine.period_end, CAST(coalesce(w.revenue, 0) AS DECIMAL(18, 2)) AS revenue,
       CAST(coalesce(w.orders, 0) AS BIGINT) AS orders
FROM spine LEFT JOIN w ON spine.period_end = w.period_end
"""
