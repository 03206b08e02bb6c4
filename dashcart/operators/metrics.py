"""Metric tables: daily revenue and operations, the app funnel and marketing attribution.

Distinct counts are computed in two grouped passes (first per order or per
customer-day, then per output group) so Spark never has to expand every row
once per distinct aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.expr import MONEY, frac, round_money
from ..functions.session import deal_out
from .orders import DELIVERED, FACT_ORDERS_SQL
from .staging import cents_sql, half_up_sql

REVENUE_DAILY_KEYS = ["order_date", "order_year", "order_month", "order_week", "order_hour", "customer_state",
                      "customer_city", "store_city", "store_locality", "platform", "payment_method",
                      "customer_type", "is_pass_member"]

REVENUE_DAILY_INPUTS = ["is_delivered", "is_cancelled", "is_failed_delivery", "revenue", "discount", "delivery_fee", "refund_amount",
                        "net_revenue", "total_items", "has_order_issue", "issue_count", "actual_delivery_minutes", "is_on_time"]


def revenue_daily(fact: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Daily revenue and operations measures per calendar, geography, channel and customer-type group.

    Money sums cover delivered rows only (fees excluded from gross revenue);
    item and issue counts cover every status; the two ``_pct`` columns are 0-1 fractions.
    """
    keys = keys or REVENUE_DAILY_KEYS
    zero = F.lit(0).cast(MONEY)
    dlv = F.col("is_delivered") == 1

    def dsum(c):
        return F.sum(F.when(dlv, F.col(c)))

    # Nearly every order has a group of its own, so the rows are dealt out by group once and both passes stay where they are.
    fact = deal_out(fact.select(*keys, "order_id", "customer_sk", *REVENUE_DAILY_INPUTS), *keys)

    # Pass 1: one row per group and order id. Fact rows of one order share status and customer, so the
    # customer key adds no groups; as a key it leaves only numbers to aggregate, which needs no sort.
    per_order = fact.groupBy(*keys, "order_id", "customer_sk").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max("is_delivered").alias("_any_delivered"),
        F.sum("is_delivered").alias("_dlv_rows"),
        F.sum("is_cancelled").alias("_cancelled"),
        F.sum("is_failed_delivery").alias("_failed"),
        dsum("revenue").alias("_rev"), dsum("discount").alias("_disc"), dsum("delivery_fee").alias("_fee"),
        dsum("refund_amount").alias("_refund"), dsum("net_revenue").alias("_net"),
        F.sum("total_items").alias("_items"),
        F.count_if(F.col("has_order_issue")).alias("_with_issues"),
        F.sum("issue_count").alias("_issues"),
        F.sum(F.when(dlv, F.col("actual_delivery_minutes").cast(DecimalType(38, 6)))).alias("_min_sum"),
        F.count(F.when(dlv, F.col("actual_delivery_minutes"))).alias("_min_n"),
        F.count_if(dlv & F.col("is_on_time")).alias("_on_time"))
    # Pass 2: per group; the only distinct count left is customers.
    g = per_order.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(F.col("_any_delivered") == 1).alias("delivered_orders"),
        F.sum("_cancelled").cast("bigint").alias("cancelled_orders"),
        F.sum("_failed").cast("bigint").alias("failed_deliveries"),
        F.count_distinct("customer_sk").alias("unique_customers"),
        F.sum("_rev").alias("_rev"), F.sum("_disc").alias("_disc"), F.sum("_fee").alias("_fee"),
        F.sum("_refund").alias("_refund"), F.sum("_net").alias("_net"),
        F.sum("_items").alias("total_items_sold"),
        F.sum("_with_issues").alias("orders_with_issues"),
        F.sum("_issues").alias("total_issues"),
        F.sum("_min_sum").alias("_min_sum"), F.sum("_min_n").alias("_min_n"),
        F.sum("_on_time").alias("_on_time"), F.sum("_dlv_rows").alias("_dlv_rows"))
    gross = F.coalesce(round_money(F.col("_rev")), zero)
    return g.select(
        *keys, "total_orders", "delivered_orders", "cancelled_orders", "failed_deliveries", "unique_customers",
        gross.alias("gross_revenue"),
        F.coalesce(round_money(F.col("_disc")), zero).alias("total_discount"),
        F.coalesce(round_money(F.col("_fee")), zero).alias("total_delivery_fees"),
        F.coalesce(round_money(F.col("_refund")), zero).alias("total_refunds"),
        F.coalesce(round_money(F.col("_net")), zero).alias("net_revenue"),
        F.col("total_items_sold").cast("bigint").alias("total_items_sold"),
        frac(F.col("total_items_sold"), F.col("delivered_orders"), 1).alias("avg_basket_size"),
        frac(gross, F.col("delivered_orders"), 2).alias("avg_order_value"),
        frac(F.col("_min_sum"), F.col("_min_n"), 1).alias("avg_delivery_minutes"),
        frac(F.col("_on_time"), F.col("_dlv_rows"), 4).alias("on_time_pct"),
        frac(F.col("delivered_orders"), F.col("total_orders"), 4).alias("fulfilment_rate_pct"),
        F.col("orders_with_issues").cast("bigint").alias("orders_with_issues"),
        F.col("total_issues").cast("bigint").alias("total_issues"))


FUNNEL_EVENTS = {"page_view": "page_viewers", "add_to_cart": "add_to_carters",
                 "reorder_click": "reorder_clickers", "purchase": "purchasers"}


def daily_conversion(events: DataFrame) -> DataFrame:
    """Daily app funnel over known customers: events, visitors, distinct customers per step, ratios (0-1)."""
    known = events.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
    et = F.col("event_type")
    per_customer = known.groupBy("event_date", "customer_id").agg(
        F.count(F.lit(1)).alias("_events"),
        *[F.bool_or(et == k).alias(v) for k, v in FUNNEL_EVENTS.items()])
    return conversion_from_customer_days(per_customer)


def conversion_from_customer_days(per_customer: DataFrame) -> DataFrame:
    """Second pass of the funnel: per day from one row per (day, customer)."""
    g = per_customer.groupBy("event_date").agg(
        F.sum("_events").cast("bigint").alias("total_events"),
        F.count(F.lit(1)).alias("unique_visitors"),
        *[F.count_if(F.col(v)).alias(v) for v in FUNNEL_EVENTS.values()])
    return g.select(
        "event_date", "total_events", "unique_visitors", "page_viewers", "add_to_carters", "reorder_clickers",
        "purchasers",
        frac(F.col("add_to_carters"), F.col("page_viewers")).alias("view_to_cart_pct"),
        frac(F.col("purchasers"), F.col("page_viewers")).alias("overall_conversion_pct"),
        frac(F.col("purchasers"), F.col("add_to_carters")).alias("cart_to_purchase_pct"),
        frac(F.col("reorder_clickers"), F.col("unique_visitors")).alias("reorder_click_rate_pct"))


def funnel_stages(conversion: DataFrame) -> DataFrame:
    """The daily funnel in long form: four stage rows per day."""
    stages = [("Page Views", 1, "page_viewers"), ("Add to Cart", 2, "add_to_carters"),
              ("Reorder Click", 3, "reorder_clickers"), ("Purchase", 4, "purchasers")]
    arr = F.array(*[F.struct(F.lit(n).alias("stage_name"), F.lit(o).alias("stage_order"),
                             F.col(c).alias("user_count")) for n, o, c in stages])
    return conversion.select("event_date", F.inline(arr))


def marketing_attribution(spend: DataFrame, orders: DataFrame) -> DataFrame:
    """Per spend row: channel efficiency and a spend-share split of the day's delivered revenue and orders.

    share = spend / the day's total spend. Because spend cancels, ROAS and CAC are
    the same for every channel of a day; they cannot rank channels.
    """
    day_spend = spend.groupBy("spend_date").agg(F.sum("spend_inr").alias("_day_spend"))
    daily = (orders.where(F.col("order_status") == DELIVERED).groupBy("order_date")
             .agg(F.count(F.lit(1)).alias("_dlv_orders"), round_money(F.sum("revenue")).alias("_dlv_rev"))
             .withColumnRenamed("order_date", "spend_date"))
    # Both sides are one row per day: bounded by the calendar, not by the data volume.
    j = spend.join(F.broadcast(day_spend), "spend_date", "left").join(F.broadcast(daily), "spend_date", "left")
    known = F.col("spend_date").isNotNull()
    rev = F.when(known, F.coalesce(F.col("_dlv_rev"), F.lit(0).cast(MONEY)))
    n_orders = F.when(known, F.coalesce(F.col("_dlv_orders"), F.lit(0)))
    s, total = F.col("spend_inr"), F.col("_day_spend")
    share_ok = total != 0
    # Narrow decimal operands keep 12+ fraction digits in each quotient, so the
    # final half-up rounding is exact.
    narrow = DecimalType(22, 2)
    total_n = total.cast(narrow)
    attributed_rev = F.when(share_ok, F.try_divide((s * rev).cast(DecimalType(28, 4)), total_n))
    attributed_orders = F.when(share_ok, F.try_divide((s * n_orders.cast(DecimalType(20, 0))).cast(narrow), total_n))
    roas = F.when(share_ok & (s != 0), F.try_divide(rev, total_n))
    cac = F.when(share_ok & (s != 0) & (n_orders != 0), F.try_divide(total_n, n_orders.cast(DecimalType(20, 0))))
    return j.select(
        "spend_date", "channel", "spend_inr", "impressions", "clicks", "app_installs", "cpc_inr", "ctr_pct",
        F.round(F.try_divide(s, F.col("app_installs").cast(DecimalType(20, 0))), 2).cast(MONEY)
        .alias("cost_per_install"),
        F.round(attributed_rev, 2).cast(MONEY).alias("attributed_revenue"),
        F.round(attributed_orders, 0).cast("bigint").alias("attributed_orders"),
        F.round(roas, 2).cast("double").alias("roas"),
        F.round(cac, 2).cast("double").alias("cac_inr"))



# Reference SQL (DuckDB over the raw tables, staging CTEs added by ``staging.with_staging``).
def _distinct_with(event_type: str | None) -> str:
    flt = f" FILTER (WHERE event_type = '{event_type}')" if event_type else ""
    return f"count(DISTINCT customer_id){flt}"


DAILY_FUNNEL_SQL = f"""
SELECT event_date, count(*) AS total_events, {_distinct_with(None)} AS unique_visitors,
       {_distinct_with('page_view')} AS page_viewers, {_distinct_with('add_to_cart')} AS add_to_carters,
       {_distinct_with('reorder_click')} AS reorder_clickers, {_distinct_with('purchase')} AS purchasers,
       {half_up_sql(_distinct_with('add_to_cart'), _distinct_with('page_view'), 4)} AS view_to_cart_pct,
       {half_up_sql(_distinct_with('purchase'), _distinct_with('page_view'), 4)} AS overall_conversion_pct,
       {half_up_sql(_distinct_with('purchase'), _distinct_with('add_to_cart'), 4)} AS cart_to_purchase_pct,
       {half_up_sql(_distinct_with('reorder_click'), _distinct_with(None), 4)} AS reorder_click_rate_pct
FROM stg_events WHERE customer_id IS NOT NULL AND customer_id <> ''
GROUP BY event_date
"""

FUNNEL_STAGES_SQL = """
WITH c AS (SELECT event_date,
       count(DISTINCT customer_id) FILTER (WHERE event_type = 'page_view') AS p,
       count(DISTINCT customer_id) FILTER (WHERE event_type = 'add_to_cart') AS a,
       count(DISTINCT customer_id) FILTER (WHERE event_type = 'reorder_click') AS r,
       count(DISTINCT customer_id) FILTER (WHERE event_type = 'purchase') AS u
  FROM stg_events WHERE customer_id IS NOT NULL AND customer_id <> '' GROUP BY event_date)
SELECT event_date, 'Page Views' AS stage_name, 1 AS stage_order, p AS user_count FROM c
UNION ALL SELECT event_date, 'Add to Cart', 2, a FROM c
UNION ALL SELECT event_date, 'Reorder Click', 3, r FROM c
UNION ALL SELECT event_date, 'Purchase', 4, u FROM c
"""

REVENUE_DAILY_SQL = f"""
WITH f AS ({FACT_ORDERS_SQL})
SELECT order_date, order_year, order_month, order_week, order_hour, customer_state, customer_city, store_city,
       store_locality, platform, payment_method, customer_type, is_pass_member,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (WHERE is_delivered = 1) AS delivered_orders,
       CAST(sum(is_cancelled) AS BIGINT) AS cancelled_orders,
       CAST(sum(is_failed_delivery) AS BIGINT) AS failed_deliveries,
       count(DISTINCT customer_sk) AS unique_customers,
       CAST(coalesce(sum(revenue) FILTER (WHERE is_delivered = 1), 0) AS DECIMAL(18, 2)) AS gross_revenue,
       CAST(coalesce(sum(discount) FILTER (WHERE is_delivered = 1), 0) AS DECIMAL(18, 2)) AS total_discount,
       CAST(coalesce(sum(delivery_fee) FILTER (WHERE is_delivered = 1), 0) AS DECIMAL(18, 2)) AS total_delivery_fees,
       CAST(coalesce(sum(refund_amount) FILTER (WHERE is_delivered = 1), 0) AS DECIMAL(18, 2)) AS total_refunds,
       CAST(coalesce(sum(net_revenue) FILTER (WHERE is_delivered = 1), 0) AS DECIMAL(18, 2)) AS net_revenue,
       CAST(sum(total_items) AS BIGINT) AS total_items_sold,
       {half_up_sql("sum(total_items)", "count(DISTINCT order_id) FILTER (WHERE is_delivered = 1)", 1)}
            AS avg_basket_size,
       {half_up_sql(f"coalesce(sum({cents_sql('revenue')}) FILTER (WHERE is_delivered = 1), 0)",
                    "100 * count(DISTINCT order_id) FILTER (WHERE is_delivered = 1)", 2)} AS avg_order_value,
       {half_up_sql("sum(actual_delivery_minutes) FILTER (WHERE is_delivered = 1)",
                    "count(actual_delivery_minutes) FILTER (WHERE is_delivered = 1)", 1)} AS avg_delivery_minutes,
       {half_up_sql("count(*) FILTER (WHERE is_delivered = 1 AND is_on_time)",
                    "count(*) FILTER (WHERE is_delivered = 1)", 4)} AS on_time_pct,
       {half_up_sql("count(DISTINCT order_id) FILTER (WHERE is_delivered = 1)", "count(DISTINCT order_id)", 4)}
            AS fulfilment_rate_pct,
       count(*) FILTER (WHERE has_order_issue) AS orders_with_issues,
       CAST(sum(issue_count) AS BIGINT) AS total_issues
FROM f
GROUP BY ALL
"""

MARKETING_ATTRIBUTION_SQL = f"""
WITH t AS (SELECT spend_date, sum(spend_inr) AS day_spend FROM stg_marketing_spend GROUP BY spend_date),
     d AS (SELECT order_date, count(*) AS n, sum(revenue) AS rev FROM stg_orders
           WHERE order_status = 'DELIVERED' GROUP BY order_date),
     j AS (SELECT s.*, {cents_sql('t.day_spend')} AS total_c, {cents_sql('s.spend_inr')} AS spend_c,
                  CASE WHEN s.spend_date IS NOT NULL THEN {cents_sql('coalesce(d.rev, 0)')} END AS rev_c,
                  CASE WHEN s.spend_date IS NOT NULL THEN coalesce(d.n, 0) END AS n
           FROM stg_marketing_spend s LEFT JOIN t ON s.spend_date = t.spend_date
           LEFT JOIN d ON s.spend_date = d.order_date)
SELECT spend_date, channel, spend_inr, impressions, clicks, app_installs, cpc_inr, ctr_pct,
       CAST({half_up_sql('spend_c', 'app_installs', 0)} / 100 AS DECIMAL(18, 2)) AS cost_per_install,
       CAST({half_up_sql('spend_c * rev_c', 'total_c', 0)} / 100 AS DECIMAL(18, 2)) AS attributed_revenue,
       CAST({half_up_sql('spend_c * n', 'total_c', 0)} AS BIGINT) AS attributed_orders,
       CASE WHEN spend_c <> 0 THEN {half_up_sql('rev_c', 'total_c', 2)} END AS roas,
       CASE WHEN spend_c <> 0 AND n <> 0 THEN {half_up_sql('total_c', '100 * n', 2)} END AS cac_inr
FROM j
"""
