"""Customer jobs: lifetime order statistics, preferences, cancellations, RFM
scores, recent-versus-lifetime trends, app engagement, churn features and the
customer dimension.

All per-customer measures come from grouped aggregates keyed by
``customer_id``; Spark combines them map-side, so the one office account that
orders far more than anyone else does not create a hot task. RFM quintiles
use the distributed ranking in ``ranking`` instead of a global window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import labels
from ..functions.expr import MONEY, mean_money, mean_round, pct, round_money
from ..functions.session import deal_out
from .orders import CANCELLED, DELIVERED, issue_rollup
from .ranking import add_ntile
from .staging import DEFAULT_AS_OF, cents_sql, half_up_sql


def _date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))


def _delivered_with_issues(orders: DataFrame, issues: DataFrame) -> DataFrame:
    counts = issue_rollup(issues).select("order_id", "issue_count", "total_refund_amount")
    return deal_out(orders.where(F.col("order_status") == DELIVERED), "order_id").join(counts, "order_id", "left")


def customer_order_stats(orders: DataFrame, issues: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Lifetime delivered-order statistics per customer (ids unknown to the profile table included)."""
    zero = F.lit(0).cast(MONEY)
    rows = _delivered_with_issues(orders, issues)
    net = (F.col("revenue") + F.coalesce("delivery_fee", zero) - F.coalesce("discount", zero)
           - F.coalesce("total_refund_amount", zero))
    agg = rows.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.min("order_date").alias("first_order_date"),
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("revenue").alias("_rev"),
        mean_money("revenue").alias("avg_order_value"),
        F.sum(net).alias("_net"),
        mean_round("actual_delivery_minutes", 1).alias("avg_delivery_minutes"),
        F.count_if(F.col("is_on_time")).alias("on_time_deliveries"),
        mean_round("item_count", 1).alias("avg_basket_size"),
        F.count_if(F.col("issue_count") > 0).alias("orders_with_issues"),
        F.sum("discount").alias("_disc"))
    return agg.select(
        "customer_id",
        F.datediff(F.lit(_date(as_of)), "last_order_date").cast("bigint").alias("days_since_last_order"),
        "total_orders",
        round_money(F.col("_rev")).alias("lifetime_revenue"),
        "avg_order_value",
        round_money(F.col("_net")).alias("lifetime_net_revenue"),
        "first_order_date", "last_order_date",
        F.datediff("last_order_date", "first_order_date").cast("bigint").alias("customer_tenure_days"),
        "avg_delivery_minutes", "on_time_deliveries",
        pct(F.col("on_time_deliveries"), F.col("total_orders")).alias("on_time_pct"),
        "avg_basket_size", "orders_with_issues",
        pct(F.col("orders_with_issues"), F.col("total_orders")).alias("issue_rate_pct"),
        pct(F.col("_disc"), F.col("_rev")).alias("avg_discount_pct"))


def customer_preferences(orders: DataFrame) -> DataFrame:
    """Most used payment method and platform among a customer's delivered orders (ties: lowest value)."""
    return (orders.where(F.col("order_status") == DELIVERED).groupBy("customer_id")
            .agg(F.mode("payment_method", True).alias("preferred_payment_method"),
                 F.mode("platform", True).alias("preferred_platform")))


def cancellation_stats(orders: DataFrame) -> DataFrame:
    """Orders of any status, cancelled rows and cancellation rate per customer."""
    agg = orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders_all"),
        F.count_if(F.col("order_status") == CANCELLED).alias("cancelled_orders"))
    return agg.select("customer_id", "total_orders_all", "cancelled_orders",
                      pct(F.col("cancelled_orders"), F.col("total_orders_all")).alias("cancellation_rate_pct"))


def rfm_scores(stats: DataFrame, best_is_five: bool = False) -> DataFrame:
    """Recency, frequency and monetary quintiles over all rows of ``stats`` plus score and segment.

    By default the most recent, frequent and valuable buyers get tile 1, which is
    the scorecard's established convention (so its labels read backwards);
    ``best_is_five`` reverses every sort so that 5 is best and labels mean what they say.
    """
    cid = F.col("customer_id").asc()
    base = stats.select("customer_id", "days_since_last_order", "total_orders", "lifetime_revenue")
    if not best_is_five:
        r_order = [F.col("days_since_last_order").asc_nulls_first(), cid]
        f_order = [F.col("total_orders").desc_nulls_last(), cid]
        m_order = [F.col("lifetime_revenue").desc_nulls_last(), cid]
    else:
        r_order = [F.col("days_since_last_order").desc_nulls_last(), cid]
        f_order = [F.col("total_orders").asc_nulls_first(), cid]
        m_order = [F.col("lifetime_revenue").asc_nulls_first(), cid]
    scored = add_ntile(base, r_order, "recency_score")
    scored = add_ntile(scored, f_order, "frequency_score")
    scored = add_ntile(scored, m_order, "monetary_score")
    return scored.select(
        "customer_id", "recency_score", "frequency_score", "monetary_score",
        (F.col("recency_score") * 100 + F.col("frequency_score") * 10 + F.col("monetary_score"))
        .cast("int").alias("rfm_score"),
        labels.rfm_segment("recency_score", "frequency_score", "monetary_score").alias("rfm_segment"))


HISTORY_COLUMNS = [
    "customer_id", "customer_city", "customer_state", "is_pass_member", "signup_date", "days_since_signup",
    "days_since_last_order", "total_orders", "first_order_date", "last_order_date", "customer_tenure_days",
    "lifetime_revenue", "lifetime_net_revenue", "avg_order_value", "avg_discount_pct", "avg_basket_size",
    "avg_delivery_minutes", "on_time_deliveries", "on_time_pct", "orders_with_issues", "issue_rate_pct",
    "cancelled_orders", "cancellation_rate_pct", "preferred_payment_method", "preferred_platform",
    "recency_score", "frequency_score", "monetary_score", "rfm_score", "rfm_segment"]


def customer_history(orders: DataFrame, customers: DataFrame, issues: DataFrame, as_of=DEFAULT_AS_OF,
                     best_is_five: bool = False) -> DataFrame:
    """Per buyer: order statistics, preferences, cancellations and RFM scores joined to the profile.

    Scores are computed before the inner join to profiles, so ids unknown to the
    profile table still take quintile slots.
    """
    stats = customer_order_stats(orders, issues, as_of)
    scores = rfm_scores(stats, best_is_five)
    profile = customers.select("customer_id", F.col("city_name").alias("customer_city"),
                               F.col("state_name").alias("customer_state"), "is_pass_member", "signup_date",
                               "days_since_signup")
    cancels = cancellation_stats(orders).select("customer_id", "cancelled_orders", "cancellation_rate_pct")
    joined = (stats.join(customer_preferences(orders), "customer_id", "left")
              .join(scores, "customer_id", "left")
              .join(profile, "customer_id", "inner")
              .join(cancels, "customer_id", "left"))
    return joined.select(*HISTORY_COLUMNS)


def _recent_lifetime_aggregate(orders: DataFrame, issues: DataFrame, as_of, days: int) -> DataFrame:
    rows = _delivered_with_issues(orders, issues)
    since = F.lit(_date(as_of) - dt.timedelta(days=days))
    recent = F.col("order_date") >= since
    has_issue = F.col("issue_count") > 0

    def when_recent(c):
        return F.when(recent, F.col(c))

    agg = rows.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("lifetime_orders"),
        mean_money("revenue").alias("avg_order_value_lifetime"),
        mean_round("actual_delivery_minutes", 1).alias("avg_delivery_min_lifetime"),
        F.count_if(F.col("is_on_time")).alias("_on_time"),
        F.count_if(has_issue).alias("_issues"),
        F.count_distinct(when_recent("order_id")).alias("orders_30d"),
        mean_money(when_recent("revenue")).alias("avg_order_value_30d"),
        mean_round(when_recent("actual_delivery_minutes"), 1).alias("avg_delivery_min_30d"),
        F.count_if(recent & F.col("is_on_time")).alias("_on_time_30d"),
        F.count_if(recent & has_issue).alias("_issues_30d"))
    return agg.select(
        "customer_id", "last_order_date", "lifetime_orders", "avg_order_value_lifetime",
        "avg_delivery_min_lifetime",
        pct(F.col("_on_time"), F.col("lifetime_orders")).alias("on_time_pct_lifetime"),
        pct(F.col("_issues"), F.col("lifetime_orders")).alias("issue_rate_pct_lifetime"),
        "orders_30d", "avg_order_value_30d", "avg_delivery_min_30d",
        pct(F.col("_on_time_30d"), F.col("orders_30d")).alias("on_time_pct_30d"),
        pct(F.col("_issues_30d"), F.col("orders_30d")).alias("issue_rate_pct_30d"))


def recent_vs_lifetime(orders: DataFrame, issues: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Delivered-order measures over all time and since ``as_of - days`` (no upper bound), per customer."""
    return _recent_lifetime_aggregate(orders, issues, as_of, days).drop("last_order_date")


def recent_engagement(events: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """App activity of known customers since ``as_of - days``: events, funnel steps, active days."""
    since = F.lit(_date(as_of) - dt.timedelta(days=days))
    et = F.col("event_type")
    return (events.where(F.col("customer_id").isNotNull() & (F.col("event_date") >= since))
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("events_30d"),
                 F.count_if(et == "page_view").alias("page_views_30d"),
                 F.count_if(et == "add_to_cart").alias("add_to_carts_30d"),
                 F.count_if(et == "purchase").alias("purchases_30d"),
                 F.count_distinct("event_date").alias("active_days_30d")))


CHURN_FEATURE_COLUMNS = [
    "customer_id", "is_pass_member", "days_since_signup", "days_since_last_order", "lifetime_orders",
    "orders_30d", "aov_trend", "delivery_time_trend", "on_time_pct_lifetime", "on_time_pct_30d",
    "issue_rate_trend", "events_30d", "active_days_30d", "page_views_30d", "add_to_carts_30d",
    "churn_risk_tier"]


def churn_features(customers: DataFrame, orders: DataFrame, issues: DataFrame, events: DataFrame,
                   as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """One churn feature row per staged customer row, with a rule-based risk tier."""
    rl = _recent_lifetime_aggregate(orders, issues, as_of, days)
    eng = recent_engagement(events, as_of, days)
    j = (customers.select("customer_id", "is_pass_member", "days_since_signup")
         .join(rl, "customer_id", "left").join(eng, "customer_id", "left"))

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    recency = F.coalesce(F.datediff(F.lit(_date(as_of)), "last_order_date"), F.lit(999)).cast("bigint")
    out = j.select(
        "customer_id", "is_pass_member", "days_since_signup", recency.alias("days_since_last_order"),
        z("lifetime_orders").cast("bigint").alias("lifetime_orders"),
        z("orders_30d").cast("bigint").alias("orders_30d"),
        F.round(z("avg_order_value_30d") - z("avg_order_value_lifetime"), 2).cast("double").alias("aov_trend"),
        F.round(z("avg_delivery_min_30d").cast("decimal(20,1)") - z("avg_delivery_min_lifetime")
                .cast("decimal(20,1)"), 1).cast("double").alias("delivery_time_trend"),
        z("on_time_pct_lifetime").cast("double").alias("on_time_pct_lifetime"),
        z("on_time_pct_30d").cast("double").alias("on_time_pct_30d"),
        F.round(z("issue_rate_pct_30d").cast("decimal(20,2)") - z("issue_rate_pct_lifetime")
                .cast("decimal(20,2)"), 2).cast("double").alias("issue_rate_trend"),
        z("events_30d").cast("bigint").alias("events_30d"),
        z("active_days_30d").cast("bigint").alias("active_days_30d"),
        z("page_views_30d").cast("bigint").alias("page_views_30d"),
        z("add_to_carts_30d").cast("bigint").alias("add_to_carts_30d"),
        "avg_order_value_30d", "avg_order_value_lifetime")
    return out.withColumn("churn_risk_tier", labels.churn_rule_tier(
        "days_since_last_order", "orders_30d", "lifetime_orders", "avg_order_value_30d",
        "avg_order_value_lifetime")).select(*CHURN_FEATURE_COLUMNS)


DIM_CUSTOMER_COLUMNS = [
    "customer_sk", "customer_id", "first_name", "last_name", "full_name", "email", "city_name", "state_name",
    "home_locality", "home_store_id", "is_pass_member", "signup_date", "days_since_signup", "first_order_date",
    "last_order_date", "days_since_last_order", "customer_tenure_days", "total_orders", "avg_basket_size",
    "preferred_payment_method", "preferred_platform", "lifetime_revenue", "lifetime_net_revenue",
    "avg_order_value", "avg_discount_pct", "avg_delivery_minutes", "on_time_pct", "orders_with_issues",
    "issue_rate_pct", "cancelled_orders", "cancellation_rate_pct", "recency_score", "frequency_score",
    "monetary_score", "rfm_score", "rfm_segment", "churn_risk_tier", "orders_last_30d", "active_days_last_30d",
    "value_tier"]


def dim_customers(customers: DataFrame, history: DataFrame, features: DataFrame) -> DataFrame:
    """Every staged customer row with profile, history (0 / 'No Purchases' without), churn tier and value tier.

    Customers stay in all shuffle partitions: the tasks that join them also finish
    their order statistics, so each would need ever more memory as customers grow.
    """
    h = history.drop("customer_city", "customer_state", "is_pass_member", "signup_date", "days_since_signup")
    f = features.select("customer_id", "churn_risk_tier", F.col("orders_30d").alias("orders_last_30d"),
                        F.col("active_days_30d").alias("active_days_last_30d"))
    j = deal_out(customers, "customer_id").join(h, "customer_id", "left").join(f, "customer_id", "left")
    zero_long = ["total_orders", "orders_with_issues", "cancelled_orders", "orders_last_30d",
                 "active_days_last_30d"]
    zero_money = ["lifetime_revenue", "lifetime_net_revenue", "avg_order_value"]
    zero_double = ["avg_basket_size", "avg_discount_pct", "on_time_pct", "issue_rate_pct",
                   "cancellation_rate_pct"]
    cols = []
    for c in DIM_CUSTOMER_COLUMNS:
        if c == "customer_sk":
            cols.append(F.md5("customer_id").alias(c))
        elif c == "full_name":
            cols.append(F.concat(F.col("first_name"), F.lit(" "), F.coalesce("last_name", F.lit("")))
                        .alias(c))
        elif c in zero_long:
            cols.append(F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c))
        elif c in zero_money:
            cols.append(F.coalesce(F.col(c), F.lit(0).cast(MONEY)).alias(c))
        elif c in zero_double:
            cols.append(F.coalesce(F.col(c), F.lit(0.0)).alias(c))
        elif c == "rfm_segment":
            cols.append(F.coalesce(F.col(c), F.lit("No Purchases")).alias(c))
        elif c == "churn_risk_tier":
            cols.append(F.coalesce(F.col(c), F.lit("Dormant")).alias(c))
        elif c == "value_tier":
            continue
        else:
            cols.append(F.col(c))
    out = j.select(*cols)
    return out.withColumn("value_tier", labels.value_tier("lifetime_revenue"))


LTV_DROPPED = ["customer_sk", "first_name", "last_name", "home_store_id", "rfm_score"]


def customer_ltv(dim: DataFrame) -> DataFrame:
    """Customers who have bought, with history, segment, churn tier and value tier (past revenue, not a forecast)."""
    return dim.where(F.col("total_orders") > 0).drop(*LTV_DROPPED)


# Reference SQL (DuckDB over the raw tables, staging CTEs added by ``staging.with_staging``).
CANCELLATION_SQL = f"""
SELECT customer_id, count(DISTINCT order_id) AS total_orders_all,
       count(*) FILTER (WHERE order_status = 'CANCELLED') AS cancelled_orders,
       {half_up_sql("100 * count(*) FILTER (WHERE order_status = 'CANCELLED')", "count(DISTINCT order_id)", 2)}
            AS cancellation_rate_pct
FROM stg_orders GROUP BY customer_id
"""

_MODE_SQL = """(SELECT t.v FROM (SELECT o2.{col} AS v, count(*) AS n FROM stg_orders o2
  WHERE o2.customer_id = o.customer_id AND o2.order_status = 'DELIVERED' AND o2.{col} IS NOT NULL
  GROUP BY o2.{col}) t ORDER BY t.n DESC, t.v LIMIT 1)"""

PREFERENCES_SQL = f"""
SELECT customer_id, {_MODE_SQL.format(col='payment_method')} AS preferred_payment_method,
       {_MODE_SQL.format(col='platform')} AS preferred_platform
FROM (SELECT DISTINCT customer_id FROM stg_orders WHERE order_status = 'DELIVERED') o
"""

RECENT_ENGAGEMENT_SQL = """
SELECT customer_id, count(*) AS events_30d, count(*) FILTER (WHERE event_type = 'page_view') AS page_views_30d,
       count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_carts_30d,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases_30d,
       count(DISTINCT event_date) AS active_days_30d
FROM stg_events WHERE customer_id IS NOT NULL AND event_date >= DATE '2026-06-01'
GROUP BY customer_id
"""

_DELIVERED_WITH_ISSUES = """SELECT o.*, r.issue_count, r.refund FROM stg_orders o
LEFT JOIN (SELECT order_id, count(issue_id) AS issue_count, sum(refund_amount) AS refund
           FROM stg_order_issues GROUP BY order_id) r ON o.order_id = r.order_id
WHERE o.order_status = 'DELIVERED'"""

CUSTOMER_ORDER_STATS_SQL = f"""
WITH d AS ({_DELIVERED_WITH_ISSUES})
SELECT customer_id, date_diff('day', max(order_date), DATE '2026-07-01') AS days_since_last_order,
       count(DISTINCT order_id) AS total_orders, CAST(sum(revenue) AS DECIMAL(18, 2)) AS lifetime_revenue,
       CAST({half_up_sql(f"sum({cents_sql('revenue')})", 'count(revenue)', 0)} / 100 AS DECIMAL(18, 2))
            AS avg_order_value,
       CAST(sum(revenue + coalesce(delivery_fee, 0) - coalesce(discount, 0) - coalesce(refund, 0)) AS DECIMAL(18, 2))
            AS lifetime_net_revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       date_diff('day', min(order_date), max(order_date)) AS customer_tenure_days,
       {half_up_sql('sum(actual_delivery_minutes)', 'count(actual_delivery_minutes)', 1)} AS avg_delivery_minutes,
       count(*) FILTER (WHERE is_on_time) AS on_time_deliveries,
       {half_up_sql('100 * count(*) FILTER (WHERE is_on_time)', 'count(DISTINCT order_id)', 2)} AS on_time_pct,
       {half_up_sql('sum(item_count)', 'count(item_count)', 1)} AS avg_basket_size,
       count(*) FILTER (WHERE issue_count > 0) AS orders_with_issues,
       {half_up_sql('100 * count(*) FILTER (WHERE issue_count > 0)', 'count(DISTINCT order_id)', 2)} AS issue_rate_pct,
       {half_up_sql(f"100 * sum({cents_sql('discount')})", f"sum({cents_sql('revenue')})", 2)} AS avg_discount_pct
FROM d GROUP BY customer_id
"""

_RECENT = "order_date >= DATE '2026-06-01'"

RECENT_VS_LIFETIME_SQL = f"""
WITH d AS ({_DELIVERED_WITH_ISSUES})
SELECT customer_id, count(DISTINCT order_id) AS lifetime_orders,
       CAST({half_up_sql(f"sum({cents_sql('revenue')})", 'count(revenue)', 0)} / 100 AS DECIMAL(18, 2))
            AS avg_order_value_lifetime,
       {half_up_sql('sum(actual_delivery_minutes)', 'count(actual_delivery_minutes)', 1)} AS avg_delivery_min_lifetime,
       {half_up_sql('100 * count(*) FILTER (WHERE is_on_time)', 'count(DISTINCT order_id)', 2)} AS on_time_pct_lifetime,
       {half_up_sql('100 * count(*) FILTER (WHERE issue_count > 0)', 'count(DISTINCT order_id)', 2)}
            AS issue_rate_pct_lifetime,
       count(DISTINCT order_id) FILTER (WHERE {_RECENT}) AS orders_30d,
       CAST({half_up_sql(f"sum({cents_sql('revenue')}) FILTER (WHERE {_RECENT})",
                         f'count(revenue) FILTER (WHERE {_RECENT})', 0)} / 100 AS DECIMAL(18, 2)) AS avg_order_value_30d,
       {half_up_sql(f'sum(actual_delivery_minutes) FILTER (WHERE {_RECENT})',
                    f'count(actual_delivery_minutes) FILTER (WHERE {_RECENT})', 1)} AS avg_delivery_min_30d,
       {half_up_sql(f'100 * count(*) FILTER (WHERE is_on_time AND {_RECENT})',
                    f'count(DISTINCT order_id) FILTER (WHERE {_RECENT})', 2)} AS on_time_pct_30d,
       {half_up_sql(f'100 * count(*) FILTER (WHERE issue_count > 0 AND {_RECENT})',
                    f'count(DISTINCT order_id) FILTER (WHERE {_RECENT})', 2)} AS issue_rate_pct_30d
FROM d GROUP BY customer_id
"""

_SEGMENT_SQL = """CASE WHEN r >= 4 AND f >= 4 AND m >= 4 THEN 'Champions'
            WHEN r >= 3 AND f >= 4 AND m >= 3 THEN 'Loyal Customers'
            WHEN r >= 4 AND f = 3 THEN 'Potential Loyalists'
            WHEN r >= 4 AND f <= 2 THEN 'New Customers'
            WHEN r = 3 AND f <= 3 THEN 'Need Attention'
            WHEN r <= 2 AND f >= 3 THEN 'At Risk'
            WHEN r <= 2 AND f <= 2 AND m >= 3 THEN 'Hibernating'
            WHEN r <= 2 AND f <= 2 AND m <= 2 THEN 'Lost Customers'
            ELSE 'Others' END"""


def _rfm_sql(r_order: str, f_order: str, m_order: str) -> str:
    return f"""
WITH s AS ({CUSTOMER_ORDER_STATS_SQL}),
     q AS (SELECT customer_id, ntile(5) OVER (ORDER BY {r_order}, customer_id) AS r,
                  ntile(5) OVER (ORDER BY {f_order}, customer_id) AS f,
                  ntile(5) OVER (ORDER BY {m_order}, customer_id) AS m FROM s)
SELECT customer_id, CAST(r AS INTEGER) AS recency_score, CAST(f AS INTEGER) AS frequency_score,
       CAST(m AS INTEGER) AS monetary_score, CAST(100 * r + 10 * f + m AS INTEGER) AS rfm_score,
       {_SEGMENT_SQL} AS rfm_segment
FROM q
"""


RFM_SQL = _rfm_sql("days_since_last_order ASC NULLS FIRST", "total_orders DESC NULLS LAST",
                   "lifetime_revenue DESC NULLS LAST")
RFM_BEST_IS_FIVE_SQL = _rfm_sql("days_since_last_order DESC NULLS LAST", "total_orders ASC NULLS FIRST",
                                "lifetime_revenue ASC NULLS FIRST")

CUSTOMER_HISTORY_SQL = f"""
WITH s AS ({CUSTOMER_ORDER_STATS_SQL}), p AS ({PREFERENCES_SQL}), q AS ({RFM_SQL}), x AS ({CANCELLATION_SQL})
SELECT s.customer_id, c.city_name AS customer_city, c.state_name AS customer_state, c.is_pass_member, c.signup_date,
       c.days_since_signup, s.days_since_last_order, s.total_orders, s.first_order_date, s.last_order_date,
       s.customer_tenure_days, s.lifetime_revenue, s.lifetime_net_revenue, s.avg_order_value, s.avg_discount_pct,
       s.avg_basket_size, s.avg_delivery_minutes, s.on_time_deliveries, s.on_time_pct, s.orders_with_issues,
       s.issue_rate_pct, x.cancelled_orders, x.cancellation_rate_pct, p.preferred_payment_method,
       p.preferred_platform, q.recency_score, q.frequency_score, q.monetary_score, q.rfm_score, q.rfm_segment
FROM s LEFT JOIN p ON s.customer_id = p.customer_id LEFT JOIN q ON s.customer_id = q.customer_id
JOIN stg_customers c ON s.customer_id = c.customer_id
LEFT JOIN x ON s.customer_id = x.customer_id
"""

CHURN_FEATURES_SQL = f"""
WITH rl AS ({RECENT_VS_LIFETIME_SQL}), e AS ({RECENT_ENGAGEMENT_SQL}),
     lo AS (SELECT customer_id, max(order_date) AS last_order_date FROM stg_orders
            WHERE order_status = 'DELIVERED' GROUP BY customer_id),
     j AS (SELECT c.customer_id, c.is_pass_member, c.days_since_signup,
                  coalesce(date_diff('day', lo.last_order_date, DATE '2026-07-01'), 999) AS days_since_last_order,
                  coalesce(rl.lifetime_orders, 0) AS lifetime_orders, coalesce(rl.orders_30d, 0) AS orders_30d,
                  CAST(coalesce(rl.avg_order_value_30d, 0) - coalesce(rl.avg_order_value_lifetime, 0) AS DOUBLE)
                       AS aov_trend,
                  CAST(CAST(coalesce(rl.avg_delivery_min_30d, 0) AS DECIMAL(20, 1))
                       - CAST(coalesce(rl.avg_delivery_min_lifetime, 0) AS DECIMAL(20, 1)) AS DOUBLE)
                       AS delivery_time_trend,
                  CAST(coalesce(rl.on_time_pct_lifetime, 0) AS DOUBLE) AS on_time_pct_lifetime,
                  CAST(coalesce(rl.on_time_pct_30d, 0) AS DOUBLE) AS on_time_pct_30d,
                  CAST(CAST(coalesce(rl.issue_rate_pct_30d, 0) AS DECIMAL(20, 2))
                       - CAST(coalesce(rl.issue_rate_pct_lifetime, 0) AS DECIMAL(20, 2)) AS DOUBLE)
                       AS issue_rate_trend,
                  coalesce(e.events_30d, 0) AS events_30d, coalesce(e.active_days_30d, 0) AS active_days_30d,
                  coalesce(e.page_views_30d, 0) AS page_views_30d, coalesce(e.add_to_carts_30d, 0) AS add_to_carts_30d,
                  rl.avg_order_value_30d, rl.avg_order_value_lifetime
           FROM stg_customers c LEFT JOIN rl ON c.customer_id = rl.customer_id
           LEFT JOIN e ON c.customer_id = e.customer_id LEFT JOIN lo ON c.customer_id = lo.customer_id)
SELECT customer_id, is_pass_member, days_since_signup, days_since_last_order, lifetime_orders, orders_30d, aov_trend,
       delivery_time_trend, on_time_pct_lifetime, on_time_pct_30d, issue_rate_trend, events_30d, active_days_30d,
       page_views_30d, add_to_carts_30d,
       CASE WHEN days_since_last_order > 90 THEN 'Churned'
            WHEN days_since_last_order > 45 OR (orders_30d = 0 AND lifetime_orders >= 3) THEN 'High Risk'
            WHEN days_since_last_order > 21
                 OR CAST(coalesce(avg_order_value_30d, 0) AS DOUBLE) < CAST(avg_order_value_lifetime AS DOUBLE) * 0.5
                 THEN 'Medium Risk'
            WHEN orders_30d > 0 THEN 'Active' ELSE 'Dormant' END AS churn_risk_tier
FROM j
"""

DIM_CUSTOMERS_SQL = f"""
WITH h AS ({CUSTOMER_HISTORY_SQL}), f AS ({CHURN_FEATURES_SQL}),
     j AS (SELECT c.customer_id, c.first_name, c.last_name, c.email, c.city_name, c.state_name, c.home_locality,
                  c.home_store_id, c.is_pass_member, c.signup_date, c.days_since_signup, h.first_order_date,
                  h.last_order_date, h.days_since_last_order, h.customer_tenure_days,
                  coalesce(h.total_orders, 0) AS total_orders, coalesce(h.avg_basket_size, 0) AS avg_basket_size,
                  h.preferred_payment_method, h.preferred_platform,
                  coalesce(h.lifetime_revenue, 0) AS lifetime_revenue,
                  coalesce(h.lifetime_net_revenue, 0) AS lifetime_net_revenue,
                  coalesce(h.avg_order_value, 0) AS avg_order_value, coalesce(h.avg_discount_pct, 0) AS avg_discount_pct,
                  h.avg_delivery_minutes, coalesce(h.on_time_pct, 0) AS on_time_pct,
                  coalesce(h.orders_with_issues, 0) AS orders_with_issues,
                  coalesce(h.issue_rate_pct, 0) AS issue_rate_pct, coalesce(h.cancelled_orders, 0) AS cancelled_orders,
                  coalesce(h.cancellation_rate_pct, 0) AS cancellation_rate_pct, h.recency_score, h.frequency_score,
                  h.monetary_score, h.rfm_score, coalesce(h.rfm_segment, 'No Purchases') AS rfm_segment,
                  coalesce(f.churn_risk_tier, 'Dormant') AS churn_risk_tier,
                  coalesce(f.orders_30d, 0) AS orders_last_30d, coalesce(f.active_days_30d, 0) AS active_days_last_30d
           FROM stg_customers c LEFT JOIN h ON c.customer_id = h.customer_id
           LEFT JOIN f ON c.customer_id = f.customer_id)
SELECT md5(customer_id) AS customer_sk, customer_id, first_name, last_name,
       first_name || ' ' || coalesce(last_name, '') AS full_name, email, city_name, state_name, home_locality,
       home_store_id, is_pass_member, signup_date, days_since_signup, first_order_date, last_order_date,
       days_since_last_order, customer_tenure_days, total_orders, avg_basket_size, preferred_payment_method,
       preferred_platform, lifetime_revenue, lifetime_net_revenue, avg_order_value, avg_discount_pct,
       avg_delivery_minutes, on_time_pct, orders_with_issues, issue_rate_pct, cancelled_orders, cancellation_rate_pct,
       recency_score, frequency_score, monetary_score, rfm_score, rfm_segment, churn_risk_tier, orders_last_30d,
       active_days_last_30d,
       CASE WHEN lifetime_revenue >= 25000 THEN 'Platinum' WHEN lifetime_revenue >= 10000 THEN 'Gold'
            WHEN lifetime_revenue >= 3000 THEN 'Silver' WHEN lifetime_revenue > 0 THEN 'Bronze'
            ELSE 'No Purchase' END AS value_tier
FROM j
"""

CUSTOMER_LTV_SQL = f"""
WITH d AS ({DIM_CUSTOMERS_SQL})
SELECT customer_id, full_name, email, city_name, state_name, home_locality, is_pass_member, signup_date,
       days_since_signup, first_order_date, last_order_date, days_since_last_order, customer_tenure_days,
       total_orders, avg_basket_size, preferred_payment_method, preferred_platform, lifetime_revenue,
       lifetime_net_revenue, avg_order_value, avg_discount_pct, avg_delivery_minutes, on_time_pct,
       orders_with_issues, issue_rate_pct, cancelled_orders, cancellation_rate_pct, recency_score, frequency_score,
       monetary_score, rfm_segment, churn_risk_tier, orders_last_30d, active_days_last_30d, value_tier
FROM d WHERE total_orders > 0
"""
