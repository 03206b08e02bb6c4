"""Order-level jobs: basket and issue roll-ups, delivery and money measures,
the wide enriched order row and the central order fact.

Everything that rolls up many rows to one order is aggregated *before* it is
joined to the order headers, so each join stays one-to-one on ``order_id``
and the joins on ``order_id`` share one hash partitioning. A staple product on
a tenth of all lines only ever appears as an aggregation key, which Spark
pre-aggregates on the map side. Orders meet everything known about their
customer in a single join, because adaptive execution splits a busy customer
only where no further join relies on the partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import labels
from ..functions.expr import MONEY, pct, round_money, sunday_week
from .staging import cents_sql, half_up_sql

DELIVERED, CANCELLED, FAILED = "DELIVERED", "CANCELLED", "FAILED_DELIVERY"


def basket_rollup(items: DataFrame) -> DataFrame:
    """Per order: units, line revenue, distinct products and substituted lines (from staged lines)."""
    return (items.groupBy("order_id")
            .agg(F.sum("quantity").alias("total_items_quantity"),
                 F.sum("line_revenue").cast(MONEY).alias("items_revenue"),
                 F.count_distinct("product_id").alias("unique_products"),
                 F.count_if(F.col("is_substituted")).alias("substituted_item_count"),
                 F.bool_or("is_substituted").alias("has_substitution"))
            .where(F.col("order_id").isNotNull()))


def basket_with_primary_product(items: DataFrame, products: DataFrame) -> DataFrame:
    """``basket_rollup`` plus ``primary_product_sk``, from one pass over the lines.

    The lines are partitioned by order once and reduced to one row per order and
    product, which both the distinct count and the ranking of products start from.
    """
    known = products.select(F.col("product_id").alias("_known_id")).distinct()
    per_product = (items.join(known, F.col("product_id") == F.col("_known_id"), "left").repartition("order_id")
                   .groupBy("order_id", "product_id")
                   .agg(F.sum("quantity").alias("_units"), F.sum("line_revenue").alias("_revenue"),
                        F.max("line_revenue").alias("_best"), F.bool_or(F.col("_known_id").isNotNull()).alias("_known"),
                        F.count_if(F.col("is_substituted")).alias("_substituted"),
                        F.bool_or("is_substituted").alias("_any_substituted")))
    rank_key = F.struct(F.col("_best").isNull(), -F.col("_best"), F.col("product_id"))
    return (per_product.groupBy("order_id")
            .agg(F.sum("_units").alias("total_items_quantity"),
                 F.sum("_revenue").cast(MONEY).alias("items_revenue"),
                 F.count("product_id").alias("unique_products"),
                 F.sum("_substituted").alias("substituted_item_count"),
                 F.bool_or("_any_substituted").alias("has_substitution"),
                 F.md5(F.min_by("product_id", F.when(F.col("_known"), rank_key))).alias("primary_product_sk")))


def issue_rollup(issues: DataFrame, by: str = "order_id") -> DataFrame:
    """Per order (or product): issue count, refund total and most frequent issue type.

    The mode is exact and deterministic: ties go to the alphabetically lowest type.
    """
    count_name, type_name = ("issue_count", "primary_issue_type") if by == "order_id" else \
        ("total_issues", "top_issue_type")
    return (issues.groupBy(by)
            .agg(F.count("issue_id").alias(count_name),
                 F.sum("refund_amount").cast(MONEY).alias("total_refund_amount"),
                 F.mode("issue_type", True).alias(type_name)))


def delivery_performance(orders: DataFrame) -> DataFrame:
    """Delivery delay beyond the promise and the delivery time bucket, per staged order row."""
    return orders.select("order_id", "order_status", "promised_delivery_minutes", "actual_delivery_minutes",
                         "is_on_time", *_delivery_columns())


def _delivery_columns():
    actual, promised = F.col("actual_delivery_minutes"), F.col("promised_delivery_minutes")
    delay = (F.when((F.col("order_status") != DELIVERED) | actual.isNull(), F.lit(None).cast("bigint"))
             .when(actual > promised, actual - promised).otherwise(F.lit(0)).cast("bigint"))
    return [delay.alias("delivery_delay_minutes"),
            labels.delivery_time_bucket("order_status", "actual_delivery_minutes").alias("delivery_time_bucket")]


def _financial_columns():
    """Money columns of an order row already joined to its refund total (``total_refund_amount``)."""
    zero = F.lit(0).cast(MONEY)
    revenue = F.col("revenue")
    discount = F.coalesce(F.col("discount"), zero)
    fee = F.coalesce(F.col("delivery_fee"), zero)
    refund = F.coalesce(F.col("total_refund_amount"), zero)
    return [revenue.alias("revenue"), discount.alias("discount"), fee.alias("delivery_fee"),
            refund.alias("refund_amount"),
            round_money(revenue + fee).alias("gross_revenue"),
            round_money(revenue + fee - discount - refund).alias("net_revenue"),
            pct(discount, revenue).alias("discount_pct")]


def order_financials(orders: DataFrame, issues: DataFrame) -> DataFrame:
    """Gross and net revenue after fees, discounts and refunds, and discount depth, per staged order row."""
    refunds = issue_rollup(issues).select("order_id", "total_refund_amount")
    return orders.join(refunds, "order_id", "left").select("order_id", *_financial_columns())


def promo_day_flag(raw_orders: DataFrame, date_col: str = "order_datetime") -> DataFrame:
    """Flag orders placed on a calendar promo day: the 1st, 2nd, 15th, 16th or last two days of a month."""
    d = F.to_date(date_col)
    dom = F.dayofmonth(d)
    is_promo = dom.isin(1, 2, 15, 16) | (d >= F.date_sub(F.last_day(d), 1))
    return (raw_orders.where(F.col(date_col).isNotNull())
            .select("order_id", d.alias("order_date"), is_promo.alias("is_calendar_promo")))


def enrich_orders(orders: DataFrame, items: DataFrame, customers: DataFrame, stores: DataFrame,
                  riders: DataFrame, issues: DataFrame, products: DataFrame | None = None,
                  customer_keys: DataFrame | None = None, repeat: bool = True) -> DataFrame:
    """One wide row per staged order (any status) with calendar parts, context, basket, money and issues.

    Inputs are staged tables. Dimension keys are not de-duplicated: a key present k
    times in a dimension yields k rows, exactly as a plain left join does.

    For the order fact, ``products`` adds ``primary_product_sk`` and
    ``customer_keys`` (``customer_dimension_keys``) adds ``customer_sk`` and one
    row per customer dimension row. Both come with the basket and the profile,
    so the wide rows are shuffled once by ``order_id`` and once by ``customer_id``.
    With ``repeat`` off, each order stands there once per profile all the same, and
    the additions are ``KEY_COLUMNS``, from which ``with_dimension_rows`` makes the rest.
    """
    basket = basket_rollup(items) if products is None else basket_with_primary_product(items, products)
    issue = issue_rollup(issues)
    cust = customers.select("customer_id", F.col("city_name").alias("customer_city"),
                            F.col("state_name").alias("customer_state"),
                            F.col("home_locality").alias("customer_home_locality"),
                            F.col("home_store_id").alias("_home_store_id"), "is_pass_member",
                            F.col("signup_date").alias("customer_signup_date"), "days_since_signup")
    store = stores.select("store_id", F.col("city_name").alias("store_city"),
                          F.col("state_name").alias("store_state"), F.col("locality").alias("store_locality"))
    rider = riders.select("rider_id", F.col("full_name").alias("rider_name"),
                          F.col("vehicle_type").alias("rider_vehicle_type"))

    # Joins on order_id first (they share one partitioning), then the customer
    # shuffle join, then the small fixed-size store and rider dimensions.
    o = orders.join(basket, "order_id", "left").join(issue, "order_id", "left")
    extra = [] if products is None else ["primary_product_sk"]
    if customer_keys is not None and repeat:
        cust = _per_dimension_row(cust, customer_keys)
        extra.append("customer_sk")
    elif customer_keys is not None:
        cust = _with_dimension_keys(cust, customer_keys)
        extra = [F.col(c.removeprefix("_")).alias(c) for c in KEY_COLUMNS]
    o = o.join(cust, "customer_id", "left")
    o = o.join(store, "store_id", "left").join(rider, "rider_id", "left")

    od = F.col("order_date")
    issue_count = F.coalesce(F.col("issue_count"), F.lit(0)).cast("bigint")
    return o.select(
        "order_id", "customer_id", "store_id", "rider_id", "order_timestamp", "order_date",
        F.year(od).cast("bigint").alias("order_year"), F.month(od).cast("bigint").alias("order_month"),
        sunday_week(od).alias("order_week"), F.dayofweek(od).cast("bigint").alias("order_day_of_week"),
        F.hour("order_timestamp").cast("bigint").alias("order_hour"),
        "order_status", "payment_method", "platform", "promised_delivery_minutes", "actual_delivery_minutes",
        "is_on_time", *_delivery_columns(),
        "customer_city", "customer_state", "customer_home_locality", "store_city", "store_state",
        "store_locality",
        (F.col("store_id") == F.col("_home_store_id")).alias("is_home_store_order"),
        "rider_name", "rider_vehicle_type",
        F.coalesce(F.col("total_items_quantity"), F.col("item_count")).alias("total_items"),
        F.coalesce(F.col("unique_products"), F.lit(0)).cast("bigint").alias("unique_products"),
        F.coalesce(F.col("substituted_item_count"), F.lit(0)).cast("bigint").alias("substituted_item_count"),
        F.coalesce(F.col("has_substitution"), F.lit(False)).alias("has_substitution"),
        *_financial_columns(),
        issue_count.alias("issue_count"), (issue_count > 0).alias("has_order_issue"),
        "primary_issue_type", "is_pass_member", "customer_signup_date", "days_since_signup",
        F.when(F.col("customer_signup_date") == od, "New").otherwise("Returning").alias("customer_type"),
        labels.basket_size_tier("revenue").alias("basket_size_tier"), *extra)


def primary_product(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per order, the catalogue product whose line earned the most revenue.

    Ranking is one grouped ``min_by`` (partial aggregation on the map side), not a
    window, so an order with many lines never has to sit in one sorted task.
    Ties: NULL revenue ranks last, then lowest product id, then lowest item id.
    """
    lines = items.join(products.select("product_id"), "product_id", "inner")
    rank_key = F.struct(F.col("line_revenue").isNull(), -F.col("line_revenue"), F.col("product_id"),
                        F.col("item_id"))
    return (lines.groupBy("order_id")
            .agg(F.min_by("product_id", rank_key).alias("primary_product_id"))
            .select("order_id", "primary_product_id", F.md5("primary_product_id").alias("primary_product_sk")))


def date_key_in_calendar(date_col, calendar_start, calendar_end) -> F.Column:
    d = F.col(date_col)
    key = F.date_format(d, "yyyyMMdd").cast("int")
    return F.when(d.between(F.lit(calendar_start), F.lit(calendar_end)), key)


FACT_COLUMNS = [
    "order_sk", "order_id", "customer_sk", "store_sk", "rider_sk", "primary_product_sk", "order_date_key",
    "order_status", "payment_method", "platform", "customer_type", "basket_size_tier", "delivery_time_bucket",
    "order_timestamp", "order_date", "order_year", "order_month", "order_week", "order_day_of_week",
    "order_hour", "customer_city", "customer_state", "store_city", "store_locality", "is_home_store_order",
    "promised_delivery_minutes", "actual_delivery_minutes", "is_on_time", "delivery_delay_minutes",
    "total_items", "unique_products", "substituted_item_count", "has_substitution", "revenue", "discount",
    "delivery_fee", "refund_amount", "gross_revenue", "net_revenue", "discount_pct", "issue_count",
    "has_order_issue", "primary_issue_type", "is_pass_member", "days_since_signup", "is_delivered",
    "is_cancelled", "is_failed_delivery"]


def customer_dimension_keys(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer id: its surrogate key and how many customer dimension rows carry it.

    The customer dimension joins each staged profile row to the id's history rows
    and feature rows, so an id staged k times has k * k * k rows when it has
    delivered orders (k * k otherwise). The counts alone tell that, so the fact
    table need not build RFM scores for a hash.
    """
    counts = customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("account_rows"))
    buyers = (orders.where(F.col("order_status") == DELIVERED).select("customer_id").distinct()
              .withColumn("_buyer", F.lit(True)))
    k, buyer = F.col("account_rows"), F.coalesce(F.col("_buyer"), F.lit(False))
    return counts.join(buyers, "customer_id", "left").select(
        "customer_id", F.md5("customer_id").alias("customer_sk"), "account_rows", buyer.alias("has_history"),
        (k * k * F.when(buyer, k).otherwise(F.lit(1))).alias("dimension_rows"))


# What the order fact needs beside the columns of the enriched orders.
KEY_COLUMNS = ["_primary_product_sk", "_account_rows", "_has_history"]


def _with_dimension_keys(profiles: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """Profile rows with what is known of their id's customer dimension rows, spread evenly."""
    spread = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return profiles.join(customer_keys.drop("dimension_rows"), "customer_id").repartition(spread)


def _repeated(rows: DataFrame) -> DataFrame:
    """Each row once per customer dimension row of its id; rows without an account stay single."""
    one = F.lit(1).cast("bigint")
    k = F.coalesce("account_rows", one)
    for times in (k, k, F.when(F.col("has_history"), k).otherwise(one)):
        rows = rows.withColumn("_copy", F.explode(F.sequence(one, times))).drop("_copy")
    return rows.drop("account_rows", "has_history")


def with_dimension_rows(enriched: DataFrame) -> DataFrame:
    """Input of ``fact_orders`` from enriched orders with ``KEY_COLUMNS``, without another shuffle."""
    named = enriched.withColumnsRenamed({c: c.removeprefix("_") for c in KEY_COLUMNS})
    return _repeated(named.withColumn("customer_sk", F.when(F.col("account_rows").isNotNull(), F.md5("customer_id"))))


def _per_dimension_row(profiles: DataFrame, customer_keys: DataFrame) -> DataFrame:
    """Profile rows with ``customer_sk``, each repeated once per customer dimension row of its id.

    The rows are repeated in three steps of ``account_rows``, so no array is
    longer than an id has accounts. They are spread evenly in between: a join
    with the orders then shuffles both of its sides, and only in such a join can
    adaptive execution split the orders of one busy customer over many tasks.
    """
    return _repeated(_with_dimension_keys(profiles, customer_keys))


def fact_orders(keyed: DataFrame, stores: DataFrame, riders: DataFrame, calendar_start, calendar_end) -> DataFrame:
    """The order fact: enriched orders with surrogate keys and 0/1 status flags.

    ``keyed`` is ``enrich_orders`` run with the products and the customer
    dimension keys; stores and riders are the staged tables (one dimension row
    each), small fixed tables that Spark's size-checked planner broadcasts.
    """
    store_keys = stores.select("store_id", F.md5("store_id").alias("store_sk"))
    rider_keys = riders.select("rider_id", F.md5("rider_id").alias("rider_sk"))
    f = keyed.join(store_keys, "store_id", "left").join(rider_keys, "rider_id", "left")
    status = F.col("order_status")
    f = f.select("*", F.md5("order_id").alias("order_sk"),
                 date_key_in_calendar("order_date", calendar_start, calendar_end).alias("order_date_key"),
                 (status == DELIVERED).cast("int").alias("is_delivered"),
                 (status == CANCELLED).cast("int").alias("is_cancelled"),
                 (status == FAILED).cast("int").alias("is_failed_delivery"))
    flags = ["is_delivered", "is_cancelled", "is_failed_delivery"]
    return f.select(*[F.coalesce(F.col(c), F.lit(0)).alias(c) if c in flags else F.col(c)
                      for c in FACT_COLUMNS])


def calendar_bounds(as_of, start=dt.date(2022, 1, 1)):
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    start = start if isinstance(start, dt.date) else dt.date.fromisoformat(str(start))
    return start, as_of + dt.timedelta(days=365)



# Reference SQL (DuckDB over the raw tables, staging CTEs added by ``staging.with_staging``).
BASKET_ROLLUP_SQL = """
SELECT order_id, CAST(sum(quantity) AS BIGINT) AS total_items_quantity, CAST(sum(line_revenue) AS DECIMAL(18, 2)) AS items_revenue,
       count(DISTINCT product_id) AS unique_products, count(*) FILTER (WHERE is_substituted) AS substituted_item_count,
       bool_or(is_substituted) AS has_substitution
FROM stg_order_items WHERE order_id IS NOT NULL GROUP BY order_id
"""

_ISSUE_ROLLUP_SQL = """
SELECT {key}, count(issue_id) AS {count_name}, CAST(sum(refund_amount) AS DECIMAL(18, 2)) AS total_refund_amount,
       (SELECT t.issue_type FROM (SELECT i2.issue_type, count(*) AS n FROM stg_order_issues i2
         WHERE i2.{key} IS NOT DISTINCT FROM i.{key} AND i2.issue_type IS NOT NULL GROUP BY i2.issue_type) t
        ORDER BY t.n DESC, t.issue_type LIMIT 1) AS {type_name}
FROM stg_order_issues i GROUP BY {key}
"""
ISSUES_PER_ORDER_SQL = _ISSUE_ROLLUP_SQL.format(key="order_id", count_name="issue_count",
                                                 type_name="primary_issue_type")
ISSUES_PER_PRODUCT_SQL = _ISSUE_ROLLUP_SQL.format(key="product_id", count_name="total_issues",
                                                   type_name="top_issue_type")

DELIVERY_PERFORMANCE_SQL = """
SELECT order_id, order_status, promised_delivery_minutes, actual_delivery_minutes, is_on_time,
       CASE WHEN order_status <> 'DELIVERED' OR actual_delivery_minutes IS NULL THEN NULL
            WHEN actual_delivery_minutes > promised_delivery_minutes
            THEN actual_delivery_minutes - promised_delivery_minutes ELSE 0 END AS delivery_delay_minutes,
       CASE WHEN order_status <> 'DELIVERED' THEN 'Not Delivered' WHEN actual_delivery_minutes IS NULL THEN 'Unknown'
            WHEN actual_delivery_minutes <= 10 THEN '0-10 min' WHEN actual_delivery_minutes <= 15 THEN '11-15 min'
            WHEN actual_delivery_minutes <= 20 THEN '16-20 min' ELSE '20+ min' END AS delivery_time_bucket
FROM stg_orders
"""

ORDER_MONEY_SQL = f"""
SELECT o.order_id, o.revenue, coalesce(o.discount, 0) AS discount, coalesce(o.delivery_fee, 0) AS delivery_fee,
       CAST(coalesce(r.refund, 0) AS DECIMAL(18, 2)) AS refund_amount,
       CAST(round(o.revenue + coalesce(o.delivery_fee, 0), 2) AS DECIMAL(18, 2)) AS gross_revenue,
       CAST(round(o.revenue + coalesce(o.delivery_fee, 0) - coalesce(o.discount, 0) - coalesce(r.refund, 0), 2)
            AS DECIMAL(18, 2)) AS net_revenue,
       CASE WHEN o.revenue > 0 THEN {half_up_sql(f"100 * {cents_sql('coalesce(o.discount, 0)')}",
                                                 cents_sql('o.revenue'), 2)} END AS discount_pct
FROM stg_orders o
LEFT JOIN (SELECT order_id, sum(refund_amount) AS refund FROM stg_order_issues GROUP BY order_id) r
  ON o.order_id = r.order_id
"""

CALENDAR_PROMO_SQL = """
SELECT order_id, CAST(order_datetime AS DATE) AS order_date,
       (day(order_datetime) IN (1, 2, 15, 16)
        OR CAST(order_datetime AS DATE) >= last_day(CAST(order_datetime AS DATE)) - INTERVAL 1 DAY)
       AS is_calendar_promo
FROM delivery_orders WHERE order_datetime IS NOT NULL
"""

_ORDER_ISSUE_TOTALS = """SELECT order_id, count(issue_id) AS issue_count, sum(refund_amount) AS refund,
       (SELECT t.issue_type FROM (SELECT i2.issue_type, count(*) AS n FROM stg_order_issues i2
         WHERE i2.order_id = i.order_id AND i2.issue_type IS NOT NULL GROUP BY i2.issue_type) t
        ORDER BY t.n DESC, t.issue_type LIMIT 1) AS primary_issue_type
FROM stg_order_issues i WHERE order_id IS NOT NULL GROUP BY order_id"""

ENRICHED_ORDERS_SQL = f"""
WITH basket AS (SELECT order_id, CAST(sum(quantity) AS BIGINT) AS q, count(DISTINCT product_id) AS up,
                       count(*) FILTER (WHERE is_substituted) AS sc, bool_or(is_substituted) AS hs
                FROM stg_order_items GROUP BY order_id),
     iss AS ({_ORDER_ISSUE_TOTALS})
SELECT o.order_id, o.customer_id, o.store_id, o.rider_id, o.order_timestamp, o.order_date,
       CAST(year(o.order_date) AS BIGINT) AS order_year, CAST(month(o.order_date) AS BIGINT) AS order_month,
       CAST(floor((dayofyear(o.order_date) + 7 - (dayofweek(o.order_date) + 1)) / 7) AS BIGINT) AS order_week,
       CAST(dayofweek(o.order_date) + 1 AS BIGINT) AS order_day_of_week,
       CAST(hour(o.order_timestamp) AS BIGINT) AS order_hour,
       o.order_status, o.payment_method, o.platform, o.promised_delivery_minutes, o.actual_delivery_minutes,
       o.is_on_time,
       CASE WHEN o.order_status <> 'DELIVERED' OR o.actual_delivery_minutes IS NULL THEN NULL
            WHEN o.actual_delivery_minutes > o.promised_delivery_minutes
            THEN o.actual_delivery_minutes - o.promised_delivery_minutes ELSE 0 END AS delivery_delay_minutes,
       CASE WHEN o.order_status <> 'DELIVERED' THEN 'Not Delivered' WHEN o.actual_delivery_minutes IS NULL THEN 'Unknown'
            WHEN o.actual_delivery_minutes <= 10 THEN '0-10 min' WHEN o.actual_delivery_minutes <= 15 THEN '11-15 min'
            WHEN o.actual_delivery_minutes <= 20 THEN '16-20 min' ELSE '20+ min' END AS delivery_time_bucket,
       c.city_name AS customer_city, c.state_name AS customer_state, c.home_locality AS customer_home_locality,
       s.city_name AS store_city, s.state_name AS store_state, s.locality AS store_locality,
       (o.store_id = c.home_store_id) AS is_home_store_order,
       r.full_name AS rider_name, r.vehicle_type AS rider_vehicle_type,
       coalesce(b.q, o.item_count) AS total_items, coalesce(b.up, 0) AS unique_products,
       coalesce(b.sc, 0) AS substituted_item_count, coalesce(b.hs, false) AS has_substitution,
       o.revenue, coalesce(o.discount, 0) AS discount, coalesce(o.delivery_fee, 0) AS delivery_fee,
       CAST(coalesce(iss.refund, 0) AS DECIMAL(18, 2)) AS refund_amount,
       CAST(round(o.revenue + coalesce(o.delivery_fee, 0), 2) AS DECIMAL(18, 2)) AS gross_revenue,
       CAST(round(o.revenue + coalesce(o.delivery_fee, 0) - coalesce(o.discount, 0) - coalesce(iss.refund, 0), 2)
            AS DECIMAL(18, 2)) AS net_revenue,
       CASE WHEN o.revenue > 0 THEN {half_up_sql(f"100 * {cents_sql('coalesce(o.discount, 0)')}",
                                                 cents_sql('o.revenue'), 2)} END AS discount_pct,
       coalesce(iss.issue_count, 0) AS issue_count, coalesce(iss.issue_count, 0) > 0 AS has_order_issue,
       iss.primary_issue_type, c.is_pass_member, c.signup_date AS customer_signup_date, c.days_since_signup,
       CASE WHEN c.signup_date = o.order_date THEN 'New' ELSE 'Returning' END AS customer_type,
       CASE WHEN o.revenue < 200 THEN 'Micro' WHEN o.revenue < 500 THEN 'Small' WHEN o.revenue < 1000 THEN 'Medium'
            ELSE 'Large' END AS basket_size_tier
FROM stg_orders o
LEFT JOIN basket b ON o.order_id = b.order_id
LEFT JOIN iss ON o.order_id = iss.order_id
LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
LEFT JOIN stg_dark_stores s ON o.store_id = s.store_id
LEFT JOIN stg_delivery_partners r ON o.rider_id = r.rider_id
"""

PRIMARY_PRODUCT_SQL = """
SELECT order_id, product_id AS primary_product_id, md5(product_id) AS primary_product_sk FROM (
  SELECT i.order_id, i.product_id, row_number() OVER (PARTITION BY i.order_id
           ORDER BY i.line_revenue DESC NULLS LAST, i.product_id, i.item_id) AS rn
  FROM stg_order_items i JOIN stg_products p ON i.product_id = p.product_id) t
WHERE rn = 1
"""

# The customer dimension has one row per profile row, times its history rows, times its feature rows.
_CUSTOMER_DIMENSION_KEYS = """SELECT c.customer_id FROM stg_customers c
LEFT JOIN (SELECT b.customer_id FROM (SELECT DISTINCT customer_id FROM stg_orders WHERE order_status = 'DELIVERED') b
           JOIN stg_customers c2 ON b.customer_id = c2.customer_id) h ON c.customer_id = h.customer_id
LEFT JOIN stg_customers f ON c.customer_id = f.customer_id"""

CUSTOMER_DIMENSION_KEYS_SQL = f"""
WITH a AS (SELECT customer_id, count(*) AS account_rows FROM stg_customers GROUP BY customer_id),
     d AS (SELECT customer_id, count(*) AS dimension_rows FROM ({_CUSTOMER_DIMENSION_KEYS}) r GROUP BY customer_id)
SELECT a.customer_id, md5(a.customer_id) AS customer_sk, a.account_rows,
       EXISTS (SELECT 1 FROM stg_orders o WHERE o.customer_id = a.customer_id AND o.order_status = 'DELIVERED') AS has_history,
       d.dimension_rows
FROM a JOIN d ON a.customer_id = d.customer_id
"""

FACT_ORDERS_SQL = f"""
WITH e AS ({ENRICHED_ORDERS_SQL}), pp AS ({PRIMARY_PRODUCT_SQL}), ck AS ({_CUSTOMER_DIMENSION_KEYS})
SELECT md5(e.order_id) AS order_sk, e.order_id,
       CASE WHEN ck.customer_id IS NOT NULL THEN md5(ck.customer_id) END AS customer_sk,
       CASE WHEN s.store_id IS NOT NULL THEN md5(s.store_id) END AS store_sk,
       CASE WHEN r.rider_id IS NOT NULL THEN md5(r.rider_id) END AS rider_sk,
       pp.primary_product_sk,
       CASE WHEN e.order_date BETWEEN DATE '2022-01-01' AND DATE '2027-07-01'
            THEN CAST(strftime(e.order_date, '%Y%m%d') AS INTEGER) END AS order_date_key,
       e.order_status, e.payment_method, e.platform, e.customer_type, e.basket_size_tier, e.delivery_time_bucket,
       e.order_timestamp, e.order_date, e.order_year, e.order_month, e.order_week, e.order_day_of_week, e.order_hour,
       e.customer_city, e.customer_state, e.store_city, e.store_locality, e.is_home_store_order,
       e.promised_delivery_minutes, e.actual_delivery_minutes, e.is_on_time, e.delivery_delay_minutes,
       e.total_items, e.unique_products, e.substituted_item_count, e.has_substitution, e.revenue, e.discount,
       e.delivery_fee, e.refund_amount, e.gross_revenue, e.net_revenue, e.discount_pct, e.issue_count,
       e.has_order_issue, e.primary_issue_type, e.is_pass_member, e.days_since_signup,
       CAST(e.order_status = 'DELIVERED' AS INTEGER) AS is_delivered,
       CAST(e.order_status = 'CANCELLED' AS INTEGER) AS is_cancelled,
       CAST(e.order_status = 'FAILED_DELIVERY' AS INTEGER) AS is_failed_delivery
FROM e
LEFT JOIN pp ON e.order_id = pp.order_id
LEFT JOIN ck ON e.customer_id = ck.customer_id
LEFT JOIN stg_dark_stores s ON e.store_id = s.store_id
LEFT JOIN stg_delivery_partners r ON e.rider_id = r.rider_id
"""
