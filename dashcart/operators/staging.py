"""Staging layer: typed, trimmed and normalised copies of the nine raw feeds.

Each function is a narrow projection plus a key filter, so Catalyst fuses it
into the scan stage and pushes the IS NOT NULL filters into Parquet. No
function removes duplicates: repeated raw rows stay, and the data tests in
``operators.checks`` report them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ..functions.expr import days_between, first_upper, lower_trim, title_case, trim_ws, upper_trim

DEFAULT_AS_OF = dt.date(2026, 7, 1)


def _d(as_of) -> F.Column:
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of)))


def clean_orders(raw: DataFrame) -> DataFrame:
    """Order headers with a customer and a time; status and payment upper-trimmed, platform capitalised."""
    return (raw.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
                      & F.col("order_datetime").isNotNull())
            .select("order_id", "customer_id", "store_id", "rider_id",
                    F.col("order_datetime").alias("order_timestamp"),
                    F.to_date("order_datetime").alias("order_date"),
                    upper_trim("status").alias("order_status"),
                    upper_trim("payment_method").alias("payment_method"),
                    first_upper("platform").alias("platform"),
                    "promised_delivery_minutes",
                    F.round("actual_delivery_minutes", 0).cast("bigint").alias("actual_delivery_minutes"),
                    "is_on_time", "item_count", "revenue", "discount", "delivery_fee"))


def clean_order_items(raw: DataFrame) -> DataFrame:
    """Basket lines with an item and an order id; ``line_revenue`` = quantity x unit price."""
    return (raw.where(F.col("order_item_id").isNotNull() & F.col("order_id").isNotNull())
            .select(F.col("order_item_id").alias("item_id"), "order_id", "product_id", "quantity",
                    "unit_price", "is_substituted",
                    F.round(F.col("quantity").cast(DecimalType(20, 0)) * F.col("unit_price"), 2)
                    .cast(DecimalType(18, 2)).alias("line_revenue")))


def clean_customers(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Customer accounts: split names, an email that carries the id, upper-trimmed places."""
    parts = F.split(F.col("name"), " ")
    mail = F.split(F.col("email"), "@")
    email = F.when(F.instr("email", "@") > 0,
                   F.lower(F.concat(F.get(mail, 0), F.lit("_"), F.col("customer_id"), F.lit("@"), F.get(mail, 1))))
    return (raw.where(F.col("customer_id").isNotNull() & F.col("email").isNotNull())
            .select("customer_id",
                    trim_ws(F.get(parts, 0)).alias("first_name"),
                    trim_ws(F.get(parts, 1)).alias("last_name"),
                    email.alias("email"),
                    upper_trim("state").alias("state_name"),
                    upper_trim("city").alias("city_name"),
                    trim_ws("home_locality").alias("home_locality"),
                    upper_trim("home_store_id").alias("home_store_id"),
                    "is_pass_member", "signup_date",
                    days_between(_d(as_of), F.col("signup_date")).alias("days_since_signup")))


def clean_products(raw: DataFrame) -> DataFrame:
    """Catalogue rows with an id and a name; text trimmed, pack sizes lower-cased."""
    return (raw.where(F.col("product_id").isNotNull() & F.col("product_name").isNotNull())
            .select("product_id",
                    trim_ws("product_name").alias("product_name"),
                    trim_ws("category").alias("category_name"),
                    trim_ws("brand").alias("brand_name"),
                    lower_trim("pack_size").alias("pack_size"),
                    "mrp", "selling_price", "cost_price", "is_perishable", "shelf_life_days"))


def clean_stores(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dark stores: upper-trimmed places, six-place decimal coordinates, days since launch."""
    geo = DecimalType(12, 6)
    return (raw.where(F.col("store_id").isNotNull())
            .select("store_id",
                    upper_trim("city").alias("city_name"),
                    upper_trim("state").alias("state_name"),
                    upper_trim("locality").alias("locality"),
                    F.col("latitude").cast(geo).alias("latitude"),
                    F.col("longitude").cast(geo).alias("longitude"),
                    "sku_capacity",
                    F.col("delivery_radius_km").cast(geo).alias("delivery_radius_km"),
                    "launch_date",
                    days_between(_d(as_of), F.col("launch_date")).alias("days_since_launch")))


def clean_riders(raw: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Delivery partners: names split, home store and city upper-trimmed, vehicle title-cased."""
    parts = F.split(F.col("name"), " ")
    return (raw.where(F.col("rider_id").isNotNull())
            .select("rider_id",
                    trim_ws("name").alias("full_name"),
                    trim_ws(F.get(parts, 0)).alias("first_name"),
                    trim_ws(F.get(parts, 1)).alias("last_name"),
                    upper_trim("store_id").alias("home_store_id"),
                    upper_trim("city").alias("city_name"),
                    title_case("vehicle_type").alias("vehicle_type"),
                    "join_date",
                    days_between(_d(as_of), F.col("join_date")).alias("days_since_join")))


def clean_issues(raw: DataFrame) -> DataFrame:
    """Order issues with an id; report date derived, type and resolution title-cased."""
    return (raw.where(F.col("issue_id").isNotNull())
            .select("issue_id", "order_id", "product_id", "reported_at",
                    F.to_date("reported_at").alias("reported_date"),
                    title_case("issue_type").alias("issue_type"),
                    title_case("resolution").alias("resolution"),
                    "resolved_same_day", "refund_amount"))


def clean_events(raw: DataFrame) -> DataFrame:
    """Clickstream events with an id and a time; event types lower-trimmed; anonymous events kept."""
    return (raw.where(F.col("event_id").isNotNull() & F.col("event_timestamp").isNotNull())
            .select("event_id", "customer_id", lower_trim("event_type").alias("event_type"),
                    "event_timestamp", F.to_date("event_timestamp").alias("event_date")))


def clean_spend(raw: DataFrame) -> DataFrame:
    """Marketing spend per day and channel with cost per click and click-through rate."""
    d4 = DecimalType(18, 4)
    clicks = F.col("clicks").cast(DecimalType(20, 0))
    impressions = F.col("impressions").cast(DecimalType(20, 0))
    return (raw.where(F.col("spend_id").isNotNull())
            .select("spend_id", F.col("date").alias("spend_date"), lower_trim("channel").alias("channel"),
                    "spend_inr", "impressions", "clicks", "app_installs",
                    F.round(F.try_divide(F.col("spend_inr"), clicks), 4).cast(d4).alias("cpc_inr"),
                    F.round(F.try_divide(clicks * 100, impressions), 4).cast(d4).alias("ctr_pct")))


# Reference SQL (DuckDB, over the raw tables) stating what each staging job returns.
def _title_sql(x: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower(trim({x})), ' '), "
            f"lambda w: upper(substr(w, 1, 1)) || substr(w, 2)), ' ')")


def half_up_sql(num: str, den: str, places: int) -> str:
    """SQL for num / den rounded half up to ``places`` digits, in exact integer arithmetic.

    ``num`` and ``den`` must be non-negative integer expressions; NULL when den is 0.
    """
    k = 10 ** places
    return (f"(CAST((CAST({num} AS HUGEINT) * {2 * k} + CAST({den} AS HUGEINT)) "
            f"// nullif(2 * CAST({den} AS HUGEINT), 0) AS DOUBLE) / {k})")


def signed_half_up_sql(num: str, den: str, places: int) -> str:
    """As ``half_up_sql`` for a numerator of either sign (halves round away from zero); den must be positive."""
    return (f"(CASE WHEN ({num}) < 0 THEN -{half_up_sql(f'-({num})', den, places)} "
            f"ELSE {half_up_sql(num, den, places)} END)")


def cents_sql(x: str) -> str:
    return f"CAST(round({x} * 100) AS HUGEINT)"


STAGED_ORDERS_SQL = """
SELECT order_id, customer_id, store_id, rider_id, order_datetime AS order_timestamp,
       CAST(order_datetime AS DATE) AS order_date, upper(trim(status)) AS order_status,
       upper(trim(payment_method)) AS payment_method,
       upper(substr(trim(platform), 1, 1)) || lower(substr(trim(platform), 2)) AS platform,
       promised_delivery_minutes, CAST(round(actual_delivery_minutes) AS BIGINT) AS actual_delivery_minutes,
       is_on_time, item_count, revenue, discount, delivery_fee
FROM delivery_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_datetime IS NOT NULL
"""

STAGED_ORDER_ITEMS_SQL = """
SELECT order_item_id AS item_id, order_id, product_id, quantity, unit_price, is_substituted,
       CAST(round(quantity * unit_price, 2) AS DECIMAL(18, 2)) AS line_revenue
FROM order_items
WHERE order_item_id IS NOT NULL AND order_id IS NOT NULL
"""

STAGED_CUSTOMERS_SQL = """
SELECT customer_id, trim(string_split(name, ' ')[1]) AS first_name, trim(string_split(name, ' ')[2]) AS last_name,
       CASE WHEN instr(email, '@') > 0 THEN lower(split_part(email, '@', 1) || '_' || customer_id || '@'
            || split_part(email, '@', 2)) END AS email,
       upper(trim(state)) AS state_name, upper(trim(city)) AS city_name, trim(home_locality) AS home_locality,
       upper(trim(home_store_id)) AS home_store_id, is_pass_member, signup_date,
       date_diff('day', signup_date, DATE '2026-07-01') AS days_since_signup
FROM customers
WHERE customer_id IS NOT NULL AND email IS NOT NULL
"""

STAGED_PRODUCTS_SQL = """
SELECT product_id, trim(product_name) AS product_name, trim(category) AS category_name, trim(brand) AS brand_name,
       lower(trim(pack_size)) AS pack_size, mrp, selling_price, cost_price, is_perishable, shelf_life_days
FROM products
WHERE product_id IS NOT NULL AND product_name IS NOT NULL
"""

STAGED_STORES_SQL = """
SELECT store_id, upper(trim(city)) AS city_name, upper(trim(state)) AS state_name, upper(trim(locality)) AS locality,
       CAST(latitude AS DECIMAL(12, 6)) AS latitude, CAST(longitude AS DECIMAL(12, 6)) AS longitude, sku_capacity,
       CAST(delivery_radius_km AS DECIMAL(12, 6)) AS delivery_radius_km, launch_date,
       date_diff('day', launch_date, DATE '2026-07-01') AS days_since_launch
FROM dark_stores
WHERE store_id IS NOT NULL
"""

STAGED_RIDERS_SQL = f"""
SELECT rider_id, trim(name) AS full_name, trim(string_split(name, ' ')[1]) AS first_name,
       trim(string_split(name, ' ')[2]) AS last_name, upper(trim(store_id)) AS home_store_id,
       upper(trim(city)) AS city_name, {_title_sql('vehicle_type')} AS vehicle_type, join_date,
       date_diff('day', join_date, DATE '2026-07-01') AS days_since_join
FROM delivery_partners
WHERE rider_id IS NOT NULL
"""

STAGED_ISSUES_SQL = f"""
SELECT issue_id, order_id, product_id, reported_at, CAST(reported_at AS DATE) AS reported_date,
       {_title_sql('issue_type')} AS issue_type, {_title_sql('resolution')} AS resolution, resolved_same_day,
       refund_amount
FROM order_issues
WHERE issue_id IS NOT NULL
"""

STAGED_EVENTS_SQL = """
SELECT event_id, customer_id, lower(trim(event_type)) AS event_type, event_timestamp,
       CAST(event_timestamp AS DATE) AS event_date
FROM app_events
WHERE event_id IS NOT NULL AND event_timestamp IS NOT NULL
"""

STAGED_SPEND_SQL = f"""
SELECT spend_id, "date" AS spend_date, lower(trim(channel)) AS channel, spend_inr, impressions, clicks, app_installs,
       CAST({half_up_sql(cents_sql('spend_inr'), '100 * clicks', 4)} AS DECIMAL(18, 4)) AS cpc_inr,
       CAST({half_up_sql('100 * clicks', 'impressions', 4)} AS DECIMAL(18, 4)) AS ctr_pct
FROM marketing_spend
WHERE spend_id IS NOT NULL
"""


def with_staging(sql: str) -> str:
    """Prefix a query with the staging CTEs it may reference (stg_orders, stg_order_items, ...)."""
    ctes = {"stg_orders": STAGED_ORDERS_SQL, "stg_order_items": STAGED_ORDER_ITEMS_SQL,
            "stg_customers": STAGED_CUSTOMERS_SQL, "stg_products": STAGED_PRODUCTS_SQL,
            "stg_dark_stores": STAGED_STORES_SQL, "stg_delivery_partners": STAGED_RIDERS_SQL,
            "stg_order_issues": STAGED_ISSUES_SQL, "stg_events": STAGED_EVENTS_SQL,
            "stg_marketing_spend": STAGED_SPEND_SQL}
    used = [f"{n} AS ({q})" for n, q in ctes.items() if n in sql]
    if not used:
        return sql
    body = sql.strip()
    if body[:4].upper() == "WITH":
        return "WITH " + ",\n".join(used) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(used) + "\n" + body
