"""Store and rider jobs: fleet sizes, order statistics and the two dimensions.

Stores (64) and riders (about 1,650) are fixed-size tables; their statistics
are grouped from the order headers, which grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import labels
from ..functions.expr import MONEY, frac, mean_round, round_money, upper_trim
from .orders import CANCELLED, DELIVERED
from .staging import half_up_sql


def store_fleet(riders: DataFrame) -> DataFrame:
    """Per home store (NULL its own group): riders and riders per vehicle type."""
    v = F.col("vehicle_type")
    return (riders.groupBy(F.col("home_store_id").alias("store_id"))
            .agg(F.count_distinct("rider_id").alias("total_riders"),
                 F.count_if(v == "Electric Scooter").alias("electric_scooter_riders"),
                 F.count_if(v == "Bike").alias("bike_riders"),
                 F.count_if(v == "Bicycle").alias("bicycle_riders")))


def store_order_stats(orders: DataFrame) -> DataFrame:
    """Per store id as stored: orders, deliveries, cancellations, speed, punctuality, revenue, date range."""
    delivered = F.col("order_status") == DELIVERED
    agg = orders.groupBy("store_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_if(delivered).alias("delivered_orders"),
        F.count_if(F.col("order_status") == CANCELLED).alias("cancelled_orders"),
        mean_round(F.when(delivered, F.col("actual_delivery_minutes")), 1).alias("avg_delivery_minutes"),
        F.count_if(delivered & F.col("is_on_time")).alias("_on_time"),
        F.sum("revenue").alias("_rev"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    return agg.select("store_id", "total_orders", "delivered_orders", "cancelled_orders", "avg_delivery_minutes",
                      frac(F.col("_on_time"), F.col("delivered_orders"), 4).alias("on_time_pct"),
                      round_money(F.col("_rev")).alias("total_revenue"), "first_order_date", "last_order_date")


DIM_STORE_COLUMNS = [
    "store_sk", "store_id", "city_name", "state_name", "locality", "latitude", "longitude", "sku_capacity",
    "delivery_radius_km", "launch_date", "days_since_launch", "total_riders", "electric_scooter_riders",
    "bike_riders", "bicycle_riders", "total_orders", "delivered_orders", "cancelled_orders",
    "avg_delivery_minutes", "on_time_pct", "total_revenue", "first_order_date", "last_order_date", "volume_tier",
    "delivery_performance_tier"]


def dim_stores(stores: DataFrame, riders: DataFrame, orders: DataFrame,
               normalize_store_ids: bool = False) -> DataFrame:
    """Every dark store with geography, fleet, order statistics and tiers.

    Store ids match as stored by default (upper-cased rider home ids against
    mixed-case store ids); ``normalize_store_ids`` upper-trims both sides first.
    The performance tier compares the 0-1 on-time fraction with percent
    thresholds (the scorecard's established definition), so every store is 'Critical'.
    """
    fleet = store_fleet(riders)
    stats = store_order_stats(orders)
    s = stores
    if normalize_store_ids:
        fleet = store_fleet(riders.withColumn("home_store_id", upper_trim("home_store_id")))
        stats = store_order_stats(orders.withColumn("store_id", upper_trim("store_id")))
        s = stores.withColumn("_match", upper_trim("store_id"))
        j = (s.join(fleet.withColumnRenamed("store_id", "_match"), "_match", "left")
             .join(stats.withColumnRenamed("store_id", "_match"), "_match", "left").drop("_match"))
    else:
        j = s.join(fleet, "store_id", "left").join(stats, "store_id", "left")
    longs = ["total_riders", "electric_scooter_riders", "bike_riders", "bicycle_riders", "total_orders",
             "delivered_orders", "cancelled_orders"]
    j = j.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c in longs else
                   F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c == "on_time_pct" else
                   F.coalesce(F.col(c), F.lit(0).cast(MONEY)).alias(c) if c == "total_revenue" else F.col(c)
                   for c in j.columns])
    out = j.select("*", F.md5("store_id").alias("store_sk"),
                   labels.volume_tier("total_orders").alias("volume_tier"),
                   labels.store_performance_tier("on_time_pct").alias("delivery_performance_tier"))
    return out.select(*DIM_STORE_COLUMNS)


def rider_stats(orders: DataFrame) -> DataFrame:
    """Per rider over delivered orders with a non-empty rider id: deliveries, speed, punctuality, revenue, span."""
    rows = orders.where((F.col("order_status") == DELIVERED) & F.col("rider_id").isNotNull()
                        & (F.col("rider_id") != ""))
    agg = rows.groupBy("rider_id").agg(
        F.count_distinct("order_id").alias("total_deliveries"),
        mean_round("actual_delivery_minutes", 1).alias("avg_delivery_minutes"),
        F.count_if(F.col("is_on_time")).alias("_on_time"),
        F.sum("revenue").alias("_rev"),
        F.min("order_date").alias("first_delivery_date"),
        F.max("order_date").alias("last_delivery_date"),
        F.count_distinct("order_date").alias("_days"))
    return agg.select(
        "rider_id", "total_deliveries", "avg_delivery_minutes",
        frac(F.col("_on_time"), F.col("total_deliveries"), 4).alias("on_time_pct"),
        round_money(F.col("_rev")).alias("total_order_revenue"), "first_delivery_date", "last_delivery_date",
        F.datediff("last_delivery_date", "first_delivery_date").cast("bigint").alias("active_span_days"),
        frac(F.col("total_deliveries"), F.col("_days"), 1).alias("avg_deliveries_per_day"))


DIM_RIDER_COLUMNS = [
    "rider_sk", "rider_id", "full_name", "first_name", "last_name", "home_store_id", "store_city",
    "store_locality", "rider_city", "vehicle_type", "join_date", "days_since_join", "total_deliveries",
    "avg_delivery_minutes", "on_time_pct", "total_order_revenue", "avg_deliveries_per_day",
    "first_delivery_date", "last_delivery_date", "performance_tier", "experience_tier"]


def dim_riders(riders: DataFrame, stores: DataFrame, orders: DataFrame,
               normalize_store_ids: bool = False) -> DataFrame:
    """Every delivery partner with home store place, delivery statistics, performance and experience tiers."""
    place = stores.select(F.col("store_id").alias("_match"), F.col("city_name").alias("store_city"),
                          F.col("locality").alias("store_locality"))
    home = F.col("home_store_id")
    if normalize_store_ids:
        place = place.withColumn("_match", upper_trim("_match"))
        home = upper_trim("home_store_id")
    r = riders.withColumn("_match", home)
    j = r.join(place, "_match", "left").drop("_match").join(rider_stats(orders), "rider_id", "left")
    j = j.select(
        "*", F.md5("rider_id").alias("rider_sk"), F.col("city_name").alias("rider_city"))
    j = j.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c == "total_deliveries" else
                   F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in ("on_time_pct", "avg_deliveries_per_day")
                   else F.coalesce(F.col(c), F.lit(0).cast(MONEY)).alias(c) if c == "total_order_revenue"
                   else F.col(c) for c in j.columns])
    out = j.select("*", labels.rider_performance_tier("on_time_pct").alias("performance_tier"),
                   labels.experience_tier("total_deliveries").alias("experience_tier"))
    return out.select(*DIM_RIDER_COLUMNS)


# Reference SQL (DuckDB over the raw tables, staging CTEs added by ``staging.with_staging``).
STORE_FLEET_SQL = """
SELECT home_store_id AS store_id, count(DISTINCT rider_id) AS total_riders,
       count(*) FILTER (WHERE vehicle_type = 'Electric Scooter') AS electric_scooter_riders,
       count(*) FILTER (WHERE vehicle_type = 'Bike') AS bike_riders,
       count(*) FILTER (WHERE vehicle_type = 'Bicycle') AS bicycle_riders
FROM stg_delivery_partners GROUP BY home_store_id
"""

STORE_ORDER_STATS_SQL = f"""
SELECT store_id, count(DISTINCT order_id) AS total_orders,
       count(*) FILTER (WHERE order_status = 'DELIVERED') AS delivered_orders,
       count(*) FILTER (WHERE order_status = 'CANCELLED') AS cancelled_orders,
       {half_up_sql("sum(actual_delivery_minutes) FILTER (WHERE order_status = 'DELIVERED')",
                    "count(actual_delivery_minutes) FILTER (WHERE order_status = 'DELIVERED')", 1)}
            AS avg_delivery_minutes,
       {half_up_sql("count(*) FILTER (WHERE order_status = 'DELIVERED' AND is_on_time)",
                    "count(*) FILTER (WHERE order_status = 'DELIVERED')", 4)} AS on_time_pct,
       CAST(round(sum(revenue), 2) AS DECIMAL(18, 2)) AS total_revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM stg_orders GROUP BY store_id
"""

RIDER_STATS_SQL = f"""
SELECT rider_id, count(DISTINCT order_id) AS total_deliveries,
       {half_up_sql("sum(actual_delivery_minutes)", "count(actual_delivery_minutes)", 1)} AS avg_delivery_minutes,
       {half_up_sql("count(*) FILTER (WHERE is_on_time)", "count(DISTINCT order_id)", 4)} AS on_time_pct,
       CAST(round(sum(revenue), 2) AS DECIMAL(18, 2)) AS total_order_revenue,
       min(order_date) AS first_delivery_date, max(order_date) AS last_delivery_date,
       date_diff('day', min(order_date), max(order_date)) AS active_span_days,
       {half_up_sql("count(DISTINCT order_id)", "count(DISTINCT order_date)", 1)} AS avg_deliveries_per_day
FROM stg_orders WHERE order_status = 'DELIVERED' AND rider_id IS NOT NULL AND rider_id <> ''
GROUP BY rider_id
"""

DIM_STORES_SQL = f"""
WITH fl AS ({STORE_FLEET_SQL}), st AS ({STORE_ORDER_STATS_SQL}),
     j AS (SELECT s.*, coalesce(fl.total_riders, 0) AS total_riders,
                  coalesce(fl.electric_scooter_riders, 0) AS electric_scooter_riders,
                  coalesce(fl.bike_riders, 0) AS bike_riders, coalesce(fl.bicycle_riders, 0) AS bicycle_riders,
                  coalesce(st.total_orders, 0) AS total_orders, coalesce(st.delivered_orders, 0) AS delivered_orders,
                  coalesce(st.cancelled_orders, 0) AS cancelled_orders, st.avg_delivery_minutes,
                  coalesce(st.on_time_pct, 0) AS on_time_pct, coalesce(st.total_revenue, 0) AS total_revenue,
                  st.first_order_date, st.last_order_date
           FROM stg_dark_stores s LEFT JOIN fl ON s.store_id = fl.store_id LEFT JOIN st ON s.store_id = st.store_id)
SELECT md5(store_id) AS store_sk, store_id, city_name, state_name, locality, latitude, longitude, sku_capacity,
       delivery_radius_km, launch_date, days_since_launch, total_riders, electric_scooter_riders, bike_riders,
       bicycle_riders, total_orders, delivered_orders, cancelled_orders, avg_delivery_minutes, on_time_pct,
       total_revenue, first_order_date, last_order_date,
       CASE WHEN total_orders >= 5000 THEN 'High Volume' WHEN total_orders >= 1000 THEN 'Medium Volume'
            WHEN total_orders > 0 THEN 'Low Volume' ELSE 'Not Operational' END AS volume_tier,
       CASE WHEN on_time_pct >= 90 THEN 'Excellent' WHEN on_time_pct >= 75 THEN 'Good'
            WHEN on_time_pct >= 60 THEN 'Needs Improvement' ELSE 'Critical' END AS delivery_performance_tier
FROM j
"""

DIM_RIDERS_SQL = f"""
WITH rs AS ({RIDER_STATS_SQL})
SELECT md5(r.rider_id) AS rider_sk, r.rider_id, r.full_name, r.first_name, r.last_name, r.home_store_id,
       s.city_name AS store_city, s.locality AS store_locality, r.city_name AS rider_city, r.vehicle_type,
       r.join_date, r.days_since_join, coalesce(rs.total_deliveries, 0) AS total_deliveries,
       rs.avg_delivery_minutes, coalesce(rs.on_time_pct, 0) AS on_time_pct,
       coalesce(rs.total_order_revenue, 0) AS total_order_revenue,
       coalesce(rs.avg_deliveries_per_day, 0) AS avg_deliveries_per_day, rs.first_delivery_date,
       rs.last_delivery_date,
       CASE WHEN coalesce(rs.on_time_pct, 0) >= 90 THEN 'Excellent' WHEN coalesce(rs.on_time_pct, 0) >= 75 THEN 'Good'
            WHEN coalesce(rs.on_time_pct, 0) >= 60 THEN 'Average' ELSE 'Needs Training' END AS performance_tier,
       CASE WHEN coalesce(rs.total_deliveries, 0) >= 500 THEN 'Veteran'
            WHEN coalesce(rs.total_deliveries, 0) >= 100 THEN 'Experienced'
            WHEN coalesce(rs.total_deliveries, 0) >= 10 THEN 'Active'
            WHEN coalesce(rs.total_deliveries, 0) > 0 THEN 'New' ELSE 'Inactive' END AS experience_tier
FROM stg_delivery_partners r
LEFT JOIN stg_dark_stores s ON r.home_store_id = s.store_id
LEFT JOIN rs ON r.rider_id = rs.rider_id
"""
