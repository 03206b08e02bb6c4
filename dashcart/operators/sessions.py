"""App sessions rebuilt from the clickstream, and how many of them went from view to cart to purchase.

The clickstream has no session id: a session is a run of one customer's events
without a long pause. Events are first gathered per customer and hour, so that
even one account with a third of all events is spread over many tasks. What
remains of an hour is a few pieces with their first and last times, and only
these are put together per customer: their number is bounded by the calendar,
not by the traffic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _starts_anew(previous: Column, time: Column, gap: dt.timedelta) -> Column:
    return F.coalesce(time - previous > F.lit(gap), F.lit(False)).cast("int")


def funnel_sessions(events: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """One row per session: customer, first and last event, and whether it was viewed, carted and purchased in that order.

    Events of any type keep a session alive; those without a customer belong to
    none. Events at the same moment count as being in order.
    """
    t, kind = F.col("event_timestamp"), F.col("event_type")
    known = events.where(F.col("customer_id") != "").select("customer_id", "event_type", "event_timestamp", F.date_trunc("hour", t).alias("hour"))
    hour = ["customer_id", "hour"]
    by_time = Window.partitionBy(*hour).orderBy("event_timestamp")
    piece = Window.partitionBy(*hour, "piece")
    pieces = (known.withColumn("new", _starts_anew(F.lag("event_timestamp").over(by_time), t, gap))
              .withColumn("piece", F.sum("new").over(by_time))
              .withColumn("viewed", F.min(F.when(kind == "page_view", t)).over(piece))
              .groupBy(*hour, "piece")
              .agg(F.min(t).alias("start"), F.max(t).alias("end"), F.min("viewed").alias("viewed"),
                   F.min(F.when(kind == "add_to_cart", t)).alias("cart"),
                   F.min(F.when((kind == "add_to_cart") & (t >= F.col("viewed")), t)).alias("cart_after_view"),
                   F.max(F.when(kind == "purchase", t)).alias("purchase")))

    order = Window.partitionBy("customer_id").orderBy("start")
    session = Window.partitionBy("customer_id", "session")
    joined = (pieces.withColumn("new", _starts_anew(F.lag("end").over(order), F.col("start"), gap))
              .withColumn("session", F.sum("new").over(order))
              .withColumn("first_view", F.min("viewed").over(session)))
    # In the piece with the first view, only carts after it count; in later pieces all do.
    cart = F.when(F.col("viewed") == F.col("first_view"), F.col("cart_after_view")).when(F.col("start") > F.col("first_view"), F.col("cart"))
    whole = joined.groupBy("customer_id", "session").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_view").alias("view"), F.min(cart).alias("cart"),
        F.max("purchase").alias("purchase"))
    return whole.select("customer_id", "start", "end", F.col("view").isNotNull().alias("viewed"), F.col("cart").isNotNull().alias("carted"),
                        F.coalesce(F.col("purchase") >= F.col("cart"), F.lit(False)).alias("purchased"))


def session_conversion(events: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Sessions per day of their first event, how many reached each stage, and purchased per viewed sessions (NULL if none was viewed)."""
    return (funnel_sessions(events, gap).groupBy(F.to_date("start").alias("session_date"))
            .agg(F.count(F.lit(1)).alias("sessions"), *[F.count_if(stage).alias(f"{stage}_sessions") for stage in ("viewed", "carted", "purchased")])
            .withColumn("conversion_rate", F.try_divide(F.col("purchased_sessions").cast("double"), F.col("viewed_sessions"))))


# Reference SQL (DuckDB over the raw tables, staging CTEs added by the staging module).
SESSION_CONVERSION_SQL = """
WITH e AS (
  SELECT customer_id, event_type, event_timestamp AS t,
         coalesce(event_timestamp - lag(event_timestamp) OVER (PARTITION BY customer_id ORDER BY event_timestamp) > INTERVAL 30 MINUTE, false) AS new
  FROM stg_events WHERE customer_id <> ''
), s AS (
  SELECT *, sum(CAST(new AS INTEGER)) OVER (PARTITION BY customer_id ORDER BY t) AS session FROM e
), v AS (
  SELECT *, min(t) FILTER (WHERE event_type = 'page_view') OVER (PARTITION BY customer_id, session) AS view FROM s
), c AS (
  SELECT *, min(t) FILTER (WHERE event_type = 'add_to_cart' AND t >= view) OVER (PARTITION BY customer_id, session) AS cart FROM v
), w AS (
  SELECT min(t) AS start, min(view) AS view, min(cart) AS cart, max(t) FILTER (WHERE event_type = 'purchase') AS purchase
  FROM c GROUP BY customer_id, session
)
SELECT CAST(start AS DATE) AS session_date, count(*) AS sessions, count(view) AS viewed_sessions, count(cart) AS carted_sessions,
       count(*) FILTER (WHERE purchase >= cart) AS purchased_sessions,
       CASE WHEN count(view) > 0 THEN count(*) FILTER (WHERE purchase >= cart) / CAST(count(view) AS DOUBLE) END AS conversion_rate
FROM w GROUP BY 1
"""
