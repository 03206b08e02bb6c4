"""Data tests. Each check returns its violating rows; an empty result passes.

Checks are grouped aggregates, anti-joins and set differences, so they run
distributed over tables of any size. The two order-dependent checks
(``check_sequential`` and ``check_disjoint_ranges``) use windows partitioned by
their group, and the range check additionally splits each group by day so a
single busy rider never lands in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.session import deal_out
from .orders import FACT_ORDERS_SQL


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL (an empty string is not NULL)."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values seen more than once, with how often."""
    return (df.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("unique_field"))
            .agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1))


def check_accepted_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Distinct non-NULL values outside the list (exact match), with row counts."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values)).groupBy(F.col(col).alias("value_field"))
            .agg(F.count(F.lit(1)).alias("n_records")))


def check_range(df: DataFrame, col: str, lo=None, hi=None, inclusive: bool = True) -> DataFrame:
    """Rows below ``lo`` or above ``hi`` (strictly when inclusive); either bound may be None; NULL passes."""
    c = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | ((c < lo) if inclusive else (c <= lo))
    if hi is not None:
        bad = bad | ((c > hi) if inclusive else (c >= hi))
    return df.where(bad)


def check_at_least_one(df: DataFrame, col: str, by: str) -> DataFrame:
    """Groups in which every value of ``col`` is NULL."""
    return (df.groupBy(by).agg(F.count(col).alias("_filled"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("_filled") == 0).select(by, "rows"))


def check_same_frequencies(a: DataFrame, col_a: str, b: DataFrame, col_b: str) -> DataFrame:
    """(value, count) pairs found on one side only, tagged 'a' or 'b'; NULL values ignored."""
    ca = a.where(F.col(col_a).isNotNull()).groupBy(F.col(col_a).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    cb = b.where(F.col(col_b).isNotNull()).groupBy(F.col(col_b).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    return (ca.subtract(cb).withColumn("side", F.lit("a"))
            .unionByName(cb.subtract(ca).withColumn("side", F.lit("b"))))


def _counts(df: DataFrame, by: str, name: str) -> DataFrame:
    return df.groupBy(by).agg(F.count(F.lit(1)).alias(name))


def check_equal_rowcount(a: DataFrame, b: DataFrame, by: str) -> DataFrame:
    """Groups whose row counts differ; a group on one side only gives a NULL difference and passes."""
    j = _counts(a, by, "rows_a").join(_counts(b, by, "rows_b"), by, "full")
    return (j.select(by, "rows_a", "rows_b", F.abs(F.col("rows_a") - F.col("rows_b")).alias("diff"))
            .where(F.col("diff") > 0))


def check_fewer_rows(a: DataFrame, b: DataFrame, by: str) -> DataFrame:
    """Groups present on both sides where ``a`` does not have strictly fewer rows; NULL keys compare too."""
    ca = _counts(a, by, "rows_a")
    cb = _counts(b, by, "rows_b").withColumnRenamed(by, "_b_key")
    j = ca.join(cb, ca[by].eqNullSafe(cb["_b_key"]), "inner")
    return j.where(F.col("rows_a") >= F.col("rows_b")).select(by, "rows_a", "rows_b")


def table_diff(a: DataFrame, b: DataFrame, columns: list[str], precision: int | None = None) -> DataFrame:
    """Two-way set difference of the compared columns, tagged 'a_minus_b' and 'b_minus_a'."""
    def prep(df):
        cols = [F.round(F.col(c), precision).alias(c) if precision is not None and
                dict(df.dtypes)[c].startswith(("decimal", "double", "float")) else F.col(c) for c in columns]
        return df.select(*cols)
    pa, pb = prep(a), prep(b)
    return (pa.subtract(pb).withColumn("which_diff", F.lit("a_minus_b"))
            .unionByName(pb.subtract(pa).withColumn("which_diff", F.lit("b_minus_a"))))


def check_expression(df: DataFrame, predicate: Column, columns: list[str] | None = None) -> DataFrame:
    """Rows for which the predicate is false; a NULL result passes."""
    bad = df.where(~predicate)
    return bad.select(*columns) if columns else bad


def check_disjoint_ranges(df: DataFrame, lower: str, upper: str, by: str, tie: str,
                          gaps: str = "allowed") -> DataFrame:
    """Rows whose [lower, upper) range is invalid or collides with the next range of the same group.

    Within a group rows are ordered by ``lower`` then ``tie``. Each group is split
    by the day of ``lower``; the successor of a day's last row is the first row of
    the group's next day with rows, found on a table of one row per group and day.
    """
    if gaps not in ("allowed", "not_allowed", "required"):
        raise ValueError("gaps must be 'allowed', 'not_allowed' or 'required'")
    lo, hi = F.col(lower), F.col(upper)
    valid = df.where(lo.isNotNull()).withColumn("_day", F.to_date(lower))
    within = Window.partitionBy(by, "_day").orderBy(lo.asc(), F.col(tie).asc())
    valid = valid.withColumn("_next", F.lead(lower).over(within))
    firsts = valid.groupBy(by, "_day").agg(F.min(lower).alias("_first"))
    next_day = Window.partitionBy(by).orderBy("_day")
    firsts = firsts.select(by, "_day", F.lead("_first").over(next_day).alias("_next_day_first"))
    joined = valid.join(firsts, [by, "_day"], "left").withColumn(
        "_next", F.coalesce(F.col("_next"), F.col("_next_day_first")))
    nxt = F.col("_next")
    clash = {"allowed": hi > nxt, "not_allowed": hi != nxt, "required": hi >= nxt}[gaps]
    bad_valid = joined.where(hi.isNull() | (lo >= hi) | F.coalesce(clash, F.lit(False)))
    null_lower = df.where(lo.isNull())
    cols = [by, tie, lower, upper]
    return bad_valid.select(*cols).unionByName(null_lower.select(*cols))


def check_forbidden_values(df: DataFrame, col: str, values: list) -> DataFrame:
    """Distinct values of ``col`` that are in the forbidden list."""
    return df.where(F.col(col).isin(*values)).select(F.col(col).alias("value_field")).distinct()


def check_not_constant(df: DataFrame, col: str, by: str) -> DataFrame:
    """Groups whose rows hold exactly one distinct value; that value is returned."""
    return (df.groupBy(by).agg(F.count_distinct(col).alias("_n"), F.min(col).alias(col))
            .where(F.col("_n") == 1).select(by, col))


def check_not_empty(df: DataFrame, col: str, trim: bool = True, columns: list[str] | None = None) -> DataFrame:
    """Rows whose value (trimmed when asked) is the empty string; NULL passes."""
    v = F.trim(F.col(col)) if trim else F.col(col)
    bad = df.where(v == "")
    return bad.select(*columns) if columns else bad


def check_fill_rate(df: DataFrame, col: str, by: str, at_least: float = 0.0, at_most: float = 1.0) -> DataFrame:
    """Groups whose share of non-NULL values lies outside [at_least, at_most]."""
    g = df.groupBy(by).agg((F.count(col).cast("double") / F.count(F.lit(1))).alias("fill_rate"))
    return g.where((F.col("fill_rate") < at_least) | (F.col("fill_rate") > at_most))


def check_recency(df: DataFrame, col: str, by: str, as_of, n: int = 2, unit: str = "day") -> DataFrame:
    """Groups whose latest value is NULL or earlier than ``as_of`` minus ``n`` units."""
    as_of = as_of if isinstance(as_of, (dt.date, dt.datetime)) else dt.datetime.fromisoformat(str(as_of))
    if isinstance(as_of, dt.date) and not isinstance(as_of, dt.datetime):
        as_of = dt.datetime.combine(as_of, dt.time())
    limit = F.timestamp_add(unit.upper(), F.lit(-n), F.lit(as_of).cast("timestamp_ntz"))
    g = df.groupBy(by).agg(F.max(col).alias("latest"))
    return g.where(F.col("latest").isNull() | (F.col("latest") < limit))


def check_references(child: DataFrame, col: str, parent: DataFrame, field: str, relation: str,
                     child_filter: Column | None = None, parent_filter: Column | None = None) -> DataFrame:
    """Non-NULL child values without an exactly equal parent value, with the child rows counted.

    Parent keys are dealt out over all partitions, and the counts with them.
    """
    c = child if child_filter is None else child.where(child_filter)
    p = parent if parent_filter is None else parent.where(parent_filter)
    keys = deal_out(p.select(F.col(field).alias("child_value")).where(F.col("child_value").isNotNull()), "child_value").distinct()
    counts = (c.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("child_value"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return counts.join(keys, "child_value", "left_anti").select(F.lit(relation).alias("relation"), "child_value", "rows")


def check_sequential(df: DataFrame, col: str, by: str, step: int = 1, unit: str = "day") -> DataFrame:
    """Rows whose value differs from the previous row of the group plus one step (NULL values left out).

    Each group is split by month of the value: the predecessor of a month's first
    row is the last value of the group's previous month with rows, taken from a
    table of one row per group and month, so no group has to sit in one task.
    """
    prev = "previous_" + col.split("_")[-1]
    rows = df.where(F.col(col).isNotNull()).select(by, col).withColumn("_bucket", F.trunc(F.col(col).cast("date"), "month"))
    within = Window.partitionBy(by, "_bucket").orderBy(F.col(col).asc())
    rows = rows.withColumn("_prev", F.lag(col).over(within))
    lasts = rows.groupBy(by, "_bucket").agg(F.max(col).alias("_last"))
    lasts = lasts.select(by, "_bucket", F.lag("_last").over(Window.partitionBy(by).orderBy("_bucket"))
                         .alias("_prev_bucket_last"))
    rows = (rows.join(lasts, [by, "_bucket"], "left")
            .withColumn(prev, F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))))
    if unit == "day":
        expected = F.date_add(F.col(prev), step)
    else:
        expected = F.timestamp_add(unit.upper(), F.lit(step), F.col(prev))
    return rows.where(F.col(prev).isNotNull() & (F.col(col) != expected)).select(by, col, prev)


def check_unique_combination(df: DataFrame, cols: list[str]) -> DataFrame:
    """Column combinations seen more than once (NULLs group together)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_records")).where(F.col("n_records") > 1)


# Reference SQL for the project's default data tests (DuckDB over the raw tables,
# staging CTEs added by ``staging.with_staging``).
ORDERS_WITHOUT_STORE_SQL = "SELECT * FROM delivery_orders WHERE store_id IS NULL"

REPEATED_CUSTOMER_IDS_SQL = """
SELECT customer_id AS unique_field, count(*) AS n_records FROM customers
WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
"""

UNEXPECTED_STATUSES_SQL = """
SELECT order_status AS value_field, count(*) AS n_records FROM stg_orders
WHERE order_status IS NOT NULL AND order_status NOT IN ('DELIVERED', 'CANCELLED', 'FAILED_DELIVERY')
GROUP BY order_status
"""

QUANTITY_OUT_OF_RANGE_SQL = "SELECT * FROM stg_order_items WHERE quantity < 1 OR quantity > 50"

STORES_WITHOUT_DELIVERY_TIMES_SQL = """
SELECT store_id, count(*) AS rows FROM stg_orders GROUP BY store_id HAVING count(actual_delivery_minutes) = 0
"""

DISCOUNT_ABOVE_REVENUE_SQL = "SELECT order_id, revenue, discount FROM stg_orders WHERE NOT (discount <= revenue)"

FORBIDDEN_EVENT_TYPES_SQL = """
SELECT DISTINCT event_type AS value_field FROM stg_events WHERE event_type IN ('app_open', 'search')
"""

SINGLE_RIDER_STORES_SQL = """
SELECT store_id, min(rider_id) AS rider_id FROM stg_orders
WHERE order_status = 'DELIVERED' AND rider_id IS NOT NULL
GROUP BY store_id HAVING count(DISTINCT rider_id) = 1
"""

EMPTY_FIRST_NAMES_SQL = "SELECT customer_id, first_name FROM stg_customers WHERE trim(first_name) = ''"

LOW_DELIVERY_TIME_FILL_SQL = """
SELECT store_id, count(actual_delivery_minutes) / count(*) AS fill_rate FROM stg_orders
WHERE order_status = 'DELIVERED' GROUP BY store_id
HAVING count(actual_delivery_minutes) / count(*) < 0.99 OR count(actual_delivery_minutes) / count(*) > 1
"""

STALE_STORES_SQL = """
SELECT store_id, max(order_timestamp) AS latest FROM stg_orders GROUP BY store_id
HAVING max(order_timestamp) IS NULL OR max(order_timestamp) < TIMESTAMP '2026-06-29 00:00:00'
"""

SPEND_DAY_GAPS_SQL = """
SELECT channel, spend_date, previous_date FROM (
  SELECT channel, spend_date, lag(spend_date) OVER (PARTITION BY channel ORDER BY spend_date) AS previous_date
  FROM stg_marketing_spend WHERE spend_date IS NOT NULL) t
WHERE previous_date IS NOT NULL AND spend_date <> previous_date + INTERVAL 1 DAY
"""

REPEATED_SPEND_DAYS_SQL = """
SELECT spend_date, channel, count(*) AS n_records FROM stg_marketing_spend
GROUP BY spend_date, channel HAVING count(*) > 1
"""

ISSUES_NOT_BELOW_LINES_SQL = """
SELECT a.product_id, a.rows_a, b.rows_b
FROM (SELECT product_id, count(*) AS rows_a FROM stg_order_issues GROUP BY product_id) a
JOIN (SELECT product_id, count(*) AS rows_b FROM stg_order_items GROUP BY product_id) b
  ON a.product_id IS NOT DISTINCT FROM b.product_id
WHERE a.rows_a >= b.rows_b
"""

PRICE_DISAGREEMENTS_SQL = """
WITH a AS (SELECT DISTINCT product_id, selling_price AS price FROM stg_products),
     b AS (SELECT DISTINCT product_id, unit_price AS price FROM stg_order_items)
SELECT *, 'a_minus_b' AS which_diff FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT *, 'b_minus_a' AS which_diff FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

_ORPHANS = """SELECT '{rel}' AS relation, c.{col} AS child_value, count(*) AS rows FROM {child} c
WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT {field} FROM {parent} WHERE {field} IS NOT NULL)
GROUP BY c.{col}"""
ORPHAN_KEYS_SQL = "\nUNION ALL\n".join(_ORPHANS.format(rel=r, child=c, col=k, parent=p, field=f) for r, c, k, p, f in [
    ("orders.customer_id", "stg_orders", "customer_id", "stg_customers", "customer_id"),
    ("orders.store_id", "stg_orders", "store_id", "stg_dark_stores", "store_id"),
    ("orders.rider_id", "stg_orders", "rider_id", "stg_delivery_partners", "rider_id"),
    ("order_items.order_id", "stg_order_items", "order_id", "stg_orders", "order_id"),
    ("order_items.product_id", "stg_order_items", "product_id", "stg_products", "product_id"),
    ("order_issues.order_id", "stg_order_issues", "order_id", "stg_orders", "order_id"),
    ("events.customer_id", "stg_events", "customer_id", "stg_customers", "customer_id")])

ROW_FAN_OUT_SQL = f"""
WITH a AS (SELECT order_id AS value, count(*) AS rows FROM stg_orders GROUP BY order_id),
     b AS (SELECT order_id AS value, count(*) AS rows FROM ({FACT_ORDERS_SQL}) f GROUP BY order_id)
SELECT *, 'a' AS side FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT *, 'b' AS side FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
"""

DAILY_ROW_COUNT_GAPS_SQL = f"""
WITH a AS (SELECT order_date, count(*) AS rows_a FROM stg_orders GROUP BY order_date),
     b AS (SELECT order_date, count(*) AS rows_b FROM ({FACT_ORDERS_SQL}) f GROUP BY order_date)
SELECT coalesce(a.order_date, b.order_date) AS order_date, rows_a, rows_b, abs(rows_a - rows_b) AS diff
FROM a FULL JOIN b ON a.order_date IS NOT DISTINCT FROM b.order_date
WHERE abs(rows_a - rows_b) > 0
"""

OVERLAPPING_TRIPS_SQL = """
WITH t AS (SELECT rider_id, order_id, order_timestamp AS lower_bound,
                  order_timestamp + to_minutes(actual_delivery_minutes) AS upper_bound
           FROM stg_orders WHERE order_status = 'DELIVERED' AND rider_id IS NOT NULL AND rider_id <> ''),
     n AS (SELECT *, lead(lower_bound) OVER (PARTITION BY rider_id ORDER BY lower_bound, order_id) AS next_lower
           FROM t WHERE lower_bound IS NOT NULL)
SELECT rider_id, order_id, lower_bound, upper_bound FROM n
WHERE upper_bound IS NULL OR lower_bound >= upper_bound OR upper_bound > next_lower
UNION ALL
SELECT rider_id, order_id, lower_bound, upper_bound FROM t WHERE lower_bound IS NULL
"""
