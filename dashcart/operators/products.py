"""Product jobs: delivered sales per product, profitability and the product dimension.

Lines are joined to order headers on ``order_id`` (a shuffle join of the two
largest tables on a well-spread key) and then grouped by ``product_id``. The
staple milk pack sits on about a tenth of all lines, which only affects the
aggregation, and that is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import labels
from ..functions.expr import MONEY, mean_of_sum, pct, ratio_round, round_money
from ..functions.session import deal_out
from .orders import DELIVERED, issue_rollup
from .staging import cents_sql, half_up_sql, signed_half_up_sql


def product_sales(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Per product, sales of delivered orders (unknown product ids included).

    Lines are first reduced to one row per order and product where the join left
    them: rows with the same line id are copies, so a line lies in one order only,
    and both distinct counts come without another shuffle of the lines.
    """
    delivered = orders.where(F.col("order_status") == DELIVERED).select("order_id", "order_date")
    lines = deal_out(items, "order_id").join(delivered, "order_id", "inner")
    per_order = lines.groupBy("order_id", "product_id").agg(
        F.count_distinct("item_id").alias("_lines"), F.sum("quantity").alias("_units"), F.sum("line_revenue").alias("_revenue"),
        F.sum("unit_price").alias("_prices"), F.count("unit_price").alias("_priced"),
        F.count_if(F.col("is_substituted")).alias("_substituted"),
        F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    agg = per_order.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("_units").alias("total_units_sold"),
        F.sum("_lines").alias("total_line_items"),
        F.sum("_revenue").alias("_rev"),
        mean_of_sum(F.sum("_prices"), F.sum("_priced")).alias("avg_selling_price"),
        F.sum("_substituted").alias("substitution_count"),
        F.min("_first").alias("first_sold_date"),
        F.max("_last").alias("last_sold_date"))
    return agg.select(
        "product_id", "total_orders", "total_units_sold", "total_line_items",
        round_money(F.col("_rev")).alias("total_revenue"), "avg_selling_price", "substitution_count",
        pct(F.col("substitution_count"), F.col("total_line_items")).alias("substitution_rate_pct"),
        "first_sold_date", "last_sold_date",
        F.datediff("last_sold_date", "first_sold_date").cast("bigint").alias("selling_span_days"))


PROFITABILITY_COLUMNS = [
    "product_id", "product_name", "category_name", "brand_name", "pack_size", "is_perishable", "shelf_life_days",
    "mrp", "selling_price", "cost_price", "discount_from_mrp_pct", "gross_margin_pct", "total_orders",
    "total_units_sold", "total_revenue", "avg_selling_price", "gross_profit", "realised_margin_pct",
    "substitution_count", "substitution_rate_pct", "total_issues", "total_refund_amount", "issue_rate_pct",
    "top_issue_type", "first_sold_date", "last_sold_date", "selling_span_days", "units_per_day"]


def product_profitability(sales: DataFrame, products: DataFrame, issues: DataFrame) -> DataFrame:
    """Per sold product: catalogue attributes, list discount and margin, realised profit, issues, velocity."""
    rollup = issue_rollup(issues, by="product_id").withColumnsRenamed(
        {"total_issues": "_issues", "total_refund_amount": "_refunds"})
    j = sales.join(products, "product_id", "left").join(rollup, "product_id", "left")
    profit = round_money(F.col("total_revenue") - F.col("total_units_sold") * F.col("cost_price"))
    total_issues = F.coalesce(F.col("_issues"), F.lit(0)).cast("bigint")
    out = j.select(
        "*",
        pct(F.col("mrp") - F.col("selling_price"), F.col("mrp")).alias("discount_from_mrp_pct"),
        pct(F.col("selling_price") - F.col("cost_price"), F.col("selling_price")).alias("gross_margin_pct"),
        profit.alias("gross_profit"),
        pct(profit, F.col("total_revenue")).alias("realised_margin_pct"),
        ratio_round(F.col("total_units_sold"), F.col("selling_span_days"), 2).alias("units_per_day"),
        total_issues.alias("total_issues"),
        F.coalesce(F.col("_refunds"), F.lit(0).cast(MONEY)).alias("total_refund_amount"),
        pct(total_issues, F.col("total_orders")).alias("issue_rate_pct"))
    return out.select(*PROFITABILITY_COLUMNS)


DIM_PRODUCT_COLUMNS = [
    "product_sk", "product_id", "product_name", "category_name", "brand_name", "pack_size", "is_perishable",
    "shelf_life_days", "shelf_life_tier", "mrp", "selling_price", "cost_price", "discount_from_mrp_pct",
    "gross_margin_pct", "price_tier", "total_orders", "total_units_sold", "total_revenue", "avg_selling_price",
    "gross_profit", "realised_margin_pct", "substitution_count", "substitution_rate_pct", "total_issues",
    "issue_rate_pct", "top_issue_type", "first_sold_date", "last_sold_date", "units_per_day",
    "sales_performance", "margin_health"]


def profit_at_past_costs(items: DataFrame, orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Monthly profit per product, every delivered line charged the cost price valid when it was ordered.

    ``costs`` holds ``product_id``, ``cost_price``, ``valid_from`` (inclusive) and
    ``valid_to`` (exclusive, NULL: still valid). A product's periods must not
    overlap but may leave gaps; lines in a gap count as uncosted. Lines and
    orders loaded twice count once. Lines are dealt out by order for both the
    repeats and the join; the join with the periods keeps one row per line, so
    adaptive execution can split a best-seller's lines.
    """
    delivered = (orders.where(F.col("order_status") == DELIVERED).select("order_id", "order_timestamp")
                 .dropDuplicates(["order_id"]))
    lines = items.repartition("order_id").dropDuplicates(["order_id", "item_id"]).join(delivered, "order_id")
    periods = costs.where(F.col("cost_price").isNotNull()).select(
        F.col("product_id").alias("_product"), F.col("cost_price").cast(MONEY).alias("_cost"), "valid_from", "valid_to")
    at = F.col("order_timestamp")
    valid = (F.col("product_id") == F.col("_product")) & (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    costed, zero = F.col("_cost").isNotNull(), F.lit(0).cast(MONEY)
    revenue = F.coalesce("line_revenue", zero)
    return (lines.join(periods, valid, "left").groupBy("product_id", F.to_date(F.trunc(at, "month")).alias("month_start"))
            .agg(F.sum("quantity").alias("units"), round_money(F.sum(revenue)).alias("revenue"),
                 F.coalesce(F.sum(F.when(~costed, F.col("quantity"))), F.lit(0)).cast("bigint").alias("uncosted_units"),
                 round_money(F.sum(F.when(costed, revenue - F.col("quantity").cast("decimal(20,0)") * F.col("_cost")))).alias("gross_profit")))


def dim_products(products: DataFrame, profitability: DataFrame) -> DataFrame:
    """Every catalogue product with measures (0 when unsold) and shelf-life, price, sales and margin labels."""
    measures = profitability.select(
        "product_id", "discount_from_mrp_pct", "gross_margin_pct", "total_orders", "total_units_sold",
        "total_revenue", "avg_selling_price", "gross_profit", "realised_margin_pct", "substitution_count",
        "substitution_rate_pct", "total_issues", "issue_rate_pct", "top_issue_type", "first_sold_date",
        "last_sold_date", "units_per_day")
    j = products.join(measures, "product_id", "left")
    longs = ["total_orders", "total_units_sold", "substitution_count", "total_issues"]
    moneys = ["total_revenue", "avg_selling_price", "gross_profit"]
    doubles = ["discount_from_mrp_pct", "gross_margin_pct", "realised_margin_pct", "substitution_rate_pct",
               "issue_rate_pct", "units_per_day"]
    j = j.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) if c in longs else
                   F.coalesce(F.col(c), F.lit(0).cast(MONEY)).alias(c) if c in moneys else
                   F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in doubles else F.col(c)
                   for c in j.columns])
    out = j.select(
        "*", F.md5("product_id").alias("product_sk"),
        labels.shelf_life_tier("shelf_life_days").alias("shelf_life_tier"),
        labels.price_tier("selling_price").alias("price_tier"),
        labels.sales_performance("total_revenue").alias("sales_performance"),
        labels.margin_health("realised_margin_pct").alias("margin_health"))
    return out.select(*DIM_PRODUCT_COLUMNS)


def product_performance(dim: DataFrame) -> DataFrame:
    """The product scorecard: the dimension without its surrogate key and shelf life days."""
    return dim.drop("product_sk", "shelf_life_days")


# Reference SQL (DuckDB over the raw tables, staging CTEs added by ``staging.with_staging``).
PRODUCT_SALES_SQL = f"""
SELECT i.product_id, count(DISTINCT i.order_id) AS total_orders, CAST(sum(i.quantity) AS BIGINT) AS total_units_sold,
       count(DISTINCT i.item_id) AS total_line_items, CAST(round(sum(i.line_revenue), 2) AS DECIMAL(18, 2))
            AS total_revenue,
       CAST({half_up_sql(f"sum({cents_sql('i.unit_price')})", "count(i.unit_price)", 0)} / 100 AS DECIMAL(18, 2))
            AS avg_selling_price,
       count(*) FILTER (WHERE i.is_substituted) AS substitution_count,
       {half_up_sql("100 * count(*) FILTER (WHERE i.is_substituted)", "count(DISTINCT i.item_id)", 2)}
            AS substitution_rate_pct,
       min(o.order_date) AS first_sold_date, max(o.order_date) AS last_sold_date,
       date_diff('day', min(o.order_date), max(o.order_date)) AS selling_span_days
FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id AND o.order_status = 'DELIVERED'
GROUP BY i.product_id
"""

PRODUCT_PROFITABILITY_SQL = f"""
WITH s AS ({PRODUCT_SALES_SQL}),
     iss AS (SELECT product_id, count(issue_id) AS n, sum(refund_amount) AS refund,
                    (SELECT t.issue_type FROM (SELECT i2.issue_type, count(*) AS c FROM stg_order_issues i2
                      WHERE i2.product_id = i.product_id AND i2.issue_type IS NOT NULL GROUP BY i2.issue_type) t
                     ORDER BY t.c DESC, t.issue_type LIMIT 1) AS top_issue_type
             FROM stg_order_issues i WHERE product_id IS NOT NULL GROUP BY product_id),
     j AS (SELECT s.*, p.product_name, p.category_name, p.brand_name, p.pack_size, p.is_perishable,
                  p.shelf_life_days, p.mrp, p.selling_price, p.cost_price,
                  CAST(s.total_revenue - s.total_units_sold * p.cost_price AS DECIMAL(18, 2)) AS gross_profit,
                  coalesce(iss.n, 0) AS total_issues,
                  CAST(coalesce(iss.refund, 0) AS DECIMAL(18, 2)) AS total_refund_amount,
                  iss.top_issue_type
           FROM s LEFT JOIN stg_products p ON s.product_id = p.product_id
           LEFT JOIN iss ON s.product_id = iss.product_id)
SELECT product_id, product_name, category_name, brand_name, pack_size, is_perishable, shelf_life_days, mrp,
       selling_price, cost_price,
       CASE WHEN mrp > 0 THEN {signed_half_up_sql(f"100 * ({cents_sql('mrp')} - {cents_sql('selling_price')})",
                                                  cents_sql('mrp'), 2)} END AS discount_from_mrp_pct,
       CASE WHEN selling_price > 0 THEN {signed_half_up_sql(
           f"100 * ({cents_sql('selling_price')} - {cents_sql('cost_price')})", cents_sql('selling_price'), 2)} END
            AS gross_margin_pct,
       total_orders, total_units_sold, total_revenue, avg_selling_price, gross_profit,
       CASE WHEN total_revenue > 0 THEN {signed_half_up_sql(f"100 * {cents_sql('gross_profit')}",
                                                            cents_sql('total_revenue'), 2)} END AS realised_margin_pct,
       substitution_count, substitution_rate_pct, total_issues, total_refund_amount,
       {half_up_sql('100 * total_issues', 'total_orders', 2)} AS issue_rate_pct, top_issue_type,
       first_sold_date, last_sold_date, selling_span_days,
       {half_up_sql('total_units_sold', 'selling_span_days', 2)} AS units_per_day
FROM j
"""

DIM_PRODUCTS_SQL = f"""
WITH pp AS ({PRODUCT_PROFITABILITY_SQL}),
     j AS (SELECT p.*, coalesce(pp.discount_from_mrp_pct, 0) AS discount_from_mrp_pct,
                  coalesce(pp.gross_margin_pct, 0) AS gross_margin_pct, coalesce(pp.total_orders, 0) AS total_orders,
                  coalesce(pp.total_units_sold, 0) AS total_units_sold,
                  coalesce(pp.total_revenue, 0) AS total_revenue, coalesce(pp.avg_selling_price, 0) AS avg_selling_price,
                  coalesce(pp.gross_profit, 0) AS gross_profit, coalesce(pp.realised_margin_pct, 0) AS realised_margin_pct,
                  coalesce(pp.substitution_count, 0) AS substitution_count,
                  coalesce(pp.substitution_rate_pct, 0) AS substitution_rate_pct,
                  coalesce(pp.total_issues, 0) AS total_issues, coalesce(pp.issue_rate_pct, 0) AS issue_rate_pct,
                  pp.top_issue_type, pp.first_sold_date, pp.last_sold_date,
                  coalesce(pp.units_per_day, 0) AS units_per_day
           FROM stg_products p LEFT JOIN pp ON p.product_id = pp.product_id)
SELECT md5(product_id) AS product_sk, product_id, product_name, category_name, brand_name, pack_size, is_perishable,
       shelf_life_days,
       CASE WHEN shelf_life_days <= 7 THEN 'Ultra-Short' WHEN shelf_life_days <= 30 THEN 'Short'
            WHEN shelf_life_days <= 180 THEN 'Medium' ELSE 'Long' END AS shelf_life_tier,
       mrp, selling_price, cost_price, discount_from_mrp_pct, gross_margin_pct,
       CASE WHEN selling_price >= 500 THEN 'Premium' WHEN selling_price >= 150 THEN 'Mid-Range'
            WHEN selling_price >= 50 THEN 'Value' ELSE 'Budget' END AS price_tier,
       total_orders, total_units_sold, total_revenue, avg_selling_price, gross_profit, realised_margin_pct,
       substitution_count, substitution_rate_pct, total_issues, issue_rate_pct, top_issue_type, first_sold_date,
       last_sold_date, units_per_day,
       CASE WHEN total_revenue >= 100000 THEN 'Star' WHEN total_revenue >= 25000 THEN 'Strong'
            WHEN total_revenue >= 5000 THEN 'Moderate' WHEN total_revenue > 0 THEN 'Slow Mover'
            ELSE 'No Sales' END AS sales_performance,
       CASE WHEN realised_margin_pct >= 20 THEN 'Healthy' WHEN realised_margin_pct >= 10 THEN 'Adequate'
            WHEN realised_margin_pct >= 0 THEN 'Thin' ELSE 'Loss-Making' END AS margin_health
FROM j
"""
