"""The overview dashboard as one long table of panel figures.

Every panel is one of the reports in ``reports`` or ``churn``; this module only
reshapes their (small) results into ``(panel, item, metric, value)`` rows so a
front end can draw cards and charts from a single result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import churn
from . import reports
from .warehouse import Warehouse


def _long(panel: str, df: DataFrame, item: str | None, metrics: list[str]) -> DataFrame:
    item_col = F.col(item).cast("string") if item else F.lit(None).cast("string")
    arr = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return df.select(F.lit(panel).alias("panel"), item_col.alias("item"), F.inline(arr))


def dashboard_overview(w: Warehouse, start, end, top_n: int = 10) -> DataFrame:
    """KPI cards, revenue trend, platforms, products, segments, funnel, issues, marketing and churn panels."""
    daily = w.revenue_daily
    panels = [
        _long("kpis", reports.business_kpis(daily, start, end), None,
              ["gmv", "net_revenue", "discount_drag_rate", "fulfilment_rate_pct", "avg_delivery_minutes",
               "on_time_pct"]),
        _long("revenue_trend", reports.revenue_trend(daily, start, end), "order_date", ["revenue", "orders"]),
        _long("platforms", reports.revenue_by_platform(daily, start, end), "platform", ["revenue", "orders"]),
        _long("top_products", reports.top_products(w.product_performance, top_n), "product_name",
              ["revenue", "units", "margin_pct"]),
        _long("categories", reports.category_breakdown(w.product_performance), "category",
              ["revenue", "units", "revenue_share_pct"]),
        _long("segments", reports.customer_segments(w.customer_ltv), "rfm_segment",
              ["customers", "total_ltv", "avg_ltv", "avg_orders"]),
        _long("funnel", reports.conversion_funnel(w.funnel_stages, start, end), "stage_name",
              ["user_count", "pct_of_first"]),
        _long("issues", reports.issues_summary(daily, start, end), None,
              ["total_orders_with_issues", "total_issues_count", "total_refunded_inr", "avg_issue_rate_pct"]),
        _long("marketing", reports.marketing_roi(w.marketing_performance, start, end), "channel",
              ["total_spend", "total_revenue", "avg_roas", "avg_ctr"]),
        _long("churn", churn.churn_summary(w.churn_risk_bands), "risk_tier",
              ["customers", "share_pct", "band_lifetime_revenue"]),
    ]
    return reduce(lambda a, b: a.unionByName(b), panels)
