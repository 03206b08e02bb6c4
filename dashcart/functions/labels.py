"""Business label rules as ``F.when`` chains.

The first matching rule wins; a NULL comparison falls through to the final
label, so e.g. a NULL revenue is a 'Large' basket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def basket_size_tier(revenue) -> Column:
    # Order revenue bands: < 200 Micro, < 500 Small, < 1000 Medium, else Large.
    r = F.col(revenue) if isinstance(revenue, str) else revenue
    return F.when(r < 200, "Micro").when(r < 500, "Small").when(r < 1000, "Medium").otherwise("Large")


def delivery_time_bucket(status, minutes) -> Column:
    m = F.col(minutes)
    return (F.when(F.col(status) != "DELIVERED", "Not Delivered")
            .when(m.isNull(), "Unknown")
            .when(m <= 10, "0-10 min")
            .when(m <= 15, "11-15 min")
            .when(m <= 20, "16-20 min")
            .otherwise("20+ min"))


def rfm_segment(r, f, m) -> Column:
    R, Fq, M = F.col(r), F.col(f), F.col(m)
    return (F.when((R >= 4) & (Fq >= 4) & (M >= 4), "Champions")
            .when((R >= 3) & (Fq >= 4) & (M >= 3), "Loyal Customers")
            .when((R >= 4) & (Fq == 3), "Potential Loyalists")
            .when((R >= 4) & (Fq <= 2), "New Customers")
            .when((R == 3) & (Fq <= 3), "Need Attention")
            .when((R <= 2) & (Fq >= 3), "At Risk")
            .when((R <= 2) & (Fq <= 2) & (M >= 3), "Hibernating")
            .when((R <= 2) & (Fq <= 2) & (M <= 2), "Lost Customers")
            .otherwise("Others"))


RFM_SEGMENTS = ["Champions", "Loyal Customers", "Potential Loyalists", "New Customers", "Need Attention",
                "At Risk", "Hibernating", "Lost Customers", "Others"]


def value_tier(revenue) -> Column:
    v = F.col(revenue)
    return (F.when(v >= 25000, "Platinum").when(v >= 10000, "Gold").when(v >= 3000, "Silver")
            .when(v > 0, "Bronze").otherwise("No Purchase"))


def shelf_life_tier(days) -> Column:
    d = F.col(days)
    return F.when(d <= 7, "Ultra-Short").when(d <= 30, "Short").when(d <= 180, "Medium").otherwise("Long")


def price_tier(price) -> Column:
    p = F.col(price)
    return F.when(p >= 500, "Premium").when(p >= 150, "Mid-Range").when(p >= 50, "Value").otherwise("Budget")


def sales_performance(revenue) -> Column:
    v = F.col(revenue)
    return (F.when(v >= 100000, "Star").when(v >= 25000, "Strong").when(v >= 5000, "Moderate")
            .when(v > 0, "Slow Mover").otherwise("No Sales"))


def margin_health(margin) -> Column:
    v = F.col(margin)
    return F.when(v >= 20, "Healthy").when(v >= 10, "Adequate").when(v >= 0, "Thin").otherwise("Loss-Making")


def volume_tier(orders) -> Column:
    v = F.col(orders)
    return (F.when(v >= 5000, "High Volume").when(v >= 1000, "Medium Volume").when(v > 0, "Low Volume")
            .otherwise("Not Operational"))


def store_performance_tier(on_time) -> Column:
    v = F.col(on_time)
    return F.when(v >= 90, "Excellent").when(v >= 75, "Good").when(v >= 60, "Needs Improvement").otherwise("Critical")


def rider_performance_tier(on_time) -> Column:
    v = F.col(on_time)
    return F.when(v >= 90, "Excellent").when(v >= 75, "Good").when(v >= 60, "Average").otherwise("Needs Training")


def experience_tier(deliveries) -> Column:
    v = F.col(deliveries)
    return (F.when(v >= 500, "Veteran").when(v >= 100, "Experienced").when(v >= 10, "Active")
            .when(v > 0, "New").otherwise("Inactive"))


def churn_rule_tier(recency, orders_30d, lifetime_orders, aov_30d, aov_lifetime) -> Column:
    rec, o30, lo = F.col(recency), F.col(orders_30d), F.col(lifetime_orders)
    recent_aov = F.coalesce(F.col(aov_30d), F.lit(0))
    return (F.when(rec > 90, "Churned")
            .when((rec > 45) | ((o30 == 0) & (lo >= 3)), "High Risk")
            .when((rec > 21) | (recent_aov < F.col(aov_lifetime) * 0.5), "Medium Risk")
            .when(o30 > 0, "Active")
            .otherwise("Dormant"))


def fiscal_quarter(month) -> Column:
    # April-June is the first quarter of the fiscal year.
    m = F.col(month) if isinstance(month, str) else month
    return F.when(m.between(4, 6), 1).when(m.between(7, 9), 2).when(m.between(10, 12), 3).otherwise(4)
