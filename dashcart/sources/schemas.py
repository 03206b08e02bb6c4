"""Declared schemas of the nine raw feeds."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DateType, DecimalType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)

_S, _D, _L, _B, _F = StringType(), DateType(), LongType(), BooleanType(), DoubleType()
_M, _T = DecimalType(18, 2), TimestampNTZType()


def _schema(*cols) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


RAW_SCHEMAS: dict[str, StructType] = {
    "dark_stores": _schema(("store_id", _S), ("city", _S), ("state", _S), ("locality", _S), ("latitude", _F),
                           ("longitude", _F), ("sku_capacity", _L), ("delivery_radius_km", _F),
                           ("launch_date", _D)),
    "delivery_partners": _schema(("rider_id", _S), ("name", _S), ("store_id", _S), ("city", _S),
                                 ("vehicle_type", _S), ("join_date", _D)),
    "customers": _schema(("customer_id", _S), ("name", _S), ("email", _S), ("city", _S), ("state", _S),
                         ("home_locality", _S), ("home_store_id", _S), ("is_pass_member", _B),
                         ("signup_date", _D)),
    "products": _schema(("product_id", _S), ("product_name", _S), ("category", _S), ("brand", _S),
                        ("pack_size", _S), ("mrp", _M), ("selling_price", _M), ("cost_price", _M),
                        ("is_perishable", _B), ("shelf_life_days", _L)),
    "delivery_orders": _schema(("order_id", _S), ("customer_id", _S), ("store_id", _S), ("rider_id", _S),
                               ("order_datetime", _T), ("is_promo_day", _B), ("status", _S),
                               ("payment_method", _S), ("platform", _S), ("promised_delivery_minutes", _L),
                               ("actual_delivery_minutes", _F), ("is_on_time", _B), ("item_count", _L),
                               ("revenue", _M), ("discount", _M), ("delivery_fee", _M)),
    "order_items": _schema(("order_item_id", _S), ("order_id", _S), ("product_id", _S), ("quantity", _L),
                           ("unit_price", _M), ("is_substituted", _B)),
    "order_issues": _schema(("issue_id", _S), ("order_id", _S), ("product_id", _S), ("reported_at", _T),
                            ("issue_type", _S), ("resolution", _S), ("resolved_same_day", _B),
                            ("refund_amount", _M)),
    "app_events": _schema(("event_id", _S), ("customer_id", _S), ("event_type", _S), ("event_timestamp", _T)),
    "marketing_spend": _schema(("spend_id", _S), ("date", _D), ("channel", _S), ("is_promo_day", _B),
                               ("spend_inr", _M), ("impressions", _L), ("clicks", _L), ("app_installs", _L)),
}

RAW_TABLES = list(RAW_SCHEMAS)
