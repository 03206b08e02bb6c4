"""The rebuild and the update do each costly step once."""

from __future__ import annotations

import os
from collections import Counter

from dashcart.operators import orders
from dashcart.plans.warehouse import Warehouse
from dashcart.sources import io
from dashcart.sources.raw import RawTables
from dashcart.sources.schemas import RAW_TABLES


def _rows(df) -> Counter:
    return Counter(map(tuple, df.select(sorted(df.columns)).collect()))


def test_the_fact_is_made_from_stored_enriched_orders(spark, data_dir, scratch):
    """Accounts that are there twice or three times repeat their orders in the fact as before."""
    folder = os.path.join(data_dir, "sf0.001")
    raw = {t: RawTables(spark, folder)[t] for t in RAW_TABLES}
    people = raw["customers"]
    raw["customers"] = people.union(people.where("customer_id LIKE '%3'")).union(people.where("customer_id LIKE '%13'")).where("customer_id NOT LIKE '%7'")
    w = Warehouse(spark, folder, raw=raw)
    shown = io.publish_view(w.keyed_orders, scratch, "intermediate", "int_orders_enriched")
    assert shown.dtypes == spark.table("intermediate.int_orders_enriched").dtypes == w.int_orders_enriched.dtypes
    assert _rows(shown) == _rows(w.int_orders_enriched)

    keyed = io.stored_table(spark, scratch, "intermediate", "int_orders_enriched", working_columns=True)
    fact = orders.fact_orders(orders.with_dimension_rows(keyed), w.stg_dark_stores, w.stg_delivery_partners,
                              *orders.calendar_bounds(w.as_of, w.calendar_start))
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert "order_items" not in plan and "hashpartitioning" not in plan
    assert fact.dtypes == w.fact_orders.dtypes
    assert _rows(fact) == _rows(w.fact_orders)
