"""The order fact reads basket lines once and spreads the orders of a busy customer over several tasks."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from dashcart.operators import orders
from dashcart.plans.warehouse import Warehouse
from dashcart.sources.schemas import RAW_SCHEMAS


def _plan(df) -> str:
    return df._jdf.queryExecution().toString()


def test_basket_lines_are_read_once(spark, data_dir):
    fact = Warehouse(spark, f"{data_dir}/sf0.001").fact_orders
    plan = fact._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"Scan parquet.*order_items\.parquet", plan)) == 1


def test_orders_of_a_dominant_customer_are_split(spark):
    # Made-up orders: one account places most of them.
    n = 40_000
    ids = F.when(F.col("id") % 10 < 7, F.lit("C0")).otherwise(F.concat(F.lit("C"), F.col("id").cast("string")))
    values = {"order_id": F.concat(F.lit("O"), F.col("id")), "customer_id": ids, "order_datetime": F.lit(dt.datetime(2026, 1, 1)),
              "status": F.lit("DELIVERED")}
    raw = {t: spark.createDataFrame([], RAW_SCHEMAS[t]) for t in RAW_SCHEMAS}
    columns = [values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in raw["delivery_orders"].schema]
    raw["delivery_orders"] = spark.range(n).select(*columns)
    people = {"customer_id": F.concat(F.lit("C"), F.col("id")), "name": F.lit("A B"), "email": F.lit("a@b.example")}
    raw["customers"] = spark.range(n).select(
        *[people.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in raw["customers"].schema])
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
               "spark.sql.adaptive.forceOptimizeSkewedJoin": "false", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
               "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
               "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k, None) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        w = Warehouse(spark, "", raw=raw)
        keys = orders.customer_dimension_keys(w.stg_customers, w.stg_orders)
        # Stores and riders are left out, as they are broadcast in practice and broadcasts are off here.
        joined = w.stg_orders.join(orders._per_dimension_row(w.stg_customers, keys), "customer_id", "left")
        assert len(joined.collect()) == n
        assert "skew=true" in _plan(joined)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
