"""Incrementally maintained metric tables over append-only feeds read as streams.

Exact distinct counts cannot be merged from per-batch totals, so each
micro-batch is first reduced to its *partial* rows - one per (day, customer) for
the funnel and one per (day, store, order) for store traffic - which are
appended to a partials table partitioned by month and batch id. The result
rows of the months a batch touched are then recomputed from the partials of
those months only (partition pruning) and written with dynamic partition
overwrite; months keep the number of folders small while bounding the rework.

Recovery: the stream's checkpoint records which source files each batch read,
and every write of batch N replaces exactly the partitions of batch N, so a
batch replayed after a stop is neither lost nor counted twice. Late rows simply
touch an older day, whose result row is recomputed.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.expr import round_money
from ..functions.session import checkpoint_dir
from ..operators import metrics, staging
from ..operators.orders import DELIVERED
from ..sources.schemas import RAW_SCHEMAS
from ..sources.versions import exists


def job_folder(spark: SparkSession, name: str, source: str) -> str:
    """A per-job, per-source folder under ``spark.checkpoint.dir``, the same in every session, so a restart resumes."""
    tag = hashlib.md5(os.path.abspath(source).encode()).hexdigest()[:12]
    return os.path.join(spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark), "streams", f"{name}-{tag}")


def _write_partitions(df: DataFrame, path: str, by: list[str]) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path))


def stream_path(source: str) -> str:
    """A file-source path for a feed: a folder as is; a single file as a glob matching only itself."""
    if os.path.isfile(source):
        return source[:-1] + "[" + source[-1] + "]"
    return source


def _stream(spark: SparkSession, source: str, table: str, max_files: int | None) -> DataFrame:
    source = stream_path(source)
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _run(query_df: DataFrame, batch_fn, ckpt: str) -> None:
    q = (query_df.writeStream.foreachBatch(batch_fn).option("checkpointLocation", ckpt)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _result(spark: SparkSession, path: str, empty: DataFrame) -> DataFrame:
    """The result table so far, with the columns of ``empty``; no rows if the stream never held any."""
    return spark.read.parquet(path).select(*empty.columns) if exists(spark, path) else empty


def streaming_daily_conversion(spark: SparkSession, source: str, base: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Keep the daily funnel current over a clickstream folder read as a stream; returns the result table."""
    base = base or job_folder(spark, "daily_conversion", source)
    partials, result = os.path.join(base, "partials"), os.path.join(base, "result")
    events = staging.clean_events(_stream(spark, source, "app_events", max_files))

    def batch(df: DataFrame, batch_id: int) -> None:
        known = df.where(F.col("customer_id").isNotNull() & (F.col("customer_id") != ""))
        et = F.col("event_type")
        part = known.groupBy("event_date", "customer_id").agg(
            F.count(F.lit(1)).alias("_events"),
            *[F.bool_or(et == k).alias(v) for k, v in metrics.FUNNEL_EVENTS.items()])
        part = part.withColumns({"month": F.trunc("event_date", "month"), "batch_id": F.lit(batch_id)}).persist()
        months = [r[0] for r in part.select("month").distinct().collect()]
        if months:
            _write_partitions(part, partials, ["month", "batch_id"])
            merged = (spark.read.parquet(partials).where(F.col("month").isin(months))
                      .groupBy("month", "event_date", "customer_id")
                      .agg(F.sum("_events").alias("_events"),
                           *[F.bool_or(v).alias(v) for v in metrics.FUNNEL_EVENTS.values()]))
            days = metrics.conversion_from_customer_days(merged).withColumn("month", F.trunc("event_date", "month"))
            _write_partitions(days, result, ["month"])
        part.unpersist()

    _run(events, batch, os.path.join(base, "checkpoint"))
    # An empty feed leaves no result files, so the columns come from the plan over no rows.
    empty = metrics.daily_conversion(staging.clean_events(spark.createDataFrame([], RAW_SCHEMAS["app_events"])))
    return _result(spark, result, empty)


def streaming_store_daily(spark: SparkSession, source: str, base: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Keep per store and day orders, deliveries and delivered revenue current over order headers."""
    base = base or job_folder(spark, "store_daily", source)
    partials, result = os.path.join(base, "partials"), os.path.join(base, "result")
    orders = staging.clean_orders(_stream(spark, source, "delivery_orders", max_files))

    def batch(df: DataFrame, batch_id: int) -> None:
        dlv = F.col("order_status") == DELIVERED
        part = df.groupBy("order_date", "store_id", "order_id").agg(
            F.count_if(dlv).alias("_delivered"), F.sum(F.when(dlv, F.col("revenue"))).alias("_revenue"))
        part = part.withColumns({"month": F.trunc("order_date", "month"), "batch_id": F.lit(batch_id)}).persist()
        months = [r[0] for r in part.select("month").distinct().collect()]
        if months:
            _write_partitions(part, partials, ["month", "batch_id"])
            p = spark.read.parquet(partials).where(F.col("month").isin(months))
            res = p.groupBy("month", "order_date", "store_id").agg(
                F.count_distinct("order_id").alias("total_orders"),
                F.sum("_delivered").cast("bigint").alias("delivered_orders"),
                round_money(F.sum("_revenue")).alias("delivered_revenue"))
            _write_partitions(res, result, ["month"])
        part.unpersist()

    _run(orders, batch, os.path.join(base, "checkpoint"))
    return _result(spark, result, spark.createDataFrame([], "order_date date, store_id string, total_orders long, "
                                                            "delivered_orders long, delivered_revenue decimal(18,2)"))


# Reference SQL (DuckDB over the raw tables, staging CTEs added by the staging module) for the final result.
STORE_DAY_TOTALS_SQL = """
SELECT order_date, store_id, count(DISTINCT order_id) AS total_orders,
       count(*) FILTER (WHERE order_status = 'DELIVERED') AS delivered_orders,
       CAST(sum(revenue) FILTER (WHERE order_status = 'DELIVERED') AS DECIMAL(18, 2)) AS delivered_revenue
FROM stg_orders GROUP BY order_date, store_id
"""
