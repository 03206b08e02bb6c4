"""Published models: earlier results stay readable, failed writes change nothing, and reports can read stored marts."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from dashcart.plans import jobs
from dashcart.plans.warehouse import Warehouse
from dashcart.sources import io, versions
from dashcart.sources.schemas import RAW_SCHEMAS

from .compare import rows_of_spark


@pytest.mark.parametrize("name", ["clean_stores", "dim_stores", "funnel_stages"])
def test_two_results_of_one_job_can_be_read_side_by_side(spark, data_dir, name):
    first = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    before = sorted(map(str, rows_of_spark(first)))
    second = getattr(jobs, name)(spark, os.path.join(data_dir, "odd"))
    assert sorted(map(str, rows_of_spark(first))) == before
    assert sorted(map(str, rows_of_spark(second))) != before


def test_a_failed_write_leaves_the_published_rows(spark, scratch):
    io.publish_table(spark.range(5), scratch, "marts", "numbers")
    broken = spark.range(8).select(F.when(F.col("id") == 7, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).cast("long").alias("id"))
    with pytest.raises(PySparkException):
        io.publish_table(broken, scratch, "marts", "numbers")
    assert spark.table("marts.numbers").count() == 5
    assert io.stored_table(spark, scratch, "marts", "numbers").count() == 5
    io.publish_table(spark.range(3).select(F.col("id").cast("string").alias("name")), scratch, "marts", "numbers")
    assert [r["name"] for r in spark.table("marts.numbers").orderBy("name").collect()] == ["0", "1", "2"]
    assert len(versions.versions(spark, os.path.join(scratch, "marts", "numbers"))) == 2


def test_reports_read_stored_marts(spark, data_dir, scratch):
    """The raw folder named here does not exist, so any use of the feeds would fail."""
    stored = io.publish_table(jobs.revenue_daily(spark, os.path.join(data_dir, "sf0.001")), scratch, "metrics", "revenue_daily")
    got = jobs.adhoc_sql(spark, "/nowhere", "SELECT count(*) AS n FROM revenue_daily", root=scratch).first()["n"]
    assert got == stored.count() == Warehouse(spark, "/nowhere", stored=scratch).model("revenue_daily").count()


def test_a_corrupt_feed_is_reported_and_the_others_measured(spark, data_dir, scratch):
    for table in ["delivery_orders", "customers", "order_items", "dark_stores", "delivery_partners"]:
        os.symlink(os.path.join(data_dir, "sf0.001", f"{table}.parquet"), os.path.join(scratch, f"{table}.parquet"))
    with open(os.path.join(scratch, "order_issues.parquet"), "w", encoding="utf-8") as out:
        out.write("made up for the test: not a Parquet file")
    rows = {r["table_name"]: r for r in jobs.table_health(spark, scratch).collect()}
    assert (rows["order_issues"]["status"], rows["order_issues"]["total_rows"]) == ("error", 0)
    assert rows["orders"]["total_rows"] > 0


@pytest.mark.parametrize("name,table", [("streaming_daily_conversion", "app_events"), ("streaming_store_daily", "delivery_orders")])
def test_streams_over_an_empty_feed_give_no_rows(spark, data_dir, scratch, name, table):
    spark.createDataFrame([], RAW_SCHEMAS[table]).write.parquet(os.path.join(scratch, f"{table}.parquet"))
    got = getattr(jobs, name)(spark, scratch, os.path.join(scratch, "state"))
    assert got.count() == 0
    full = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"), os.path.join(scratch, "full"))
    assert got.dtypes == full.dtypes
