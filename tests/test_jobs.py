"""Behaviour of individual jobs on small hand-built rows (made up for the tests)
and invariants over the odd-row copy of the tables."""

from __future__ import annotations

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from dashcart.operators import checks, orders, staging
from dashcart.plans import jobs, reports
from dashcart.plans.warehouse import Warehouse
from dashcart.sources import io
from dashcart.sources.schemas import RAW_SCHEMAS
from dashcart.streaming import incremental


def _raw(spark, table, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[table])


def test_clean_customers_names_and_emails(spark):
    # Made-up accounts covering a leading space, one-word names and broken emails.
    rows = [("C1", " Asha Rao", "Asha.R@Mail.example", " pune ", "mh", "Loc ", " klv-lakeside", True,
             dt.date(2026, 6, 1)),
            ("C2", "Ravi", "no-at-sign", "X", "Y", "Z", None, None, None),
            ("C3", "Mia Lee Ong", "a@b@c", "X", "Y", "Z", "S1", False, dt.date(2026, 7, 1))]
    got = {r["customer_id"]: r for r in staging.clean_customers(_raw(spark, "customers", rows)).collect()}
    assert got["C1"]["first_name"] == "" and got["C1"]["last_name"] == "Asha"
    assert got["C1"]["email"] == "asha.r_c1@mail.example"
    assert got["C1"]["city_name"] == "PUNE" and got["C1"]["home_store_id"] == "KLV-LAKESIDE"
    assert got["C1"]["days_since_signup"] == 30
    assert got["C2"]["last_name"] is None and got["C2"]["email"] is None
    assert got["C3"]["email"] == "a_c3@b" and got["C3"]["days_since_signup"] == 0


def test_clean_orders_rounds_minutes_half_away_and_normalises_text(spark):
    rows = [("O1", "C1", "S1", "R1", dt.datetime(2026, 1, 31, 23, 59), True, " delivered ", "upi", "APP ", 10,
             13.5, True, 2, None, None, None),
            ("O2", None, "S1", None, dt.datetime(2026, 1, 1), False, "CANCELLED", None, "web", 10, None, None, 1,
             None, None, None)]
    got = staging.clean_orders(_raw(spark, "delivery_orders", rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["order_status"], r["payment_method"], r["platform"]) == ("DELIVERED", "UPI", "App")
    assert r["actual_delivery_minutes"] == 14 and r["order_date"] == dt.date(2026, 1, 31)


def test_promo_flag_covers_month_ends_and_leap_day(spark):
    days = [dt.datetime(2024, 2, 28), dt.datetime(2024, 2, 29), dt.datetime(2024, 2, 27), dt.datetime(2025, 2, 27),
            dt.datetime(2025, 3, 15), dt.datetime(2025, 3, 17)]
    rows = [(f"O{i}", "C", "S", None, d, False, "DELIVERED", "UPI", "App", 10, None, None, 1, None, None, None)
            for i, d in enumerate(days)]
    got = [r["is_calendar_promo"] for r in orders.promo_day_flag(_raw(spark, "delivery_orders", rows))
           .orderBy("order_id").collect()]
    assert got == [True, True, False, True, True, False]


def test_fact_fan_out_matches_join_through_customer_dimension(spark, data_dir):
    w = Warehouse(spark, os.path.join(data_dir, "odd"))
    fact = w.fact_orders.groupBy("order_id").count()
    via_dim = (w.int_orders_enriched.join(w.dim_customers.select("customer_id", "customer_sk"), "customer_id", "left")
               .groupBy("order_id").count())
    assert fact.exceptAll(via_dim).count() == 0 and via_dim.exceptAll(fact).count() == 0


def test_disjoint_ranges_match_brute_force(spark):
    t = dt.datetime(2026, 1, 1, 23, 0)
    rows = [("R1", "A", t, t + dt.timedelta(minutes=30)), ("R1", "B", t + dt.timedelta(minutes=20),
                                                           t + dt.timedelta(minutes=40)),
            ("R1", "C", t + dt.timedelta(minutes=70), t + dt.timedelta(minutes=80)),
            ("R1", "D", t + dt.timedelta(minutes=75), None), ("R2", "E", t, t),
            ("R2", "F", None, t), ("R2", "G", t + dt.timedelta(days=3), t + dt.timedelta(days=3, minutes=5))]
    df = spark.createDataFrame(rows, "rider_id string, order_id string, lower_bound timestamp_ntz, "
                                     "upper_bound timestamp_ntz")
    got = {r["order_id"] for r in checks.check_disjoint_ranges(df, "lower_bound", "upper_bound", "rider_id",
                                                                 "order_id").collect()}
    bad = set()
    for rider in {r[0] for r in rows}:
        seq = sorted([r for r in rows if r[0] == rider and r[2] is not None], key=lambda r: (r[2], r[1]))
        for i, r in enumerate(seq):
            nxt = seq[i + 1][2] if i + 1 < len(seq) else None
            if r[3] is None or r[2] >= r[3] or (nxt is not None and r[3] > nxt):
                bad.add(r[1])
        bad |= {r[1] for r in rows if r[0] == rider and r[2] is None}
    assert got == bad == {"A", "C", "D", "E", "F"}


def test_streaming_funnel_equals_batch_across_batches_and_restart(spark, data_dir, scratch):
    src = os.path.join(scratch, "events")
    os.makedirs(src)
    events = spark.read.parquet(os.path.join(data_dir, "sf0.001", "app_events.parquet"))
    parts = events.randomSplit([0.4, 0.3, 0.3], seed=3)
    parts[0].write.parquet(os.path.join(src, "part0"))
    base = os.path.join(scratch, "job")
    flat = os.path.join(scratch, "flat")
    os.makedirs(flat)
    for f in os.listdir(os.path.join(src, "part0")):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(src, "part0", f), os.path.join(flat, "a-" + f))
    incremental.streaming_daily_conversion(spark, flat, base, max_files=1)
    for i, p in enumerate(parts[1:], start=1):
        d = os.path.join(src, f"part{i}")
        p.write.parquet(d)
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(d, f), os.path.join(flat, f"{'bc'[i - 1]}-" + f))
    result = incremental.streaming_daily_conversion(spark, flat, base, max_files=1)
    batch = jobs.daily_conversion(spark, os.path.join(data_dir, "sf0.001"))
    assert result.exceptAll(batch).count() == 0 and batch.exceptAll(result).count() == 0


def test_rebuild_twice_gives_identical_tables(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    first = {(r["layer"], r["table_name"], r["rows"]) for r in jobs.warehouse_rebuild(spark, folder, scratch)
             .collect()}
    fact1 = io.stored_table(spark, scratch, "marts", "fact_orders")
    second = {(r["layer"], r["table_name"], r["rows"]) for r in jobs.warehouse_rebuild(spark, folder, scratch)
              .collect()}
    fact2 = io.stored_table(spark, scratch, "marts", "fact_orders")
    assert fact1.inputFiles() != fact2.inputFiles()
    assert first == second and len(first) == 25
    assert fact1.exceptAll(fact2).count() == 0
    tests = io.stored_table(spark, scratch, "tests", "run_checks")
    assert tests.count() == 62


def test_every_job_runs_on_odd_rows(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    skip = {"warehouse_rebuild", "load_raw_tables", "export_tables_csv", "streaming_daily_conversion",
            "streaming_store_daily", "dashboard_overview"}
    names = [n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
             and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__ and n not in skip]
    for name in names:
        df = getattr(jobs, name)(spark, folder)
        assert df.count() >= 0, name


def test_sequential_check_across_month_boundaries_matches_brute_force(spark):
    d = dt.date
    rows = [("a", d(2026, 1, 30)), ("a", d(2026, 1, 31)), ("a", d(2026, 2, 1)), ("a", d(2026, 2, 1)),
            ("a", d(2026, 3, 5)), ("b", d(2026, 1, 1)), ("b", None), ("b", d(2026, 1, 3)), ("c", d(2026, 5, 1))]
    df = spark.createDataFrame(rows, "channel string, spend_date date")
    got = sorted((r["channel"], r["spend_date"], r["previous_date"]) for r in
                 checks.check_sequential(df, "spend_date", "channel").collect())
    want = []
    for ch in {r[0] for r in rows}:
        seq = sorted(r[1] for r in rows if r[0] == ch and r[1] is not None)
        for prev, cur in zip(seq, seq[1:]):
            if cur != prev + dt.timedelta(days=1):
                want.append((ch, cur, prev))
    assert got == sorted(want)


def test_load_and_export_round_trip(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    status = {r["table_name"]: (r["status"], r["rows"]) for r in
              jobs.load_raw_tables(spark, folder, os.path.join(scratch, "wh")).collect()}
    assert all(s == "loaded" for s, _ in status.values()) and len(status) == 9
    for table, (_, rows) in status.items():
        assert rows == spark.read.parquet(os.path.join(folder, f"{table}.parquet")).count()
    exported = {r["table_name"]: r["rows"] for r in
                jobs.export_tables_csv(spark, folder, os.path.join(scratch, "csv")).collect()}
    assert exported == {t: n for t, (_, n) in status.items()}
    back = io.read_csv(spark, os.path.join(scratch, "csv", "delivery_orders.csv"), RAW_SCHEMAS["delivery_orders"])
    raw = spark.read.parquet(os.path.join(folder, "delivery_orders.parquet")).select(*back.columns)
    blanks = {c: F.when(F.col(c) == "", None).otherwise(F.col(c)) for c, t in raw.dtypes if t == "string"}
    assert raw.withColumns(blanks).exceptAll(back).count() == 0


def test_missing_feed_is_reported_and_load_goes_on(spark, data_dir, scratch):
    src = os.path.join(scratch, "partial")
    os.makedirs(src)
    shutil.copy(os.path.join(data_dir, "sf0.001", "dark_stores.parquet"), os.path.join(src, "dark_stores.parquet"))
    status = {r["table_name"]: r["status"] for r in
              jobs.load_raw_tables(spark, src, os.path.join(scratch, "wh")).collect()}
    assert status["dark_stores"] == "loaded" and status["customers"] == "missing"


def test_dashboard_panels_equal_their_reports(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    panels = jobs.dashboard_overview(spark, folder)
    kpis = {r["metric"]: r["value"] for r in panels.where("panel = 'kpis'").collect()}
    card = jobs.business_kpis(spark, folder).first()
    for metric, value in kpis.items():
        expected = card[metric]
        assert (value is None and expected is None) or abs(value - float(expected)) < 1e-9, metric
    trend = panels.where("panel = 'revenue_trend' AND metric = 'orders'").count()
    assert trend == jobs.revenue_trend(spark, folder).count()


def test_star_metrics_groups_by_dimension_attributes_and_filters(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    w = Warehouse(spark, folder)
    by_city = jobs.star_metrics(spark, folder, measures=("revenue", "orders"), by=("dim_dark_stores.city_name",),
                                where=F.col("order_status") == "DELIVERED")
    total = by_city.agg(F.sum("orders")).first()[0]
    assert total == w.fact_orders.where("order_status = 'DELIVERED'").count()
    profit = jobs.star_metrics(spark, folder, measures=("profit",), by=("dim_products.category_name",))
    assert profit.agg(F.sum("profit")).first()[0] == w.dim_products.agg(F.sum("gross_profit")).first()[0]


def test_checks_on_stored_marts_equal_checks_on_built_marts(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    jobs.warehouse_rebuild(spark, folder, scratch)
    stored = jobs.run_checks(spark, folder, root=scratch)
    built = jobs.run_checks(spark, folder)
    assert stored.count() == 62
    assert stored.exceptAll(built).count() == 0 and built.exceptAll(stored).count() == 0


def test_monthly_resample_fills_empty_months(spark):
    trend = spark.createDataFrame([(dt.date(2026, 1, 31), 10, 1), (dt.date(2026, 1, 5), 5, 2),
                                   (dt.date(2026, 4, 1), 7, 3)], "order_date date, revenue int, orders bigint") \
        .withColumn("revenue", F.col("revenue").cast("decimal(18,2)"))
    got = [(r["period_end"], float(r["revenue"]), r["orders"]) for r in
           reports.resample_trend(trend, "monthly").orderBy("period_end").collect()]
    assert got == [(dt.date(2026, 1, 31), 15.0, 3), (dt.date(2026, 2, 28), 0.0, 0), (dt.date(2026, 3, 31), 0.0, 0),
                   (dt.date(2026, 4, 30), 7.0, 3)]
    weekly = [r["period_end"] for r in reports.resample_trend(trend, "weekly").orderBy("period_end").collect()]
    assert weekly[0] == dt.date(2026, 1, 11) and weekly[-1] == dt.date(2026, 4, 5) and len(weekly) == 13
    assert reports.resample_trend(trend.limit(0), "monthly").count() == 0


def test_streaming_store_daily_equals_batch_across_batches(spark, data_dir, scratch):
    orders_raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "delivery_orders.parquet"))
    flat = os.path.join(scratch, "orders")
    os.makedirs(flat)
    for i, part in enumerate(orders_raw.randomSplit([0.5, 0.5], seed=11)):
        d = os.path.join(scratch, f"part{i}")
        part.write.parquet(d)
        for f in os.listdir(d):
            if f.endswith(".parquet"):
                shutil.copy(os.path.join(d, f), os.path.join(flat, f"{i}-" + f))
    got = incremental.streaming_store_daily(spark, flat, os.path.join(scratch, "job"), max_files=1)
    o = staging.clean_orders(orders_raw)
    dlv = F.col("order_status") == "DELIVERED"
    want = o.groupBy("order_date", "store_id").agg(
        F.count_distinct("order_id").alias("total_orders"), F.count_if(dlv).alias("delivered_orders"),
        F.sum(F.when(dlv, F.col("revenue"))).cast("decimal(18,2)").alias("delivered_revenue"))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
