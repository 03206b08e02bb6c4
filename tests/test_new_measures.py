"""Active customers, profit at past costs, unusual store days and nearest sites against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from dashcart.operators import audience, neighbours, products, store_days
from dashcart.plans import jobs
from dashcart.plans.warehouse import Warehouse


def test_active_customers_lie_near_the_exact_counts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    seen = defaultdict(set)
    for r in Warehouse(spark, folder).stg_orders.where("customer_id <> ''").select("order_date", "customer_id").distinct().collect():
        seen[r["order_date"]].add(r["customer_id"])
    start, end = dt.date(2024, 12, 30), dt.date(2025, 3, 1)
    rows = {r["order_date"]: r for r in jobs.active_customers(spark, folder, start, end).collect()}
    assert sorted(rows) == [start + dt.timedelta(days=k) for k in range((end - start).days + 1)]
    for day, row in rows.items():
        for width in (1, 7, 30):
            exact = len(set().union(*[seen[day - dt.timedelta(days=k)] for k in range(width)]))
            assert abs(row[f"customers_{width}d"] - exact) <= 0.05 * exact


def test_days_without_orders_count_nobody(spark):
    orders = spark.createDataFrame([(dt.date(2026, 1, 5), "a"), (dt.date(2026, 1, 5), ""), (dt.date(2026, 1, 7), "a"), (dt.date(2026, 1, 7), "b")],
                                   "order_date date, customer_id string")
    got = audience.active_customers(audience.daily_customer_sketches(orders), dt.date(2026, 1, 4), dt.date(2026, 1, 9), (1, 3))
    assert [tuple(r)[1:] for r in got.orderBy("order_date").collect()] == [(0, 0), (1, 1), (0, 1), (2, 2), (0, 2), (0, 2)]


def test_lines_are_charged_the_cost_of_their_moment(spark):
    """Made-up cost periods with a gap, and a change in the middle of a day."""
    t = dt.datetime
    costs = spark.createDataFrame([("p", Decimal("2.00"), t(2026, 1, 1), t(2026, 1, 10)), ("p", Decimal("3.00"), t(2026, 1, 20, 12), None)],
                                  "product_id string, cost_price decimal(18,2), valid_from timestamp_ntz, valid_to timestamp_ntz")
    times = {"before": t(2025, 12, 31), "low": t(2026, 1, 1), "gap": t(2026, 1, 10), "morning": t(2026, 1, 20, 11, 59), "noon": t(2026, 1, 20, 12)}
    orders = [(name, at, "DELIVERED") for name, at in times.items()] + [("low", times["low"], "DELIVERED"), ("off", times["low"], "CANCELLED")]
    items = [(f"i{name}", name, "p", 2, Decimal("10.00")) for name in [*times, "off", "none"]]
    items += [items[1], ("unknown", "low", "q", 1, None), ("free", "noon", "p", 1, None)]
    got = products.profit_at_past_costs(
        spark.createDataFrame(items, "item_id string, order_id string, product_id string, quantity long, line_revenue decimal(18,2)"),
        spark.createDataFrame(orders, "order_id string, order_timestamp timestamp_ntz, order_status string"), costs)
    # January: 2 units at 2.00, 4 uncosted, 3 at 3.00 of which one without revenue.
    assert {tuple(r) for r in got.collect()} == {
        ("p", dt.date(2025, 12, 1), 2, Decimal("10.00"), 2, None), ("p", dt.date(2026, 1, 1), 9, Decimal("40.00"), 4, Decimal("7.00")),
        ("q", dt.date(2026, 1, 1), 1, Decimal("0.00"), 1, None)}


def test_planted_drops_and_rushes_are_found(spark):
    start = dt.date(2026, 1, 1)
    rng, rows = random.Random(4), []
    for day in range(120):
        for store, usual in (("A", 40 + 20 * (day % 7 == 3)), (" b ", 5), ("c", 12)):
            n = {("A", 80): 4, ("A", 101): 95}.get((store, day), usual + (rng.randint(-1, 1) if store == "A" else 0))
            n = 0 if store == "c" and day < 100 else n
            rows += [(f"{store}{day}-{k}", store if k % 2 else store.upper(), start + dt.timedelta(days=day)) for k in range(n)]
    orders = spark.createDataFrame(rows + rows[:50], "order_id string, store_id string, order_date date")
    got = store_days.unusual_store_days(orders, start, start + dt.timedelta(days=119)).collect()
    assert {(r["store_id"], (r["order_date"] - start).days) for r in got if r["is_unusual"]} == {("A", 80), ("A", 101)}
    assert sum(r["store_id"] == "C" for r in got) == 20 and all(r["is_unusual"] is None for r in got if r["store_id"] == "C")


def _km(a, b) -> float:
    (f1, l1), (f2, l2) = [(math.radians(x), math.radians(y)) for x, y in (a, b)]
    h = math.sin((f2 - f1) / 2) ** 2 + math.cos(f1) * math.cos(f2) * math.sin((l2 - l1) / 2) ** 2
    return 2 * 3961 * math.asin(math.sqrt(min(h, 1))) * 1.60934


@pytest.mark.parametrize("count", [2, 150])
def test_nearest_sites_equal_brute_force(spark, count):
    """Made-up sites in towns, at sea, beside the 180th meridian, at a pole, and several at one place."""
    rng = random.Random(count)
    sites = {f"s{i:03d}": (rng.uniform(-80, 80), rng.uniform(-180, 180)) if i % 3 == 0 else (28.6 + rng.gauss(0, 0.05), 77.2 + rng.gauss(0, 0.05))
             for i in range(count)}
    if count > 2:
        sites |= {"w": (10.0, 179.99), "e": (10.0, -179.99), "n": (90.0, 0.0), **{f"x{i}": (12.0, 50.0) for i in range(9)}}
    rows = [(name, *at) for name, at in sites.items()] + [("lost", None, 3.0)]
    got = defaultdict(list)
    for r in neighbours.nearest_sites(spark.createDataFrame(rows, "store_id string, latitude double, longitude double")).collect():
        got[r["store_id"]].append((r["rank"], r["neighbour_id"], r["distance_km"]))
    assert got.keys() == sites.keys()
    for name, at in sites.items():
        want = sorted((round(_km(at, other), 6), o) for o, other in sites.items() if o != name)[:3]
        assert [(round(km, 6), o) for _, o, km in sorted(got[name])] == want
