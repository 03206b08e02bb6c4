"""App sessions against a plain loop over events, and the churn backtest against pair counts."""

from __future__ import annotations

import datetime as dt
import os
import random

import numpy as np
import pytest

from dashcart.operators import churn, sessions
from dashcart.plans.warehouse import Warehouse

EVENTS = "customer_id string, event_type string, event_timestamp timestamp_ntz"
KINDS = ["page_view", "add_to_cart", "purchase", "search", None]


def _plain_sessions(rows, gap) -> list[tuple]:
    out = []
    for customer in {c for c, *_ in rows if c}:
        own = sorted((t, k or "") for c, k, t in rows if c == customer)
        runs = [[own[0]]]
        for before, event in zip(own, own[1:]):
            if event[0] - before[0] > gap:
                runs.append([])
            runs[-1].append(event)
        for run in runs:
            view = min((t for t, k in run if k == "page_view"), default=None)
            cart = min((t for t, k in run if k == "add_to_cart" and view and t >= view), default=None)
            bought = any(k == "purchase" and cart and t >= cart for t, k in run)
            out.append((customer, run[0][0], run[-1][0], view is not None, cart is not None, bought))
    return sorted(out)


@pytest.mark.parametrize("pause", [4, 25, 70])
def test_sessions_equal_a_plain_loop(spark, pause):
    """Made-up events around midnight, with equal times and sessions that last for hours."""
    rng = random.Random(pause)
    rows = []
    for customer in ["a", "b", "c", "", None]:
        t = dt.datetime(2026, 3, 1, 22, 0)
        for _ in range(150):
            t += dt.timedelta(minutes=rng.choice([0, 1, pause, 30, 31]))
            rows.append((customer, rng.choice(KINDS), t))
    rows += rows[:20]
    gap = dt.timedelta(minutes=30)
    got = sessions.funnel_sessions(spark.createDataFrame(rows, EVENTS), gap)
    want = _plain_sessions(rows, gap)
    assert sorted(map(tuple, got.collect())) == want
    days = {r["session_date"]: r for r in sessions.session_conversion(spark.createDataFrame(rows, EVENTS), gap).collect()}
    assert sum(r["purchased_sessions"] for r in days.values()) == sum(w[5] for w in want)
    assert set(days) == {w[1].date() for w in want}


def test_no_events_no_sessions(spark):
    assert sessions.session_conversion(spark.createDataFrame([], EVENTS)).count() == 0


@pytest.mark.parametrize("levels", [3, 40, 10**6])
def test_area_under_curve_equals_a_pair_count(spark, levels):
    rng = np.random.default_rng(levels)
    rows = [(f"c{i}", float(rng.integers(levels)), int(rng.integers(2))) for i in range(300)]
    df = spark.createDataFrame(rows, "id string, score double, label int")
    ones, zeros = [s for _, s, y in rows if y], [s for _, s, y in rows if not y]
    want = np.mean([(a > b) + 0.5 * (a == b) for a in ones for b in zeros])
    assert churn.area_under_curve(df, "score", "label", "id") == pytest.approx(want, abs=1e-12)
    assert churn.area_under_curve(df.where("label = 1"), "score", "label", "id") is None


def test_backtest_knows_nothing_of_later_days(spark, data_dir):
    w = Warehouse(spark, os.path.join(data_dir, "sf0.001"))
    tables = [w.stg_customers, w.stg_orders, w.stg_order_issues, w.stg_events]
    date, horizon = dt.date(2026, 5, 17), 45
    snapshot = {r["customer_id"]: r for r in churn.snapshot(*tables, date, horizon).collect()}
    cut = [tables[0], *[t.where(f"{c} < '{date}'") for t, c in zip(tables[1:], ["order_date", "reported_date", "event_date"])]]
    known = {r["customer_id"]: r for r in churn.snapshot(*cut, date, horizon).collect()}
    assert all([snapshot[c][f] for f in churn.FEATURES] == [known[c][f] for f in churn.FEATURES] for c in known) and known.keys() == snapshot.keys()
    delivered = tables[1].where("order_status = 'DELIVERED'").select("customer_id", "order_date").collect()
    accounts = {r["customer_id"] for r in tables[0].select("customer_id").collect()}
    assert snapshot.keys() == {r["customer_id"] for r in delivered if r["order_date"] < date} & accounts
    stayed = {r["customer_id"] for r in delivered if date <= r["order_date"] < date + dt.timedelta(days=horizon)}
    assert all(r["is_churned"] == (c not in stayed) for c, r in snapshot.items())
    row = churn.churn_backtest(*tables, dt.date(2026, 4, 2), date, horizon).first()
    assert (row["customers"], row["churned"]) == (len(snapshot), sum(r["is_churned"] for r in snapshot.values()))
    pairs = [(a["days_since_last_order"], b["days_since_last_order"]) for a in snapshot.values() if a["is_churned"]
             for b in snapshot.values() if not b["is_churned"]]
    assert row["recency_auc"] == pytest.approx(np.mean([(a > b) + 0.5 * (a == b) for a, b in pairs]))
    assert 0 <= row["auc"] <= 1
