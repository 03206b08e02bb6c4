"""Distributed quintiles and quantiles against single-task references, and the
churn model against an exact NumPy solution of the same objective."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from dashcart.operators import churn
from dashcart.operators.ranking import add_ntile, exact_quantiles


def test_ntile_equals_sql_ntile_for_many_sizes(spark):
    for n in [1, 2, 4, 5, 6, 7, 11, 59, 103]:
        rows = [(f"c{i:04d}", (i * 7919) % 13) for i in range(n)]
        df = spark.createDataFrame(rows, "customer_id string, v int").repartition(3)
        order = [F.col("v").desc(), F.col("customer_id").asc()]
        got = {r["customer_id"]: r["t"] for r in add_ntile(df, order, "t").collect()}
        want = {r["customer_id"]: r["t"] for r in df.select(
            "customer_id", F.ntile(5).over(Window.orderBy(*order)).alias("t")).collect()}
        assert got == want, n


def test_exact_quantiles_interpolate_like_numpy(spark):
    vals = [0.91, 0.1, 0.5, 0.5, 0.33, 0.77, 0.2, 0.05, 0.66, 0.4, 0.99]
    df = spark.createDataFrame([(f"k{i}", v) for i, v in enumerate(vals)], "k string, p double")
    row = exact_quantiles(df, "p", [0.33, 0.66], "k").first()
    assert abs(row["q0"] - np.quantile(vals, 0.33)) < 1e-12
    assert abs(row["q1"] - np.quantile(vals, 0.66)) < 1e-12


def _numpy_logistic(z: np.ndarray, y: np.ndarray, c: float) -> tuple[np.ndarray, float]:
    """Newton's method on 0.5*|w|^2 + C * sum(log-loss), intercept unpenalised."""
    x = np.hstack([z, np.ones((len(z), 1))])
    beta = np.zeros(x.shape[1])
    reg = np.eye(x.shape[1])
    reg[-1, -1] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ beta))
        grad = reg @ beta + c * x.T @ (p - y)
        hess = reg + c * (x.T * (p * (1 - p))) @ x
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.abs(step).max() < 1e-12:
            break
    return beta[:-1], beta[-1]


def test_churn_probabilities_match_exact_optimum(spark):
    rng = np.random.default_rng(7)
    n = 400
    recency = rng.integers(0, 200, n)
    feats = {
        "days_since_last_order": recency, "orders_30d": rng.integers(0, 5, n),
        "aov_trend": rng.normal(0, 50, n).round(2), "delivery_time_trend": rng.normal(0, 3, n).round(1),
        "issue_rate_trend": rng.normal(0, 5, n).round(2), "active_days_30d": np.zeros(n, dtype=int)}
    rows = [(f"c{i}", int(feats["days_since_last_order"][i]), int(feats["orders_30d"][i]),
             float(feats["aov_trend"][i]), float(feats["delivery_time_trend"][i]),
             float(feats["issue_rate_trend"][i]), int(feats["active_days_30d"][i])) for i in range(n)]
    df = spark.createDataFrame(rows, "customer_id string, days_since_last_order bigint, orders_30d bigint, "
                                     "aov_trend double, delivery_time_trend double, issue_rate_trend double, "
                                     "active_days_30d bigint")
    got = {r["customer_id"]: r["churn_probability"] for r in churn.churn_scores(df).collect()}
    x = np.column_stack([feats[c].astype(float) for c in churn.FEATURES])
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    y = (recency > 45).astype(float)
    w, b = _numpy_logistic(z, y, 0.1)
    want = 1 / (1 + np.exp(-(z @ w + b)))
    for i in range(n):
        assert abs(got[f"c{i}"] - want[i]) < 1e-4


def test_churn_scores_single_class_raises(spark):
    rows = [(f"c{i}", 10, 1, 0.0, 0.0, 0.0, 1) for i in range(5)]
    df = spark.createDataFrame(rows, "customer_id string, days_since_last_order bigint, orders_30d bigint, "
                                     "aov_trend double, delivery_time_trend double, issue_rate_trend double, "
                                     "active_days_30d bigint")
    try:
        churn.churn_scores(df)
    except ValueError:
        return
    raise AssertionError("expected a clear error for a single label class")


def test_bands_summary_and_top_risks_follow_fixed_scores(spark):
    # Made-up customers with fixed probabilities, so the banding rules can be checked exactly.
    probs = [0.05, 0.9, 0.33, 0.5, 0.66, 0.71, 0.2, 0.95, 0.4, 0.1, 0.8, 0.6]
    scores = spark.createDataFrame([(f"c{i:02d}", 50 + i, i % 3, p) for i, p in enumerate(probs)],
                                   "customer_id string, days_since_last_order bigint, orders_30d bigint, "
                                   "churn_probability double")
    dim = spark.createDataFrame([(f"c{i:02d}", f"N{i}", f"n{i}@x", "S", "C", i % 2 == 0, "Others", "Active",
                                  None if i == 3 else 100.0 * i) for i in range(len(probs))],
                                "customer_id string, full_name string, email string, state_name string, "
                                "city_name string, is_pass_member boolean, rfm_segment string, "
                                "churn_risk_tier string, lifetime_revenue double") \
        .withColumn("lifetime_revenue", F.col("lifetime_revenue").cast("decimal(18,2)"))
    bands = churn.churn_risk_bands(scores, dim)
    p33, p66 = np.quantile(probs, 0.33), np.quantile(probs, 0.66)
    want = {f"c{i:02d}": ("Low" if p <= p33 else "Medium" if p <= p66 else "High") for i, p in enumerate(probs)}
    assert {r["customer_id"]: r["risk_tier"] for r in bands.collect()} == want
    summary = {r["risk_tier"]: (r["customers"], r["share_pct"], float(r["band_lifetime_revenue"]))
               for r in churn.churn_summary(bands).collect()}
    for tier in set(want.values()):
        ids = [i for i in range(len(probs)) if want[f"c{i:02d}"] == tier]
        assert summary[tier][0] == len(ids)
        assert summary[tier][1] == round(100 * len(ids) / len(probs), 1)
        assert summary[tier][2] == sum(0 if i == 3 else 100.0 * i for i in ids)
    top = [r["customer_id"] for r in churn.top_churn_risks(bands, 3).collect()]
    high = sorted((-p, f"c{i:02d}") for i, p in enumerate(probs) if want[f"c{i:02d}"] == "High")
    assert top == [c for _, c in high[:3]]
