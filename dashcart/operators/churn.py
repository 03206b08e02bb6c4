"""Churn scoring: training matrix, an L2 logistic regression, risk bands and summaries.

The label is a threshold on one of the features (recency > 45 days) and the
model is fitted and scored on the same rows, so the probability restates
recency; it ranks customers for outreach and claims no predictive accuracy.
Standardisation, fitting (MLlib L-BFGS with tree aggregation) and quantiles all
run on the executors.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expr import MONEY
from ..functions.session import reliable_checkpoint
from .customers import CHURN_FEATURES_SQL, churn_features
from .orders import DELIVERED
from .ranking import exact_quantiles, global_rank

FEATURES = ["days_since_last_order", "orders_30d", "aov_trend", "delivery_time_trend", "issue_rate_trend",
            "active_days_30d"]


def feature_moments(features: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each feature (twelve numbers from one aggregate)."""
    row = features.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in FEATURES],
                       *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in FEATURES]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in FEATURES}


def _z(c: str, moments) -> F.Column:
    mean, sd = moments[c]
    if not sd:
        return F.lit(0.0)
    return (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd)


def _standardised(features: DataFrame, moments, *keep) -> DataFrame:
    return features.select(*keep, *[_z(c, moments).alias(f"z_{c}") for c in FEATURES])


def churn_training_set(features: DataFrame, churn_after_days: int = 45) -> DataFrame:
    """Label (recency > 45 days) and population z-scores of the six features for every feature row."""
    label = (F.col("days_since_last_order") > churn_after_days).cast("int").alias("is_churned")
    return _standardised(features, feature_moments(features), "customer_id", label)


@dataclass
class ChurnModel:
    """Weights of the standardised features, intercept, and the means and deviations that standardise them."""

    weights: list[float]
    intercept: float
    moments: dict[str, tuple[float | None, float | None]]

    def probability(self) -> F.Column:
        """Churn probability of a row of features, in one projection (the model is a few numbers)."""
        margin = F.lit(self.intercept)
        for weight, c in zip(self.weights, FEATURES):
            margin = margin + F.lit(float(weight)) * _z(c, self.moments)
        return 1.0 / (1.0 + F.exp(-margin))


def fit_churn_model(labelled: DataFrame, c_value: float = 0.1, max_iter: int = 500) -> ChurnModel | None:
    """Fit 0.5*|w|^2 + C * sum(logistic loss) to rows with ``is_churned`` and the six features, standardised by their own moments.

    MLlib minimises mean loss + regParam/2 * |w|^2, so regParam = 1 / (C * n) gives
    the same optimum. No rows give no model; a single label class raises.
    """
    moments = feature_moments(labelled)
    training = _standardised(labelled, moments, F.col("is_churned").cast("double").alias("label"))
    summary = training.agg(F.count(F.lit(1)).alias("n"), F.min("label").alias("lo"), F.max("label").alias("hi")).first()
    if summary["n"] == 0:
        return None
    if summary["lo"] == summary["hi"]:
        raise ValueError("the churn model needs both churned and active customers; only one label class found")
    assembled = VectorAssembler(inputCols=[f"z_{c}" for c in FEATURES], outputCol="features").transform(training)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=1.0 / (c_value * summary["n"]),
                               elasticNetParam=0.0, standardization=False, fitIntercept=True,
                               maxIter=max_iter, tol=1e-12, family="binomial").fit(assembled)
    return ChurnModel(model.coefficients.toArray().tolist(), float(model.intercept), moments)


def churn_scores(features: DataFrame, c_value: float = 0.1, max_iter: int = 500) -> DataFrame:
    """Fit the churn model to the recency label and score the same rows; empty input gives no rows."""
    # The feature rows feed the statistics, the fit and the scoring: compute them once.
    labelled = reliable_checkpoint(features.select("customer_id", *FEATURES, (F.col("days_since_last_order") > 45).cast("int").alias("is_churned")))
    model = fit_churn_model(labelled, c_value, max_iter)
    probability = F.lit(None).cast("double") if model is None else model.probability()
    return labelled.withColumn("churn_probability", probability)


def snapshot(customers: DataFrame, orders: DataFrame, issues: DataFrame, events: DataFrame, date: dt.date, horizon: int) -> DataFrame:
    """What was known of every buyer on the morning of ``date``, and whether they then stayed away for ``horizon`` days.

    One row per customer id with a delivered order before the date: the six
    features from orders, issues and events before it, and ``is_churned`` from the days after.
    """
    accounts = customers.groupBy("customer_id").agg(F.first("is_pass_member").alias("is_pass_member"), F.first("days_since_signup").alias("days_since_signup"))
    delivered = orders.where(F.col("order_status") == DELIVERED)
    before = F.col("order_date") < F.lit(date)
    buyers = delivered.where(before).select("customer_id").distinct()
    stayed = delivered.where(~before & (F.col("order_date") < F.lit(date + dt.timedelta(days=horizon)))).select("customer_id").distinct()
    known = churn_features(accounts, orders.where(before), issues.where(F.col("reported_date") < F.lit(date)),
                           events.where(F.col("event_date") < F.lit(date)), date)
    return (known.select("customer_id", *FEATURES).join(buyers, "customer_id", "left_semi")
            .join(stayed.withColumn("_stayed", F.lit(0)), "customer_id", "left")
            .select("customer_id", *FEATURES, F.coalesce("_stayed", F.lit(1)).alias("is_churned")))


def area_under_curve(rows: DataFrame, score: str, label: str, key: str) -> float | None:
    """Share of (1, 0) label pairs in which the 1 has the higher score, ties counting half; NULL without pairs.

    Rows are ranked across the cluster; rows with equal scores share their mean
    rank. Sums of ranks are exact decimals.
    """
    ranked = global_rank(rows.select(score, label, key), [F.col(score), F.col(key)], "_r")
    ties = ranked.groupBy(score).agg(F.min("_r").alias("first"), F.count(F.lit(1)).alias("n"), F.sum(label).alias("ones"))
    twice_rank = (F.col("first") * 2 + F.col("n") + 1).cast("decimal(20,0)")
    total = ties.agg(F.sum(twice_rank * F.col("ones")).alias("ranks"), F.sum("ones").alias("ones"), F.sum("n").alias("n")).first()
    if not total["n"] or total["ones"] in (0, total["n"]):
        return None
    ones, zeros = total["ones"], total["n"] - total["ones"]
    return (int(total["ranks"]) - ones * (ones + 1)) / (2 * ones * zeros)


def churn_backtest(customers: DataFrame, orders: DataFrame, issues: DataFrame, events: DataFrame, train_date: dt.date, test_date: dt.date,
                   horizon: int = 45) -> DataFrame:
    """Fit the churn model on one snapshot, score a later one, and compare with who really left.

    One row over the later snapshot: customers, churned, ``auc`` of the model
    and ``recency_auc`` of the days since the last order alone. The training
    snapshot's means and deviations standardise both.
    """
    model = fit_churn_model(reliable_checkpoint(snapshot(customers, orders, issues, events, train_date, horizon)))
    if model is None:
        raise ValueError(f"no customer had bought before {train_date}")
    tested = reliable_checkpoint(snapshot(customers, orders, issues, events, test_date, horizon).withColumn("score", model.probability()))
    counts = tested.agg(F.count(F.lit(1)).alias("n"), F.sum("is_churned").alias("churned")).first()
    row = (counts["n"], counts["churned"] or 0, area_under_curve(tested, "score", "is_churned", "customer_id"),
           area_under_curve(tested, "days_since_last_order", "is_churned", "customer_id"))
    return tested.sparkSession.createDataFrame([row], "customers bigint, churned bigint, auc double, recency_auc double")


BAND_COLUMNS = ["customer_id", "full_name", "email", "state_name", "city_name", "is_pass_member", "rfm_segment",
                "bq_risk_tier", "lifetime_revenue", "days_since_last_order", "orders_30d", "churn_probability",
                "risk_tier"]


def churn_risk_bands(scores: DataFrame, dim: DataFrame) -> DataFrame:
    """Scores joined to customer profiles and banded Low / Medium / High at the 33rd and 66th percentiles."""
    profile = dim.select("customer_id", "full_name", "email", "state_name", "city_name", "is_pass_member",
                         "rfm_segment", F.col("churn_risk_tier").alias("bq_risk_tier"), "lifetime_revenue")
    j = profile.join(scores.select("customer_id", "days_since_last_order", "orders_30d", "churn_probability"),
                     "customer_id", "inner")
    cuts = exact_quantiles(j, "churn_probability", [0.33, 0.66], "customer_id").first()
    p = F.col("churn_probability")
    p33, p66 = F.lit(cuts["q0"]).cast("double"), F.lit(cuts["q1"]).cast("double")
    banded = j.withColumn("risk_tier", F.when(p <= p33, "Low").when(p <= p66, "Medium").otherwise("High"))
    return banded.select(*BAND_COLUMNS)


def churn_summary(bands: DataFrame) -> DataFrame:
    """Customers, share of customers and lifetime revenue per risk band (High holds the at-risk value)."""
    g = bands.groupBy("risk_tier").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum(F.coalesce(F.col("lifetime_revenue"), F.lit(0).cast(MONEY))).cast(MONEY).alias("band_lifetime_revenue"))
    # ``g`` has one row per band (at most three), so a window over all of it is tiny.
    return (g.withColumn("_all", F.sum("customers").over(Window.partitionBy()))
            .select("risk_tier", "customers",
                    F.round(F.col("customers").cast("decimal(38,6)") * 100 / F.col("_all"), 1).cast("double")
                    .alias("share_pct"), "band_lifetime_revenue"))


def top_churn_risks(bands: DataFrame, n: int = 25) -> DataFrame:
    """The n High-band customers with the largest churn probability (ties by customer id)."""
    return (bands.where(F.col("risk_tier") == "High")
            .orderBy(F.col("churn_probability").desc(), F.col("customer_id").asc()).limit(n)
            .select("full_name", "email", "is_pass_member", "rfm_segment", "city_name", "days_since_last_order",
                    "orders_30d", "lifetime_revenue", "churn_probability", "customer_id"))



# Reference SQL (DuckDB over the raw tables) for the training matrix.
def _z_sql(c: str) -> str:
    return (f"CASE WHEN coalesce(stddev_pop({c}) OVER (), 0) = 0 THEN 0.0 "
            f"ELSE ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () END AS z_{c}")


CHURN_TRAINING_SQL = f"""
WITH f AS ({CHURN_FEATURES_SQL})
SELECT customer_id, CAST(days_since_last_order > 45 AS INTEGER) AS is_churned,
       {", ".join(_z_sql(c) for c in FEATURES)}
FROM f
"""
