"""Generic data checks and table utilities on small hand-built tables (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import hashlib
import math

from pyspark.sql import functions as F
from dashcart.operators import checks


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda row: [(v is not None, v if v is not None else 0)
                                                                    for v in row])


def test_accepted_forbidden_and_not_constant(spark):
    df = spark.createDataFrame([("g1", "A"), ("g1", "A"), ("g2", "A"), ("g2", "B"), ("g3", None), ("g1", "x")],
                               "g string, v string")
    assert _rows(checks.check_accepted_values(df, "v", ["A", "B"])) == [("x", 1)]
    assert _rows(checks.check_forbidden_values(df, "v", ["B", "zz"])) == [("B",)]
    assert _rows(checks.check_not_constant(df.where("v <> 'x'"), "v", "g")) == [("g1", "A")]


def test_fill_rate_at_least_one_and_recency(spark):
    t = dt.datetime(2026, 7, 1)
    df = spark.createDataFrame([("s1", 1, t - dt.timedelta(days=1)), ("s1", None, t), ("s2", None, None),
                                ("s3", 5, t - dt.timedelta(days=3))], "s string, v int, ts timestamp_ntz")
    assert _rows(checks.check_fill_rate(df, "v", "s", at_least=0.9)) == [("s1", 0.5), ("s2", 0.0)]
    assert _rows(checks.check_at_least_one(df, "v", "s")) == [("s2", 1)]
    stale = _rows(checks.check_recency(df, "ts", "s", t, n=2, unit="day"))
    assert stale == [("s2", None), ("s3", t - dt.timedelta(days=3))]


def test_references_fewer_rows_and_rowcount(spark):
    child = spark.createDataFrame([("a",), ("A",), ("",), (None,), ("b",), ("b",)], "k string")
    parent = spark.createDataFrame([("a",), ("c",)], "k string")
    got = _rows(checks.check_references(child, "k", parent, "k", "rel"))
    assert got == [("rel", "", 1), ("rel", "A", 1), ("rel", "b", 2)]
    a = spark.createDataFrame([("p1",), ("p1",), (None,), ("p3",)], "p string")
    b = spark.createDataFrame([("p1",), ("p1",), ("p1",), (None,), ("p2",)], "p string")
    assert _rows(checks.check_fewer_rows(a, b, "p")) == [(None, 1, 1)]
    diff = _rows(checks.check_equal_rowcount(a, b, "p"))
    assert diff == [("p1", 2, 3, 1)]


def test_table_diff_with_precision_and_same_frequencies(spark):
    a = spark.createDataFrame([("x", 1.004), ("y", 2.0), ("y", 2.0)], "k string, v double")
    b = spark.createDataFrame([("x", 1.001), ("z", 3.0)], "k string, v double")
    assert _rows(checks.table_diff(a, b, ["k", "v"], precision=2)) == [("y", 2.0, "a_minus_b"),
                                                                       ("z", 3.0, "b_minus_a")]
    fa = spark.createDataFrame([("o1",), ("o1",), ("o2",)], "id string")
    fb = spark.createDataFrame([("o1",), ("o2",), (None,)], "id string")
    assert _rows(checks.check_same_frequencies(fa, "id", fb, "id")) == [("o1", 1, "b"), ("o1", 2, "a")]


def test_range_expression_and_not_empty(spark):
    df = spark.createDataFrame([(0, 5), (1, 1), (50, None), (51, 2), (None, 3)], "q int, r int")
    assert _rows(checks.check_range(df, "q", 1, 50)) == [(0, 5), (51, 2)]
    assert _rows(checks.check_range(df, "q", 1, 50, inclusive=False)) == [(0, 5), (1, 1), (50, None), (51, 2)]
    assert _rows(checks.check_range(df, "q", None, 10)) == [(50, None), (51, 2)]
    assert _rows(checks.check_expression(df, F.col("r") <= F.col("q"))) == [(0, 5)]
    names = spark.createDataFrame([("c1", " "), ("c2", ""), ("c3", None), ("c4", "x")], "id string, n string")
    assert _rows(checks.check_not_empty(names, "n", trim=True)) == [("c1", " "), ("c2", "")]
    assert _rows(checks.check_not_empty(names, "n", trim=False)) == [("c2", "")]
