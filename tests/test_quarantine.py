"""Sorting out feeds: accepted and rejected rows add up, and accepted tables pass the declared tests."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from dashcart.operators import checks, quarantine
from dashcart.plans import jobs
from dashcart.sources import io
from dashcart.sources.raw import read_raw
from dashcart.sources.schemas import RAW_TABLES


@pytest.mark.parametrize("sub", ["sf0.001", "odd"])
def test_sorted_feeds_add_up_and_accepted_tables_are_sound(spark, data_dir, scratch, sub):
    folder = os.path.join(data_dir, sub)
    jobs.quarantine_feeds(spark, os.path.join(data_dir, "sf0.001"), scratch)
    counts = {r["table_name"]: r for r in jobs.quarantine_feeds(spark, folder, scratch).collect()}
    for name in RAW_TABLES:
        accepted, rejected = spark.table(f"accepted.{name}"), spark.table(f"rejected.{name}")
        key = accepted.columns[0]
        assert checks.check_unique(accepted, key).count() == 0
        assert all(checks.check_not_null(accepted, c).count() == 0 for c in [key, *io.REQUIRED_VALUES.get(name, [])])
        both = Counter(map(tuple, accepted.collect())) + Counter(map(tuple, rejected.drop("reason").collect()))
        assert both == Counter(map(tuple, read_raw(spark, folder, name).collect()))
        assert (accepted.count(), rejected.count()) == (counts[name]["accepted_rows"], counts[name]["rows_read"] - counts[name]["accepted_rows"])


def test_differing_and_equal_rows_of_one_key(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", None, "x"), ("b", 2, None), ("c", 3, "y"), (None, 4, "y"), ("a", None, "x")]
    got = quarantine.sort_out(spark.createDataFrame(rows, "k string, n int, v string"), "k", ["v"])
    assert Counter((*r[:3], r["reason"]) for r in got.collect()) == Counter({
        ("a", None, "x", None): 1, ("a", None, "x", "repeated key"): 1, ("a", 1, "x", "repeated key"): 2,
        ("b", 2, None, "missing value"): 1, ("c", 3, "y", None): 1, (None, 4, "y", "missing value"): 1})


def test_an_empty_feed_gives_two_empty_tables(spark, data_dir, scratch):
    none = read_raw(spark, os.path.join(data_dir, "sf0.001"), "dark_stores").limit(0)
    assert tuple(io.quarantine_feeds(spark, {"dark_stores": none}, {}, scratch).first()) == ("dark_stores", 0, 0, 0, 0)
    assert spark.table("accepted.dark_stores").count() == spark.table("rejected.dark_stores").count() == 0
