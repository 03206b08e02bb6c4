"""Loads and checks on feeds with faults: bad values, reordered columns, line breaks, a missing table."""

from __future__ import annotations

import os

import pytest
from dashcart.plans import jobs
from dashcart.sources.io import export_tables_csv, read_csv
from dashcart.sources.raw import read_raw_csv

HEADER = "spend_id,date,channel,is_promo_day,spend_inr,impressions,clicks,app_installs"


def write(folder: str, *lines: str) -> str:
    with open(os.path.join(folder, "marketing_spend.csv"), "w", encoding="utf-8") as out:
        out.write("\n".join(lines) + "\n")
    return folder


def test_csv_columns_are_matched_by_name(spark, scratch):
    swapped = HEADER.replace("date,channel", "channel,date")
    row = read_raw_csv(spark, write(scratch, swapped, 'MS1,"a\nb",2024-01-02,true,5.00,1,2,3'), "marketing_spend").first()
    assert (str(row["date"]), row["channel"], row["clicks"]) == ("2024-01-02", "a\nb", 2)


def test_a_bad_number_fails_the_read(spark, scratch):
    with pytest.raises(Exception, match="(?i)malformed"):
        read_raw_csv(spark, write(scratch, HEADER, "MS1,2024-01-02,a,true,many,1,2,3"), "marketing_spend").collect()


def test_exports_count_texts_with_line_breaks_once(spark, scratch):
    df = spark.createDataFrame([("a\nb",), ("c",)], "note string")
    assert export_tables_csv(spark, {"notes": df}, scratch).first()["rows"] == 2
    assert {r[0] for r in read_csv(spark, os.path.join(scratch, "notes.csv"), df.schema).collect()} == {"a\nb", "c"}


def test_missing_feeds_are_reported_as_errors(spark, scratch):
    rows = {r["table_name"]: r for r in jobs.table_health(spark, scratch).collect()}
    assert len(rows) == 6 and all((r["status"], r["total_rows"], r["null_pct"]) == ("error", 0, 100.0) for r in rows.values())
    assert jobs.health_summary(spark, scratch).first()["overall_status"] == "error"
