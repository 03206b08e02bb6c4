"""The calendar dimension: one row per day from a start date to a year past ``as_of``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import labels


def dim_date(spark: SparkSession, as_of, start=dt.date(2022, 1, 1)) -> DataFrame:
    """Calendar rows with ISO and fiscal (April-March) parts and rolling-window flags.

    The rolling flags have no upper bound, so future dates are flagged too.
    """
    as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    start = start if isinstance(start, dt.date) else dt.date.fromisoformat(str(start))
    end = as_of + dt.timedelta(days=365)
    days = (end - start).days + 1
    d = F.col("full_date")
    base = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("full_date"))
    month = F.month(d)
    fy_start = F.when(month >= 4, F.year(d)).otherwise(F.year(d) - 1)
    iso_year = F.expr("extract(YEAROFWEEK FROM full_date)")
    a = F.lit(as_of)
    return base.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"), d,
        F.year(d).alias("year"), F.quarter(d).alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        month.alias("month_number"), F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short"), F.weekofyear(d).alias("iso_week_number"),
        F.dayofweek(d).alias("day_of_week"), F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "EEE").alias("day_short"), F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"), F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        fy_start.alias("fiscal_year_start"), F.concat(F.lit("FY"), fy_start.cast("string")).alias("fiscal_year_label"),
        labels.fiscal_quarter(month).alias("fiscal_quarter"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.concat(iso_year.cast("string"), F.lit("-W"), F.lpad(F.weekofyear(d).cast("string"), 2, "0"))
        .alias("year_week"),
        (d == a).alias("is_today"), (d >= F.date_sub(a, 7)).alias("is_last_7d"),
        (d >= F.date_sub(a, 30)).alias("is_last_30d"), (d >= F.date_sub(a, 90)).alias("is_last_90d"))


# Reference SQL (DuckDB) for the calendar from 2022-01-01 to a year past 2026-07-01.
CALENDAR_SQL = """
WITH d AS (SELECT CAST(unnest(generate_series(DATE '2022-01-01', DATE '2027-07-01', INTERVAL 1 DAY)) AS DATE)
           AS full_date)
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter_number,
       'Q' || quarter(full_date) AS quarter_name, CAST(month(full_date) AS INTEGER) AS month_number,
       strftime(full_date, '%B') AS month_name, strftime(full_date, '%b') AS month_short,
       CAST(weekofyear(full_date) AS INTEGER) AS iso_week_number,
       CAST(dayofweek(full_date) + 1 AS INTEGER) AS day_of_week, strftime(full_date, '%A') AS day_name,
       strftime(full_date, '%a') AS day_short, CAST(day(full_date) AS INTEGER) AS day_of_month,
       CAST(dayofyear(full_date) AS INTEGER) AS day_of_year, dayofweek(full_date) IN (0, 6) AS is_weekend,
       CAST(CASE WHEN month(full_date) >= 4 THEN year(full_date) ELSE year(full_date) - 1 END AS INTEGER)
            AS fiscal_year_start,
       'FY' || CASE WHEN month(full_date) >= 4 THEN year(full_date) ELSE year(full_date) - 1 END AS fiscal_year_label,
       CAST(CASE WHEN month(full_date) BETWEEN 4 AND 6 THEN 1 WHEN month(full_date) BETWEEN 7 AND 9 THEN 2
                 WHEN month(full_date) BETWEEN 10 AND 12 THEN 3 ELSE 4 END AS INTEGER) AS fiscal_quarter,
       strftime(full_date, '%Y-%m') AS year_month,
       isoyear(full_date) || '-W' || lpad(CAST(weekofyear(full_date) AS VARCHAR), 2, '0') AS year_week,
       full_date = DATE '2026-07-01' AS is_today, full_date >= DATE '2026-06-24' AS is_last_7d,
       full_date >= DATE '2026-06-01' AS is_last_30d, full_date >= DATE '2026-04-02' AS is_last_90d
FROM d
"""
