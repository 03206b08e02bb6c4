"""Split a feed into rows that are sound and rows to set aside, with the reason."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCEPTED, REJECTED = "accepted", "rejected"
MISSING_VALUE, REPEATED_KEY = "missing value", "repeated key"


def sort_out(feed: DataFrame, key: str, required: list[str]) -> DataFrame:
    """Every row of ``feed`` with ``outcome`` and, if rejected, its ``reason``.

    Rows lacking the key or a required value are rejected. Of the others, one
    row per key is accepted: the one with the smallest values, column by column.

    Rows differ only by their values, so equal rows of a repeated key are counted
    and written out again as often as they came. That needs no row numbers, gives
    the same split whenever a lost task runs again, and merges even a key on a
    third of all rows before anything is shuffled. All other rows stay where they are.
    """
    columns = feed.columns
    lacking = reduce(or_, [F.col(c).isNull() for c in [key, *required]])
    repeated = (feed.where(~lacking).groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
                .where(F.col("_rows") > 1).select("_key"))
    again = F.col(key) == F.col("_key")
    once = feed.join(repeated, again & ~lacking, "left_anti").select(
        *columns, F.when(lacking, REJECTED).otherwise(ACCEPTED).alias("outcome"), F.when(lacking, MISSING_VALUE).alias("reason"))

    distinct = feed.where(~lacking).join(repeated, again, "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    row = F.struct(*columns)
    least = distinct.groupBy(F.col(key).alias("_key")).agg(F.min(row).alias("_least"))
    copies = (distinct.join(least, again).withColumn("_kept", row.eqNullSafe(F.col("_least")))
              .select(*columns, "_kept", F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("_copy")))
    stays = F.col("_kept") & (F.col("_copy") == 1)
    return once.unionByName(copies.select(
        *columns, F.when(stays, ACCEPTED).otherwise(REJECTED).alias("outcome"), F.when(~stays, REPEATED_KEY).alias("reason")))
