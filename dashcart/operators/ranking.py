"""Global ranks, quintiles and exact quantiles without a single-partition window.

An unpartitioned ``Window.orderBy`` moves the whole table into one task. Here
the table is range-partitioned and sorted across all tasks, each row gets its
position inside its partition from ``monotonically_increasing_id`` (upper bits:
partition index, lower bits: row number), and the per-partition row counts,
one small row per partition, become offsets joined back by broadcast. The
numbered table is checkpointed first, because range bounds are sampled and a
recomputation must not see different partitions than the counts did.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.session import reliable_checkpoint

_ROW_BITS = 33


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "_rank") -> DataFrame:
    """Number rows 0..n-1 in a total ``order`` across the cluster; ``_n`` holds the row count.

    The order must be total (end with a unique key) for the numbering to be
    deterministic. The offsets table has one row per partition, so its
    broadcast is bounded by the partition count.
    """
    numbered = reliable_checkpoint(df.repartitionByRange(*order).sortWithinPartitions(*order)
                                   .withColumn("_mid", F.monotonically_increasing_id()))
    mask = (1 << _ROW_BITS) - 1
    numbered = numbered.withColumn("_pid", F.shiftright("_mid", _ROW_BITS)) \
        .withColumn("_pos", F.col("_mid").bitwiseAND(F.lit(mask)))
    sizes = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_pid", (F.sum("_size").over(Window.orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_offset"), F.sum("_size").over(Window.partitionBy()).alias("_n"))
    ranked = (numbered.join(F.broadcast(offsets), "_pid", "left")
              .withColumn(rank_col, F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos"))
              .drop("_mid", "_pid", "_pos", "_offset"))
    return ranked


def ntile_from_rank(rank: Column, n: Column, tiles: int) -> Column:
    """SQL ``NTILE(tiles)`` from a 0-based rank and the row count: the first n mod tiles tiles get one more row."""
    q = F.floor(n / tiles)
    m = n - q * tiles
    big = m * (q + 1)
    return (F.when(rank < big, F.floor(rank / (q + 1)) + 1)
            .otherwise(m + F.floor(F.try_divide(rank - big, q)) + 1)).cast("int")


def add_ntile(df: DataFrame, order: list[Column], name: str, tiles: int = 5) -> DataFrame:
    """Append ``name`` = NTILE(tiles) over the total ``order``, computed without a global window."""
    ranked = global_rank(df, order, "_r")
    return ranked.withColumn(name, ntile_from_rank(F.col("_r"), F.col("_n"), tiles)).drop("_r", "_n")


def exact_quantiles(df: DataFrame, col: str, probs: list[float], tie_key: str) -> DataFrame:
    """One row with ``q0, q1, ...``: linearly interpolated quantiles at position p * (n - 1).

    Only the (at most two per probability) rows at the needed ranks are fetched
    after a distributed sort; nothing collects the column into one task.
    """
    values = df.where(F.col(col).isNotNull()).select(col, tie_key)
    picked = global_rank(values, [F.col(col), F.col(tie_key)], "_r")
    pos = [F.lit(p) * (F.col("_n") - 1) for p in probs]
    cond = None
    for p in pos:
        c = (F.col("_r") == F.floor(p)) | (F.col("_r") == F.ceil(p))
        cond = c if cond is None else cond | c
    rows = picked.where(cond)
    aggs = []
    for i, p in enumerate(pos):
        lo = F.max(F.when(F.col("_r") == F.floor(p), F.col(col)))
        hi = F.max(F.when(F.col("_r") == F.ceil(p), F.col(col)))
        frac = F.first(p - F.floor(p))
        aggs.append((lo + (hi - lo) * frac).alias(f"q{i}"))
    return rows.agg(*aggs)
