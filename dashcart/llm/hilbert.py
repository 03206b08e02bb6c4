"""Order rows along a Hilbert curve through several metadata dimensions and cut the order into equal runs.

Neighbours on the curve are close in every dimension, so each run covers a
small box of (source, language, length) and a reader that filters on any of
them can skip most files by their min/max statistics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.session import reliable_checkpoint
from ..operators.ranking import global_rank


def hilbert_index(axes: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a cell whose coordinates are ``bits``-bit integers.

    Works on the bit-transposed form of the index: fold the quadrants from the
    highest bit down, Gray-code the axes, then interleave their bits.
    """
    n = len(axes)
    start = F.array(*[a.cast("long") for a in axes])
    folds = F.array(*[F.struct(F.lit(1 << b).cast("long").alias("q"), F.lit(i).alias("i"))
                      for b in range(bits - 1, 0, -1) for i in range(n)])

    def fold(x: Column, step: Column) -> Column:
        low, i = step["q"] - 1, step["i"]
        swap = (x[0].bitwiseXOR(F.get(x, i))).bitwiseAND(low)
        upper = F.get(x, i).bitwiseAND(step["q"]) != 0
        return F.transform(x, lambda v, j: F.when(upper, F.when(j == 0, v.bitwiseXOR(low)).otherwise(v))
                           .otherwise(F.when((j == 0) != (j == i), v.bitwiseXOR(swap)).otherwise(v)))

    def coded(x: Column) -> Column:
        gray = []
        for k in range(n):
            gray.append(x[k] if k == 0 else F.aggregate(F.slice(x, 1, k + 1), F.lit(0).cast("long"),
                                                        lambda a, v: a.bitwiseXOR(v)))
        return F.array(*gray)

    def index(x: Column) -> Column:
        flips = F.lit(0).cast("long")
        for b in range(bits - 1, 0, -1):
            flips = flips.bitwiseXOR(F.when(x[n - 1].bitwiseAND(F.lit(1 << b)) != 0, F.lit((1 << b) - 1)).otherwise(F.lit(0)))
        out = F.lit(0).cast("long")
        for b in range(bits):
            for k in range(n):
                bit = F.shiftright(x[k].bitwiseXOR(flips), b).bitwiseAND(F.lit(1))
                out = out.bitwiseOR(F.shiftleft(bit, b * n + (n - 1 - k)))
        return out

    from .columns import let
    return let(let(F.aggregate(folds, start, fold), coded), index)


def _category_cells(rows: DataFrame, columns: list[str], cells: int) -> DataFrame:
    """Order-preserving cell of each distinct value of each category column, spread over 0..cells-1."""
    values = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("dim"), F.coalesce(F.col(c), F.lit("")).alias("value"))
                                             for c in columns])).alias("v")).select("v.*").distinct()
    ranked = global_rank(values, [F.col("dim"), F.col("value")], "_r")
    span = ranked.groupBy("dim").agg(F.min("_r").alias("_first"), F.count(F.lit(1)).alias("_size"))
    return ranked.join(F.broadcast(span), "dim").select(
        "dim", "value", F.floor((F.col("_r") - F.col("_first")) * cells / F.col("_size")).cast("long").alias("cell"))


def shard_by_curve(docs: DataFrame, shards: int, id_col: str = "doc_id", text: str = "text",
                   categories: tuple[str, ...] = ("source", "lang"), bits: int = 6) -> DataFrame:
    """Place every document in one of ``shards`` runs of the curve, with row counts at most one apart.

    Returns ``id_col``, ``size`` (UTF-8 bytes plus 8), ``text_crc32``,
    ``curve`` (index on the curve), ``shard`` and ``slot`` (position in the
    shard, from 0). Null texts count as empty, null categories as ''. Documents
    in one cell follow each other by id. Repeated rows each get a slot. An empty table gives no rows.
    Only these narrow columns are sorted; texts never move.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    thin = docs.select(F.col(id_col), (F.octet_length(whole) + 8).cast("long").alias("size"),
                       F.crc32(whole.cast("binary")).alias("text_crc32"),
                       *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"_{c}") for c in categories])
    thin = reliable_checkpoint(thin)
    names = [f"_{c}" for c in categories]
    cells = _category_cells(thin, names, 1 << bits)
    for c in names:
        own = cells.where(F.col("dim") == c).select(F.col("value").alias(c), F.col("cell").alias(f"{c}_cell"))
        thin = thin.join(own, c, "left")
    length_cell = F.least(F.lit((1 << bits) - 1), F.floor(F.log2(F.col("size")) * 3 - 9)).cast("long")
    curve = hilbert_index([F.col(f"{c}_cell") for c in names] + [length_cell], bits)
    placed = thin.select(id_col, "size", "text_crc32", curve.alias("curve"))
    ranked = global_rank(placed, [F.col("curve"), F.col(id_col), F.col("text_crc32"), F.col("size")], "_r")
    n, r = F.col("_n"), F.col("_r")
    shard = F.floor(r * shards / n)
    shard = F.expr(f"(_r * {shards}) div _n")
    return ranked.select(id_col, "size", "text_crc32", "curve", shard.cast("int").alias("shard"),
                         (r - F.expr(f"((((_r * {shards}) div _n) * _n) + {shards - 1}) div {shards}")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id", text: str = "text", **options) -> None:
    """Write the documents to the new folder ``path``: one Parquet file per shard, in the order of the curve.

    All columns stay, so a reader that filters on source, language or length
    skips the files whose min/max statistics exclude its values. ``shard`` (as a
    folder) and ``slot`` are added, replacing columns with these names.
    """
    key = [F.col("_id"), F.col("_size"), F.col("_crc")]
    whole = F.coalesce(F.col(text), F.lit(""))
    # Repeated rows are numbered on both sides, so that each takes one slot.
    placed = shard_by_curve(docs, shards, id_col, text, **options).select(
        F.col(id_col).alias("_id"), F.col("size").alias("_size"), F.col("text_crc32").alias("_crc"), "shard", "slot") \
        .withColumn("_copy", F.row_number().over(Window.partitionBy(*key).orderBy("shard", "slot")))
    categories = options.get("categories", ("source", "lang"))
    rows = docs.drop("shard", "slot").withColumns({"_id": F.col(id_col), "_size": (F.octet_length(whole) + 8).cast("long"),
                                                   "_crc": F.crc32(whole.cast("binary"))}) \
        .withColumn("_copy", F.row_number().over(Window.partitionBy(*key).orderBy(*categories)))
    same = F.col("d._id").eqNullSafe(F.col("p._id"))
    for c in ("_size", "_crc", "_copy"):
        same = same & (F.col(f"d.{c}") == F.col(f"p.{c}"))
    joined = rows.alias("d").join(placed.alias("p"), same).select("d.*", "p.shard", "p.slot").drop("_id", "_size", "_crc", "_copy")
    joined.repartition(shards, "shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
