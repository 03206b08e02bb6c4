"""Find benchmark items inside training documents: rare word n-grams seed candidates, local alignment scores them.

The n-grams of the test items are set in a bitmap of a fixed size, which
goes to every task. Documents are read once; only stretches around n-grams that
pass the bitmap leave the task. They meet the items in a join on the n-gram, and a
Smith-Waterman alignment over words decides. It tolerates replaced, missing and
added words, so an edited or paraphrased copy still scores.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.session import reliable_checkpoint
from .tokens import run_hashes, word_blocks

BITMAP_BITS = 24


def align(window: list[str], item: list[str]) -> tuple[float, int]:
    """Best local alignment of ``item`` in ``window``: its score over the item's length, and the word after its end.

    A matching word counts 1; a replaced, missing or added one costs 1.
    """
    codes: dict[str, int] = {}
    a = np.array([codes.setdefault(w, len(codes)) for w in window], np.int64)
    b = [codes.setdefault(w, len(codes)) for w in item]
    steps = np.arange(len(a) + 1)
    above, best, end = np.zeros(len(a) + 1, np.int64), 0, 0
    for code in b:
        row = np.maximum(above - 1, 0)
        row[1:] = np.maximum(row[1:], above[:-1] + np.where(a == code, 1, -1))
        above = np.maximum.accumulate(row + steps) - steps
        top = int(above.argmax())
        if above[top] > best:
            best, end = int(above[top]), top
    return best / max(1, len(item)), end


def _ngram_rows(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for row, words, counts in word_blocks(b.column(1)):
                runs, at = run_hashes(words, counts, width)
                whole = counts[at] >= width
                ids = b.column(0).take(pa.array(row + at[whole]))
                place = np.arange(len(at)) - np.searchsorted(at, at)
                yield pa.RecordBatch.from_arrays([ids, pa.array(runs[whole].view(np.int64)), pa.array(place[whole]),
                                                  pa.array(counts[at[whole]].astype(np.int64))], ["item_id", "seed", "place", "n_words"])
    return run


def _stretch_rows(width: int, bitmap, reach: int):
    """Stretches of a document around seeds, with ``reach`` more words on either side, as (id, at, seeds, words)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(np.frombuffer(bitmap.value, np.uint8), bitorder="little").astype(bool)
        low = np.uint64((1 << BITMAP_BITS) - 1)
        for b in batches:
            out: list[tuple] = []
            for row, words, counts in word_blocks(b.column(1)):
                runs, at = run_hashes(words, counts, width)
                found = np.flatnonzero(bits[(runs & low).astype(np.int64)])
                found = found[bits[((runs[found] >> np.uint64(32)) & low).astype(np.int64)]]
                first = np.searchsorted(at, np.arange(len(counts)))
                for r in np.unique(at[found]):
                    if counts[r] < width:
                        continue
                    mine = found[at[found] == r]
                    place = mine - first[r]
                    text = b.column(1)[row + int(r)].as_py().encode("utf-8", "replace").lower().split()
                    for part in np.split(np.arange(len(mine)), np.flatnonzero(np.diff(place) > reach) + 1):
                        start = max(0, int(place[part[0]]) - reach)
                        stop = int(place[part[-1]]) + width + reach
                        out.append((b.column(0)[row + int(r)].as_py(), start, np.unique(runs[mine[part]]).view(np.int64).tolist(),
                                    b" ".join(text[start:stop]).decode("utf-8", "replace")))
            cols = list(zip(*out, strict=True)) if out else [[], [], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(cols[0], pa.int64()), pa.array(cols[1], pa.int64()),
                                              pa.array(cols[2], pa.list_(pa.int64())), pa.array(cols[3], pa.string())],
                                             ["id", "at", "seeds", "words"])
    return run


def _scored_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        pairs = zip(b.column(3).to_pylist(), b.column(4).to_pylist(), strict=True)
        scores = [align(w.split(" "), i.encode("utf-8", "replace").lower().decode("utf-8", "replace").split()) for w, i in pairs]
        ends = [at + end for at, (_, end) in zip(b.column(1).to_pylist(), scores, strict=True)]
        yield pa.RecordBatch.from_arrays([b.column(0), b.column(2), pa.array([s for s, _ in scores], pa.float64()),
                                          pa.array(ends, pa.int64())], ["id", "item_id", "score", "end_word"])


def find_benchmark_copies(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text: str = "text",
                          item_id: str = "item_id", item_text: str = "text", width: int = 4, max_items: int = 5,
                          min_score: float = 0.5) -> DataFrame:
    """One row per document and benchmark item it holds: ``id_col``, ``item_id``, ``score`` (up to 1) and ``end_word``.

    Seeds are all ``width``-word n-grams that at most ``max_items`` test items
    share. Of the more common ones, the rarest among every ``width`` neighbours is
    a seed too, however many items share it. So each run of ``2 * width - 1``
    copied words has a seed, also in passages that many items share, while
    phrases with which many items merely open do not pair them all with every
    text. Null and empty texts, and items under ``width`` words, match nothing. Repeated rows of one
    id count once. An empty table on either side gives no rows.
    """
    spark = docs.sparkSession
    tests = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("item")).where("item is not null").distinct()
    grams = reliable_checkpoint(tests.mapInArrow(_ngram_rows(width), "item_id long, seed long, place long, n_words long"))
    spread = grams.join(grams.groupBy("seed").agg(F.count_distinct("item_id").alias("shared")), "seed")
    by_place = Window.partitionBy("item_id", "n_words").orderBy("place")
    rarest = F.min(F.struct("shared", "place", "seed")).over(by_place.rowsBetween(1 - width, 0))
    whole = (F.col("place") >= width - 1) | F.lead("place").over(by_place).isNull()
    chosen = spread.where(F.col("shared") <= max_items).select("seed", "item_id").unionByName(
        spread.select("item_id", F.when(whole, rarest["seed"]).alias("seed")).where("seed is not null")).distinct()
    # All n-grams of a shared passage belong to the same items. Such a group meets a document once, not once per n-gram.
    owners = chosen.groupBy("seed").agg(F.bit_xor(F.xxhash64("item_id")).alias("_mark"), F.count(F.lit(1)).alias("_size"))
    seeds = reliable_checkpoint(owners.select("seed", F.xxhash64("_mark", "_size").alias("group")))
    groups = reliable_checkpoint(chosen.join(seeds, "seed").select("group", "item_id").distinct())
    low = (1 << BITMAP_BITS) - 1
    bit = seeds.select(F.explode(F.array(F.col("seed").bitwiseAND(F.lit(low)),
                                         F.shiftrightunsigned("seed", 32).bitwiseAND(F.lit(low)))).alias("bit")) \
        .select((F.col("bit") + 1).alias("bit"))  # the bitmap functions count from 1
    pages = bit.groupBy(F.bitmap_bucket_number("bit").alias("page")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    bitmap = bytearray(1 << (BITMAP_BITS - 3))
    for page in pages.toLocalIterator():  # at most 512 pages of 4 KB, whatever the benchmark's size
        bitmap[(page["page"] - 1) * 4096:page["page"] * 4096] = page["bits"]
    reach = tests.agg(F.max(F.size(F.split("item", r"\s+")))).first()[0] or 0
    stretches = reliable_checkpoint(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(
        _stretch_rows(width, spark.sparkContext.broadcast(bytes(bitmap)), reach), "id long, at long, seeds array<long>, words string"))
    # The seeds travel without the words around them, which only the few resulting pairs need.
    stretches = stretches.withColumn("_w", F.xxhash64("words"))
    met = stretches.select("id", "at", "_w", F.explode("seeds").alias("seed")).join(seeds, "seed").select("id", "at", "_w", "group").distinct() \
        .join(groups, "group").select("id", "at", "_w", "item_id").distinct()
    pairs = met.join(stretches.select("id", "at", "_w", "words").distinct(), ["id", "at", "_w"])
    scored = pairs.join(tests, "item_id").select("id", "at", "item_id", "words", "item") \
        .mapInArrow(_scored_rows, "id long, item_id long, score double, end_word long")
    return (scored.where(F.col("score") >= min_score).groupBy("id", "item_id")
            .agg(F.max(F.struct("score", "end_word")).alias("best"))
            .select(F.col("id").alias(id_col), "item_id", "best.score", "best.end_word"))


def without_benchmark_copies(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", broadcast_ids: int = 500_000,
                             **options) -> DataFrame:
    """The documents that hold no benchmark item. Matched ids are few, so they are broadcast up to a checked number."""
    found = reliable_checkpoint(find_benchmark_copies(docs, items, id_col, **options).select(id_col).distinct())
    few = found.limit(broadcast_ids + 1).count() <= broadcast_ids
    return docs.join(F.broadcast(found) if few else found, id_col, "left_anti")
