"""Near-duplicate documents: SuperMinHash signatures, banding, verification on full shingle sets, and grouping.

Documents with equal shingle sets are first reduced to one representative, so
thousands of exact copies cost one signature and no pairs. Representatives
whose signatures agree on a whole band meet in a bucket. A bucket of m members
does not give m * m pairs: each member is paired with the bucket's smallest id
only. Verified links are joined into components. Documents in buckets that
still hold several components get two sketches: 1024 signature bits, and the
parity of their shingles over 1024 cells. The cells in which two parities differ
never outnumber the shingles that only one text has, so texts beyond that bound
cannot be similar enough. Pairs across components go on only if both sketches
are close, so the many texts just under the threshold are not compared in full.
A pair inside one component could not change the result.

With 48 bands of 5 rows a pair at the threshold of 0.75 misses every band with
a chance of 2 in a million, and more similar pairs far less often.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.session import reliable_checkpoint
from .tokens import distinct_runs, mix, word_blocks

_STEP = np.uint64(0x9E3779B97F4A7C15)


def signature_slots(wanted: int) -> int:
    """The least prime that is not under ``wanted``; a prime lets one multiplication order the slots."""
    n = max(2, wanted)
    while any(n % d == 0 for d in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def superminhash(items: np.ndarray, sizes: np.ndarray, slots: int) -> np.ndarray:
    """SuperMinHash signatures of several sets of 64-bit hashes, one row of ``slots`` values per set.

    ``items`` holds the sets one after the other, ``sizes`` their lengths, and
    ``slots`` is prime. Every item visits the slots in a random order of its
    own (an affine walk modulo the prime) and offers j plus a uniform fraction
    at its j-th visit; a slot keeps the least offer. All sets take visit j
    together. A set whose slots all hold less than j + 1 is finished, as later
    offers cannot change it: large sets stop after a visit or two.
    """
    sig = np.full((len(sizes), slots), np.inf)
    flat = sig.reshape(-1)
    row = np.repeat(np.arange(len(sizes)), sizes)
    seed = mix(items ^ _STEP)
    base = row * slots
    slot = ((seed >> np.uint64(32)) % np.uint64(slots)).astype(np.int64)
    stride = ((seed & np.uint64(0xFFFFFFFF)) % np.uint64(slots - 1)).astype(np.int64) + 1
    for j in range(slots):
        if not len(items):
            break
        with np.errstate(over="ignore"):
            draw = mix(items + np.uint64(j) * _STEP) >> np.uint64(11)
        np.minimum.at(flat, base + slot, j + draw * (1.0 / (1 << 53)))
        open_sets = sig.max(axis=1) >= j + 1
        going = open_sets[row]
        if not going.all():
            items, row, base, slot, stride = items[going], row[going], base[going], slot[going], stride[going]
        slot = slot + stride
        slot[slot >= slots] -= slots
    return sig


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted distinct shingle hashes of some rows after each other, and the size of each row's set."""
    for _, words, counts in word_blocks(texts):
        yield distinct_runs(words, counts, width)


def _signed_rows(width: int, bands: int, rows: int):
    """Size and 128-bit digest (two sums over mixed hashes) of each row's shingle set, and the key of every band."""
    names = ["id", "size", "set_a", "set_b", "keys"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = signature_slots(bands * rows)
        for b in batches:
            at = 0
            for items, n in _shingle_sets(b.column(1), width):
                ends = np.concatenate([[0], np.cumsum(n)])
                sig = superminhash(items, n, slots)[:, :bands * rows].copy().view(np.uint64).reshape(len(n), bands, rows)
                key = np.tile(np.arange(bands, dtype=np.uint64), (len(n), 1))
                digests = []
                with np.errstate(over="ignore"):
                    for k in range(rows):
                        key = mix(key * _STEP + sig[:, :, k])
                    for salt in (np.uint64(0), _STEP):
                        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(items ^ salt), dtype=np.uint64)])
                        digests.append(pa.array((total[ends[1:]] - total[ends[:-1]]).view(np.int64)))
                offsets = pa.array(np.arange(len(n) + 1, dtype=np.int32) * bands)
                keys = pa.ListArray.from_arrays(offsets, pa.array(key.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays([b.column(0).slice(at, len(n)), pa.array(n), *digests, keys], names)
                at += len(n)
    return run


def _sketch_rows(width: int, longs: int):
    """Set size, one bit per slot of a longer signature (``s``) and shingle parity per cell (``p``), packed into ``longs`` integers each."""
    bits = 64 * longs
    names = ["id", "n", *[f"s{i}" for i in range(longs)], *[f"p{i}" for i in range(longs)]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = signature_slots(bits)
        for b in batches:
            at = 0
            for items, n in _shingle_sets(b.column(1), width):
                sig = superminhash(items, n, slots)[:, :bits].copy().view(np.uint64)
                cell = np.repeat(np.arange(len(n)) * bits, n) + (mix(items) % np.uint64(bits)).astype(np.int64)
                parity = np.bincount(cell, minlength=len(n) * bits).reshape(len(n), bits) & 1
                both = np.hstack([(mix(sig) & np.uint64(1)).astype(np.uint8), parity.astype(np.uint8)])
                packed = np.packbits(both, axis=1).view(np.int64)
                yield pa.RecordBatch.from_arrays([b.column(0).slice(at, len(n)), pa.array(n),
                                                  *[pa.array(packed[:, i].copy()) for i in range(2 * longs)]], names)
                at += len(n)
    return run


def most_apart(percent: int, bits: int, deviations: float = 5.0) -> int:
    """Differing sketch bits up to which a pair at the threshold is still let through, five standard deviations out."""
    p = (1 - percent / 100) / 2
    return math.ceil(bits * p + deviations * math.sqrt(bits * p * (1 - p)))


def _verify_rows(width: int, percent: int):
    """Keep the pairs whose full sets overlap enough; rows come as (a, b, text_a, text_b)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, own = None, None
        for b in batches:
            keep, row = [], 0
            for items, n in _shingle_sets(b.column(3), width):
                for other in np.split(items, np.cumsum(n)[:-1]):
                    text = b.column(2)[row].as_py()
                    if own is None or text != last:
                        last, own = text, next(_shingle_sets(pa.array([text], pa.string()), width))[0]
                    shared = len(np.intersect1d(own, other, assume_unique=True))
                    keep.append(100 * shared >= percent * (len(own) + len(other) - shared))
                    row += 1
            yield b.select([0, 1]).filter(pa.array(keep, pa.bool_()))
    return run


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """Smallest reachable id for every id in ``links`` (a, b): columns ``id`` and ``component``.

    Distributed union-find by alternating star contractions: every node points
    its larger neighbours, then its smaller ones, to the least id it knows. The
    links end as stars around the least id of each component, after a number of
    rounds that grows with the logarithm of the component size.
    """
    edges = reliable_checkpoint(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    for _ in range(max_rounds):
        both = edges.select("u", "v").union(edges.select(F.col("v"), F.col("u")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(least, "u")
        small = joined.select(F.col("v").alias("u"), F.col("m").alias("v")).union(joined.select("u", F.col("m").alias("v")))
        edges = reliable_checkpoint(small.where("u <> v").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")) \
        .union(edges.select(F.col("v"), F.col("v"))).distinct()


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text", percent: int = 75, width: int = 5,
                          bands: int = 48, rows: int = 5, sketch_longs: int = 16) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id`` (least id of its group) and ``kept``.

    Two documents are linked when their sets of distinct ``width``-word
    shingles share at least ``percent`` % of their union. A text with fewer words is
    one shingle. Null, empty and blank texts have no shingles and link with
    nothing. Rows that repeat one id stay, with the group of that id. A null id
    is never linked. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    signed = reliable_checkpoint(texts.mapInArrow(_signed_rows(width, bands, rows),
                                                  "id long, size long, set_a long, set_b long, keys array<long>"))
    sets = signed.drop("keys")
    same_set = ["set_a", "set_b", "size"]
    classes = reliable_checkpoint(sets.where("size > 0 and id is not null").groupBy(*same_set).agg(F.min("id").alias("id")))
    members = reliable_checkpoint(signed.join(classes, ["id", *same_set], "left_semi")
                                  .select("id", F.explode("keys").alias("key")).distinct())
    crowded = members.groupBy("key").agg(F.min("id").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = reliable_checkpoint(crowded.join(members, "key").select("key", "a", "id"))
    stars = crowded.where("id <> a").select("a", F.col("id").alias("b")).distinct()
    links = _verified(stars, texts, width, percent)
    placed = crowded.join(connected_components(links), "id", "left").select("key", "id", F.coalesce("component", "id").alias("group"))
    mixed = placed.groupBy("key").agg(F.min("group").alias("lo"), F.max("group").alias("hi")).where("lo <> hi").select("key")
    left = placed.join(mixed, "key")
    signature, parity = [f"s{i}" for i in range(sketch_longs)], [f"p{i}" for i in range(sketch_longs)]
    longs = ["n", *signature, *parity]
    sketches = _only(texts, left.select("id").distinct()).mapInArrow(
        _sketch_rows(width, sketch_longs), "id long, " + ", ".join(f"{c} long" for c in longs))
    left = reliable_checkpoint(left.join(sketches, "id"))
    one = left.select("key", F.col("id").alias("a"), F.col("group").alias("g"), *[F.col(c).alias(f"a_{c}") for c in longs])
    two = left.select("key", F.col("id").alias("b"), F.col("group").alias("h"), *[F.col(c).alias(f"b_{c}") for c in longs])

    def apart(columns: list[str]) -> Column:
        return reduce(add, [F.bit_count(F.col(f"a_{c}").bitwiseXOR(F.col(f"b_{c}"))) for c in columns])

    # Similar enough sets differ in at most this share of their joint size.
    possible = apart(parity) * (100 + percent) <= (F.col("a_n") + F.col("b_n")) * (100 - percent)
    across = (one.join(two, (one["key"] == two["key"]) & (F.col("g") < F.col("h")) & possible
                       & (apart(signature) <= most_apart(percent, 64 * sketch_longs)))
              .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
              .join(stars, ["a", "b"], "left_anti"))
    copies = sets.join(classes.withColumnRenamed("id", "rep"), same_set).where("id <> rep") \
        .select(F.col("rep").alias("a"), F.col("id").alias("b"))
    final = connected_components(links.union(_verified(across, texts, width, percent)).union(copies))
    return (sets.join(final, "id", "left").withColumn("component_id", F.coalesce("component", "id"))
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))


def _few(ids: DataFrame, broadcast_ids: int = 500_000) -> DataFrame:
    """``ids`` marked for broadcast if there are at most ``broadcast_ids``; otherwise a join with them shuffles."""
    return F.broadcast(ids) if ids.limit(broadcast_ids + 1).count() <= broadcast_ids else ids


def _only(texts: DataFrame, ids: DataFrame) -> DataFrame:
    return texts.join(_few(ids), "id", "left_semi")


def _verified(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough, checkpointed; only texts of a pair are shuffled."""
    pairs = reliable_checkpoint(pairs)
    needed = _only(texts, pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    full = (pairs.join(needed.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .join(needed.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a"))
    return reliable_checkpoint(full.select("a", "b", "text_a", "text_b").mapInArrow(_verify_rows(width, percent), "a long, b long"))


def keep_one_per_group(docs: DataFrame, id_col: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents with the least id of their near-duplicate group, one row per id, with all their columns.

    Documents without words, or without an id, all stay. Only the ids to drop are joined to the texts.
    """
    groups = reliable_checkpoint(group_near_duplicates(docs, id_col, text, **options).where(F.col(id_col).isNotNull())
                                 .groupBy(F.col(id_col).alias("_near_id")).agg(F.min("kept").alias("kept"), F.count(F.lit(1)).alias("n")))
    rest = docs.join(_few(groups.where("not kept").select("_near_id")), F.col(id_col) == F.col("_near_id"), "left_anti")
    repeated = groups.where("kept and n > 1").select("_near_id")
    if repeated.isEmpty():
        return rest
    repeated = _few(repeated)
    return rest.join(repeated, F.col(id_col) == F.col("_near_id"), "left_anti").unionByName(
        rest.join(repeated, F.col(id_col) == F.col("_near_id"), "left_semi").dropDuplicates([id_col]))
