"""Draw the documents that resemble a target corpus: importance resampling over hashed n-grams.

Every document is scanned once in its normalised form (lower-case words joined
by single spaces), keeping the running CRC-32 at each word border. The checksum
of any n-gram then follows from the two prefixes around it: the earlier one is
carried over the n-gram's length, which is a linear map over GF(2), and
cancelled. So longer n-grams cost no further scan of their characters.

A bucket of n-grams gains weight if the target holds it more often than the
corpus does. Adding Gumbel noise to a document's mean gain and keeping the
highest scores samples without replacement in proportion to the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.session import reliable_checkpoint
from .columns import byte_texts

_ONES = 0xFFFFFFFF
# Letters, digits and everything outside ASCII stay; any other byte parts words.
_TO_WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _apply(tables: np.ndarray, crc: np.ndarray) -> np.ndarray:
    return tables[0][crc & 255] ^ tables[1][crc >> 8 & 255] ^ tables[2][crc >> 16 & 255] ^ tables[3][crc >> 24]


@cache
def _shift_tables(length: int) -> np.ndarray:
    """What ``length`` zero bytes do to a checksum: one table of 256 entries for each of its four bytes."""
    places = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32))[:, None]
    if length == 0:
        return places
    if length == 1:
        return np.array([[crc32(b"\0", int(v) ^ _ONES) ^ _ONES for v in row] for row in places], np.uint32)
    return _apply(_shift_tables(length // 2), _shift_tables(length - length // 2))


@cache
def _short_shifts() -> np.ndarray:
    """The tables of all lengths under 64, one after the other."""
    return np.stack([_shift_tables(n) for n in range(64)]).reshape(-1)


def shifted(crc: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Carry each checksum over ``length`` further bytes: up to 63 in one step, the rest by powers of two."""
    short, at = _short_shifts(), (length & 63) << 10
    out = short[at + (crc & 255)]
    for k in (1, 2, 3):
        out ^= short[at + (k << 8) + (crc >> 8 * k & 255)]
    power = 6
    while len(out) and int(length.max()) >> power:
        on = np.flatnonzero(length >> power & 1)
        out[on] = _apply(_shift_tables(1 << power), out[on])
        power += 1
    return out


def ngram_checksums(texts: list[bytes], longest: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n up to ``longest``: the text index and the CRC-32 of every run of n words, its words joined by one space.

    The running checksum goes on from text to text; as every n-gram cancels the prefix before it, that changes nothing.
    """
    words = [t.lower().translate(_TO_WORDS).split() for t in texts]
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    flat = [w for text in words for w in text]
    size = np.fromiter(map(len, flat), np.int64, len(flat))
    ends = np.fromiter(accumulate(flat, lambda crc, word: crc32(word, crc32(b" ", crc)), initial=0), np.uint32, len(flat) + 1)
    starts = _apply(_shift_tables(1), ends[:-1]) ^ np.uint32(crc32(b" "))
    upto = np.concatenate([[0], np.cumsum(size + 1)])
    for n in range(1, longest + 1):
        first = np.flatnonzero(owner[:len(flat) - n + 1] == owner[n - 1:]) if len(flat) >= n else np.zeros(0, np.int64)
        length = upto[first + n] - upto[first] - 1
        yield owner[first], ends[first + n] ^ shifted(starts[first], length)


def bucket_counts(texts: DataFrame, buckets: int, longest: int = 1, text: str = "text") -> np.ndarray:
    """How many n-grams of all rows fall into each bucket. Tasks send one histogram each, the driver gets one row a bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for b in batches:
            for _, part in byte_texts(b.column(0)):
                for _, crc in ngram_checksums(part, longest):
                    total += np.bincount(crc % buckets, minlength=buckets)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    rows = texts.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(buckets, np.int64)
    for r in rows:
        out[r["bucket"]] = r["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed share in the target to its share in the corpus, rounded down."""
    s, t, buckets = corpus.astype(float), target.astype(float), len(corpus)
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, longest: int = 1, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``id_col``, ``n_words``, ``n_features`` and ``weight``, the mean gain of its n-grams, rounded down (none: 0)."""
    names = ["id", "n_words", "n_features", "weight"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at, part in byte_texts(b.column(1)):
                count, total, words = np.zeros((3, len(part)), np.int64)
                for n, (owner, crc) in enumerate(ngram_checksums(part, longest), 1):
                    found = np.bincount(owner, minlength=len(part))
                    words = found if n == 1 else words
                    count += found
                    # Whole numbers far below 2**53, so the sums in doubles are exact.
                    total += np.bincount(owner, gains[crc % len(gains)], len(part)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [b.column(0).slice(at, len(part)), pa.array(words), pa.array(count), pa.array(total // np.maximum(count, 1))], names)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(run, f"id {kind}, n_words long, n_features long, weight long") \
        .withColumnRenamed("id", id_col)


def gumbel_noise(key: Column, seed: int) -> Column:
    """Thousandths of a Gumbel variate that depends on the seed and the row's key alone, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256)
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.log(-F.log((h + 0.5) / F.lit(4294967296.0))))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000, longest: int = 1,
             seed: int = 2024, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, likelier the more they resemble ``target``.

    Returns every document with ``n_features``, ``weight``, ``score`` and, if
    drawn, its ``rank`` from 1; equal scores go by id. Null and empty texts
    have weight 0 and are never drawn; a null id counts as an empty one.
    Repeated rows take part one by one. Other columns are not read.

    Scores are whole thousandths, so there are at most some ten thousand
    different ones. Counting documents per score gives each score its first
    rank, and the noise spreads the documents so thinly (under 1 in 2,000 per
    score) that numbering within one score stays small.
    """
    gains = bucket_gains(bucket_counts(docs, buckets, longest, text), bucket_counts(target, buckets, longest, text))
    weighed = weigh_documents(docs, gains, longest, id_col, text)
    scored = reliable_checkpoint(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col(id_col), seed)))
    fits = F.col("n_words") >= min_words
    levels = scored.where(fits).groupBy("score").count().orderBy(F.desc("score")).collect()
    quota = sum(r["count"] for r in levels) * percent // 100
    before = [0, *accumulate(r["count"] for r in levels)]
    first = [(r["score"], b) for r, b in zip(levels, before) if b < quota]
    result = [id_col, "n_features", "weight", "score"]
    if not first:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    starts = docs.sparkSession.createDataFrame(first, "score long, _before long")
    within = F.row_number().over(Window.partitionBy("score").orderBy(id_col))
    drawn = scored.where(fits & (F.col("score") >= first[-1][0])).join(F.broadcast(starts), "score") \
        .withColumn("rank", F.col("_before") + within)
    rest = scored.where(~fits | (F.col("score") < first[-1][0])).withColumn("rank", F.lit(None).cast("long"))
    return drawn.select(*result, F.when(F.col("rank") <= quota, F.col("rank")).alias("rank")).union(rest.select(*result, "rank"))
