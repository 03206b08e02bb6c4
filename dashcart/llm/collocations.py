"""Phrases whose words belong together, per language, with exact counts over the whole corpus.

Tasks count phrases in a trie of word ids (``phrase_trie``) and send its
subtrees as ordered runs, which Spark merges per leading word pair. Words and
pairs come first. A longer phrase can only be frequent if all pairs in it are,
so the second pass over the texts counts phrases of three and four words where
a bitmap marks every pair as frequent. The bitmap has a fixed size: in a huge
corpus it lets more phrases through, but never loses one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import islice
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.session import reliable_checkpoint
from .columns import byte_texts
from .phrase_trie import MOST_WORDS, WORD_BITS, PhraseTrie

UNKNOWN = "und"
LONGEST = 4
_BITMAP_BITS = 1 << 26
_LANG, _FIRST, _SECOND = 3, 40503, 62089
# Sentence marks and line ends all become a full stop, which then stands alone as a border.
_BORDERS = bytes.maketrans(b",;:!?\x0a\x0b\x0c\x0d", b"." * 9)


def _pair_place(lang, first, second):
    """Place of a word pair in the bitmap, from the checksums of its language and words."""
    return (lang * _LANG + first * _FIRST + second * _SECOND) % _BITMAP_BITS


class _Counter:
    """Phrase counts of one task, leaving it as ordered runs of (lang, phrase, n) rows."""

    def __init__(self, lengths: range, frequent_pairs: np.ndarray | None, most: int):
        self.lengths, self.pairs, self.trie = lengths, frequent_pairs, PhraseTrie(lengths[-1], most)
        self.langs: dict[str, int] = {}
        self.totals: dict[str, int] = defaultdict(int)
        self._forget_words()

    def _forget_words(self) -> None:
        self.ids: dict[bytes, int] = defaultdict()
        self.ids.default_factory = self.ids.__len__
        self.border = self.ids[b"."]
        self.checksums = np.zeros(0, np.int64)

    def add(self, langs: list[str | None], texts: list[bytes]) -> Iterator[pa.RecordBatch]:
        """Count the phrases of some texts; gives rows when the trie is full."""
        tokens, size, group = [], [], []
        for lang, text in zip(langs, texts, strict=True):
            found = text.lower().translate(_BORDERS).replace(b".", b" . ").split()
            tokens += found
            tokens.append(b".")
            size.append(len(found) + 1)
            group.append(self.langs.setdefault(UNKNOWN if lang is None else lang, len(self.langs)))
        ids = np.fromiter(map(self.ids.__getitem__, tokens), np.int64, len(tokens))
        group = np.repeat(np.array(group, np.int64), size)
        whole = ids != self.border
        if 1 in self.lengths:
            for lang, n in zip(self.langs, np.bincount(group[whole], minlength=len(self.langs)).tolist()):
                self.totals[lang] += n
        joined, heads, tails = self._joined(ids, group, whole), [], []
        for n in range(1, self.lengths[-1] + 1):
            if n > 1:
                whole = whole[:-1] & joined[n - 2:]
            if n in self.lengths:
                at = np.flatnonzero(whole)
                tail = np.zeros(len(at), np.int64)
                for k in range(1, n):
                    tail |= ids[at + k] << self.trie.tail_bits - WORD_BITS * k
                heads.append(group[at] << WORD_BITS | ids[at])
                tails.append(tail)
        self.trie.add(np.concatenate(heads), np.concatenate(tails))
        # The next texts cannot bring more new words than half of all ids.
        full = len(self.ids) > MOST_WORDS // 2
        yield from self._rows(self.trie.spill(0 if full else None))
        if full:
            self._forget_words()

    def _joined(self, ids: np.ndarray, group: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Whether each word and the next one are a pair that may take part in a phrase."""
        both = word[:-1] & word[1:]
        if self.pairs is None:
            return both
        new = list(islice(self.ids, len(self.checksums), None))
        self.checksums = np.concatenate([self.checksums, np.fromiter(map(crc32, new), np.int64, len(new))])
        lang = np.array([crc32(name.encode()) for name in self.langs], np.int64)
        place = _pair_place(lang[group[:-1]], self.checksums[ids[:-1]], self.checksums[ids[1:]])
        return both & (self.pairs[place >> 3] >> (place & 7) & 1).astype(bool)

    def _rows(self, spilled: tuple[np.ndarray, np.ndarray, np.ndarray] | None) -> Iterator[pa.RecordBatch]:
        """Phrases taken out of the trie as text, ordered by their words."""
        if spilled is None or not len(spilled[0]):
            return
        head, tail, n = spilled
        words = pa.array(list(self.ids), pa.binary())
        place = np.empty(len(words), np.int64)
        place[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
        mask = MOST_WORDS - 1
        ids = [head & mask, *[tail >> self.trie.tail_bits - WORD_BITS * k & mask for k in range(1, self.trie.longest)]]
        order = np.lexsort([*[np.where(i > 0, place[i], -1) for i in reversed(ids)], head >> WORD_BITS])
        names = pa.array(list(self.langs), pa.string())
        for start in range(0, len(order), 100_000):
            at = order[start:start + 100_000]
            columns = [words.take(pa.array(i[at], mask=i[at] == self.border)) for i in ids]
            phrase = pc.binary_join_element_wise(*columns, b" ", null_handling="skip") if len(columns) > 1 else columns[0]
            yield pa.RecordBatch.from_arrays([names.take(pa.array(head[at] >> WORD_BITS)), phrase.cast(pa.string()), pa.array(n[at])],
                                             ["lang", "phrase", "n"])

    def finish(self) -> Iterator[pa.RecordBatch]:
        yield from self._rows(self.trie.spill(0))
        if self.totals:
            yield pa.RecordBatch.from_arrays([pa.array(list(self.totals)), pa.array([""] * len(self.totals)), pa.array(list(self.totals.values()))],
                                             ["lang", "phrase", "n"])


def count_phrases(docs: DataFrame, lengths: range, at_least: int, frequent_pairs: np.ndarray | None = None, text: str = "text",
                  lang: str = "lang", most_in_memory: int = 600_000) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of the phrases found ``at_least`` times; with single words, phrase '' has their total per language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter(lengths, frequent_pairs, most_in_memory)
        for b in batches:
            for at, part in byte_texts(b.column(1), 1_000_000):
                yield from counter.add(b.column(0).slice(at, len(part)).to_pylist(), part)
        yield from counter.finish()

    runs = docs.select(F.col(lang).cast("string"), text).mapInArrow(run, "lang string, phrase string, n long")
    # The leading pair of a word or pair is the phrase itself, which need not travel twice.
    prefix = [F.substring_index("phrase", " ", 2).alias("prefix")] if lengths[-1] > 2 else []
    keys = ["lang", "phrase", *(["prefix"] if prefix else [])]
    merged = runs.select("*", *prefix).repartition("lang", keys[-1]).groupBy(*keys).agg(F.sum("n").alias("n"))
    return merged.where((F.col("n") >= at_least) | (F.col("phrase") == "")).select("lang", "phrase", "n")


def _pair_bitmap(pairs: DataFrame) -> np.ndarray:
    """Fixed-size bitmap over the word pairs in ``phrase``: the driver gets at most 2,048 parts of 4 KB."""
    def checksum(c: Column) -> Column:
        return F.crc32(c.cast("binary"))

    words = F.split("phrase", " ")
    place = _pair_place(checksum(F.col("lang")), checksum(words[0]), checksum(words[1])) + 1
    parts = (pairs.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bitmap = np.zeros(_BITMAP_BITS // 8, np.uint8)
    for r in parts:
        bitmap[(r["part"] - 1) * 4096:r["part"] * 4096] = np.frombuffer(r["bits"], np.uint8)
    return bitmap


def frequent_phrases(docs: DataFrame, at_least: int, text: str = "text", lang: str = "lang") -> DataFrame:
    """``lang``, ``phrase``, ``n`` of all phrases of one to four words found ``at_least`` times, and phrase '' with each language's word count."""
    short = reliable_checkpoint(count_phrases(docs, range(1, 3), at_least, None, text, lang))
    bitmap = _pair_bitmap(short.where(F.col("phrase").contains(" ")))
    return short.union(reliable_checkpoint(count_phrases(docs, range(3, LONGEST + 1), at_least, bitmap, text, lang)))


def _best(phrases: DataFrame, n: int, *within: str) -> DataFrame:
    """The first ``n`` phrases of each group, with their ``rank``; tasks send no more than that many a group."""
    order = Window.partitionBy(*within).orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def mine_collocations(docs: DataFrame, at_least: int = 30, first: int = 2000, covered_percent: int = 80, text: str = "text",
                      lang: str = "lang") -> DataFrame:
    """The ``first`` phrases of two to four words per language, by how seldom their parts occur apart.

    A phrase found a times and cut into parts found l and r times scores
    2,000,000 * a / (l + r), rounded down, at its weakest cut. Phrases that
    mostly occur inside one longer phrase (``covered_percent`` of the time) are
    left out. Words are compared with A-Z lower-cased and end at spaces and
    tabs; no phrase crosses a sentence mark or line end. A null language counts
    as 'und', a null text as empty. Repeated rows count each time, and other
    columns are not read.
    """
    found = frequent_phrases(docs, at_least, text, lang)
    known, totals = found.where("phrase <> ''"), found.where("phrase = ''").select("lang", F.col("n"))
    words, size = F.split("phrase", " "), F.size(F.split("phrase", " "))
    many = known.where(size > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), size.alias("size"))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("size") - length + 1), lambda start: F.concat_ws(" ", F.slice("words", start, length))))))
    covering = many.where("size > 2").select("lang", "a", inner.alias("phrase")).groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    alone = many.join(covering, ["lang", "phrase"], "left").where(F.coalesce(F.col("inside") * 100 < F.col("a") * covered_percent, F.lit(True)))

    cuts = (alone.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut"))
            .select("lang", "phrase", "a", "cut", F.concat_ws(" ", F.slice("words", 1, F.col("cut"))).alias("left_part"),
                    F.concat_ws(" ", F.slice("words", F.col("cut") + 1, LONGEST)).alias("right_part")))
    both = (cuts.join(known.select("lang", F.col("phrase").alias("left_part"), F.col("n").alias("l")), ["lang", "left_part"])
            .join(known.select("lang", F.col("phrase").alias("right_part"), F.col("n").alias("r")), ["lang", "right_part"]))
    # Decimals hold the products of counts that a 64-bit number cannot.
    score = F.expr("CAST(CAST(a AS DECIMAL(20, 0)) * 2000000 AS DECIMAL(30, 0)) DIV (CAST(l AS DECIMAL(20, 0)) + r)")
    scored = (both.select("lang", "phrase", "a", F.struct(score.alias("score"), "cut", "l", "r").alias("weakest"))
              .groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min("weakest").alias("weakest"))
              .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score"))
    spread = scored.withColumn("_part", F.pmod(F.xxhash64("phrase"), F.lit(32)))
    top = _best(_best(spread, first, "lang", "_part"), first, "lang")
    return top.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
