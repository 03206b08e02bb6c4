"""Language of a text by multinomial naive Bayes over hashed character n-grams.

Training counts the n-grams of all labelled texts per language; Spark sums the
tasks' counts, so the driver gets one number per language and bucket. The
resulting matrix of log-probabilities goes to every task, which scores its
texts in blocks with numpy.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.session import reliable_checkpoint
from .columns import byte_texts

UNKNOWN = "und"
ORDERS = (2, 3)
_FACTORS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35, 0x27D4EB2F, 0x165667B1], np.uint32)


@cache
def _letters() -> np.ndarray:
    """Whether each Unicode code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def hashed_ngrams(texts: list[bytes], bits: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Letters per text, and for each order the text index and bucket of its n-grams.

    Texts are lower-cased and each run of other characters becomes one space.
    N-grams lie within a word and may take in the space before or after it.
    """
    lowered = [t.decode("utf-8", "replace").lower() for t in texts]
    codes = np.frombuffer(("\0" + "".join(t + "\0" for t in lowered)).encode("utf-32-le", "replace"), np.uint32)
    owner = np.concatenate([[0], np.repeat(np.arange(len(texts)), [len(t) + 1 for t in lowered])])
    letter = _letters()[codes]
    kept = letter.copy()
    kept[0] = True
    kept[1:] |= letter[:-1]
    letter, owner = letter[kept], owner[kept]
    codes = np.where(letter, codes[kept], np.uint32(32))
    grams = []
    for n in ORDERS:
        size = max(len(codes) - n + 1, 0)
        whole = np.ones(size, bool)
        for k in range(1, n - 1):
            whole &= letter[k:k + size]
        key = np.zeros(size, np.uint32)
        for k in range(n):
            key += codes[k:k + size] * _FACTORS[k]
        grams.append((owner[1:1 + size][whole], key[whole] >> np.uint32(32 - bits)))
    return np.bincount(owner[letter], minlength=len(texts)), grams


@dataclass
class LanguageModel:
    """Languages in order of their names, log prior of each, and log-probability per language and bucket."""

    languages: list[str]
    prior: np.ndarray
    log_share: np.ndarray
    bits: int

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray]:
        """Likeliest language and its probability for each text; ``und`` and 0 for a text without letters."""
        letters, grams = hashed_ngrams(texts, self.bits)
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        score = np.tile(self.prior, (len(texts), 1))
        for owner, bucket in grams:
            for k, row in enumerate(self.log_share):
                score[:, k] += np.bincount(owner, row[bucket], len(texts))
        best = score.argmax(1)
        sure = 1 / np.exp(score - score.max(1, keepdims=True)).sum(1)
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, letters)], np.where(letters > 0, sure, 0.0)


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", bits: int = 16, smoothing: float = 0.5,
        most_languages: int = 1000) -> LanguageModel:
    """Learn from all rows with a language and a letter in their text.

    The model holds 2**bits numbers a language; more than ``most_languages`` labels raise an error, as they are no languages.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place counts texts.
        seen: dict[str, np.ndarray] = defaultdict(lambda: np.zeros((1 << bits) + 1, np.int64))
        for b in batches:
            for at, part in byte_texts(b.column(1)):
                names = np.array(b.column(0).slice(at, len(part)).to_pylist(), object)
                letters, grams = hashed_ngrams(part, bits)
                for name in set(names):
                    own = names == name
                    seen[name][-1] += np.count_nonzero(letters[own])
                    for owner, bucket in grams:
                        seen[name][:-1] += np.bincount(bucket[own[owner]], minlength=1 << bits)
        for name, n in seen.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(n[at])], ["lang", "bucket", "n"])

    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(lang, text)
    counts = reliable_checkpoint(rows.mapInArrow(run, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    texts = {r["lang"]: r["n"] for r in counts.where(F.col("bucket") == 1 << bits).limit(most_languages + 1).collect()}
    if len(texts) > most_languages:
        raise ValueError(f"more than {most_languages} different languages in the labels")
    names = sorted(texts)
    found = counts.where(F.col("bucket") < 1 << bits).toPandas()
    total = np.zeros((len(names), 1 << bits))
    np.add.at(total, (np.searchsorted(np.array(names, object), found["lang"].to_numpy(object)), found["bucket"].to_numpy(int)), found["n"])
    share = np.log((total + smoothing) / (total.sum(1, keepdims=True) + smoothing * total.shape[1]))
    prior = np.log(np.array([texts[n] for n in names], float) / max(sum(texts.values()), 1))
    return LanguageModel(names, prior, share, bits)


def predict_language(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col``, ``lang_pred`` and ``score`` for every row, each whole text on its own; null texts count as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at, part in byte_texts(b.column(1)):
                names, score = model.predict(part)
                yield pa.RecordBatch.from_arrays([b.column(0).slice(at, len(part)), pa.array(names), pa.array(score)], ["id", "lang_pred", "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text).mapInArrow(run, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
