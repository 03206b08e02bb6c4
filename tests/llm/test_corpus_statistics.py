"""Phrase mining, language prediction and importance resampling against plain versions, on texts made up here."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from dashcart.llm import collocations, importance, language
from dashcart.llm.phrase_trie import WORD_BITS, PhraseTrie

SCHEMA = "doc_id long, text string, lang string, score double, rank long, n long, a string"
STOCK = {"en": "river stone quiet morning carries the of and window paper under seven glass market letters slowly",
         "de": "fluss stein ruhig morgen trägt der von und fenster papier unter sieben glas markt briefe langsam",
         "fr": "rivière pierre calme matin porte le de et fenêtre papier sous sept verre marché lettres lentement"}


def _prose(rng: random.Random, lang: str, words: int) -> str:
    return " ".join(rng.choice(STOCK[lang].split()) + rng.choice(["", "", "", ",", ".", " new  York\tcity", "\n"]) for _ in range(words))


def _rows() -> list[tuple]:
    rng = random.Random(3)
    rows = [(i, _prose(rng, lang, rng.choice([5, 30, 90])), lang, None, 7, 1, "x") for i, lang in enumerate(["en", "de", "fr"] * 60)]
    odd = [None, "", " \n\t ", "...", "12 34", "x" * 40_000, "THE Of the\x0bof. \x00the", _prose(rng, "en", 20_000)]
    return [*rows, rows[0], *[(1000 + i, t, None if i % 2 else "en", 0.5, None, None, None) for i, t in enumerate(odd)],
            (None, rows[3][1], None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(5)


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _phrases(rows, at_least, first, covered) -> set[tuple]:
    """The same result from one table of all phrase counts."""
    f, n, out = Counter(), Counter(), defaultdict(list)
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    many = {key: v for key, v in f.items() if len(key[1]) > 1 and v >= at_least}
    inside = {(lang, p[i:i + k]) for (lang, p), v in many.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
              if 100 * v >= covered * many[lang, p[i:i + k]]}
    for (lang, p), a in many.items():
        if (lang, p) not in inside:
            score, cut = min((2_000_000 * a // (f[lang, p[:k]] + f[lang, p[k:]]), k) for k in range(1, len(p)))
            out[lang].append((-score, -a, " ".join(p).encode(), f[lang, p[:cut]], f[lang, p[cut:]]))
    return {(lang, rank, p.decode(), -a, left, right, n[lang], -score)
            for lang, found in out.items() for rank, (score, a, p, left, right) in enumerate(sorted(found)[:first], 1)}


@pytest.mark.parametrize("at_least,first", [(30, 2000), (5, 40)])
def test_phrases_equal_a_plain_count(docs, at_least, first):
    got = [tuple(r) for r in collocations.mine_collocations(docs, at_least, first).collect()]
    assert set(got) == _phrases(_rows(), at_least, first, 80) and len(got) == len(set(got)) > 20


def test_phrases_of_an_empty_table(docs):
    assert collocations.mine_collocations(docs.limit(0)).collect() == []


def test_a_full_trie_spills_without_losing_counts():
    rng, want, got = np.random.default_rng(1), Counter(), Counter()
    trie = PhraseTrie(longest=3, most=500, burst=20)
    spills = 0
    for _ in range(30):
        words = np.minimum(rng.geometric(0.02, (3, 400)), 900)
        trie.add(words[0], words[1] << WORD_BITS | words[2])
        want.update(zip(*words.tolist()))
        out = trie.spill()
        spills += out is not None
        for head, tail, n in zip(*(a.tolist() for a in out)) if out else []:
            got[head, tail >> WORD_BITS, tail & (1 << WORD_BITS) - 1] += n
    for head, tail, n in zip(*(a.tolist() for a in trie.spill(0))):
        got[head, tail >> WORD_BITS, tail & (1 << WORD_BITS) - 1] += n
    assert got == want and spills > 3 and not trie.root


def test_small_memory_gives_the_same_phrases(docs):
    def rows(most):
        return sorted(map(tuple, collocations.count_phrases(docs, range(1, 3), 2, most_in_memory=most).collect()))
    assert rows(50) == rows(1_000_000)


def test_checksums_of_ngrams_equal_those_of_their_text():
    texts = ["Hello, wörld a-b c1\0d é", "", "x  yy zzz  The THE", "q" * 300 + " r", " ", "one"]
    for n, (owner, crc) in enumerate(importance.ngram_checksums([t.encode() for t in texts], 4), 1):
        words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(t)) for t in texts]
        want = [(i, zlib.crc32(" ".join(w[k:k + n]).encode())) for i, w in enumerate(words) for k in range(len(w) - n + 1)]
        assert list(zip(owner.tolist(), crc.tolist())) == want


def _resampled(rows, target, percent, min_words, buckets, seed) -> set[tuple]:
    def features(text):
        return [zlib.crc32(w.encode()) % buckets for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))]

    s, t = Counter(b for r in rows for b in features(r[1])), Counter(b for x in target for b in features(x))
    scored = []
    for doc_id, text, *_ in rows:
        own = features(text)
        gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets)))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    fits = sorted((r for r in scored if r[1] >= min_words), key=lambda r: (-r[3], r[0] is not None, r[0]))
    drawn = fits[:percent * len(fits) // 100]
    return Counter([(*r, k) for k, r in enumerate(drawn, 1)] + [(*r, None) for r in scored if r not in drawn])


def test_resampling_equals_a_plain_version(spark, docs):
    rows = [r for k, r in enumerate(_rows()) if k != 180]
    target = [STOCK["de"], None, "der stein und der fluss"]
    got = importance.resample(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(t,) for t in target], "text string"), 30)
    assert Counter(map(tuple, got.collect())) == _resampled(rows, target, 30, 20, 10_000, 2024)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]


def test_resampling_prefers_texts_like_the_target(spark, docs):
    drawn = importance.resample(docs, spark.createDataFrame([(STOCK["de"] * 50,)], "text string"), 20).where("rank is not null")
    langs = Counter(r["lang"] for r in drawn.join(docs.dropDuplicates(["doc_id"]).select("doc_id", "lang"), "doc_id").collect())
    assert langs["de"] > 0.8 * langs.total()


def test_resampling_without_rows(spark, docs):
    none = docs.limit(0)
    assert importance.resample(none, docs).count() == 0
    long_enough = sum(len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", r[1] or "")) >= 20 for r in _rows())
    assert importance.resample(docs, none).where("rank is not null").count() == long_enough // 10


def test_languages_of_unseen_texts(spark, docs):
    model = language.fit(docs)
    rng = random.Random(9)
    unseen = [(i, _prose(rng, lang, 12), lang) for i, lang in enumerate(["en", "de", "fr"] * 40)]
    got = language.predict_language(spark.createDataFrame(unseen, "doc_id long, text string, lang string"), model).collect()
    right = sum(r["lang_pred"] == unseen[r["doc_id"]][2] for r in got)
    assert right >= 0.97 * len(unseen) and all(0 <= r["score"] <= 1 for r in got)


def test_language_probabilities_equal_plain_naive_bayes():
    """Counts per language and smoothed shares of the same n-grams, summed one by one."""
    texts = [b"the of and", "der von und".encode(), "Straße ÉTÉ!".encode(), b""]
    share = np.log(np.random.default_rng(2).dirichlet(np.ones(1 << 8), 2))
    model = language.LanguageModel(["de", "en"], np.log([0.4, 0.6]), share, 8)
    names, sure = model.predict(texts)
    for i, text in enumerate(texts):
        _, grams = language.hashed_ngrams([text], 8)
        score = model.prior + sum(share[:, b] for _, buckets in grams for b in buckets)
        p = np.exp(score - score.max()) / np.exp(score - score.max()).sum()
        assert names[i] == (["de", "en"][int(p.argmax())] if text else "und")
        assert math.isclose(sure[i], p.max() if text else 0.0, rel_tol=1e-9)


def test_languages_of_odd_rows_and_without_training(docs):
    for model, learned in ((language.fit(docs), {"en", "de", "fr"}), (language.fit(docs.limit(0)), set())):
        got = language.predict_language(docs, model).collect()
        assert len(got) == docs.count() and {r["lang_pred"] for r in got} == learned | {"und"}
        assert {r["lang_pred"] for r in got if r["doc_id"] in (1000, 1001, 1002, 1003, 1004)} == {"und"}
    with pytest.raises(ValueError, match="more than 2"):
        language.fit(docs, most_languages=2)
