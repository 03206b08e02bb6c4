"""The chained stages on a small corpus made up here: what goes, what stays, and that extra columns come through."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

WORDS = "river stone quiet morning carries window paper yellow under seven glass market letters slowly engine garden north bridge"


def _text(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    words = [rng.choice(WORDS.split()) + rng.choice(["", "s", "ing", "ed", "er"]) for _ in range(n)]
    return " ".join(w + ("." if k % 9 == 8 else "") for k, w in enumerate(words)) + "."


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    """Each stage's rows, written and read again as the next one's input."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = _text(99, 30)
    texts = [_text(1), _text(2), _text(2), _text(3) + " " + item, _text(4) + " Write to ann@example.org today.", "too short", None, _text(5) + "\nhome | news | shop | about | contact"]
    rows = [(k, t, "en", "s", len(t or ""), f"was {k}", k, f"id {k}") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kept string, _words long, _id string")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    out = []
    for name, stage in corpus_pipeline.STAGES:
        path = os.path.join(folder, name)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
        out.append(docs)
    return texts, out


def test_each_stage_removes_what_it_should(stored):
    _, stages = stored
    ids = [sorted({r["doc_id"] for r in s.collect()}) for s in stages]
    assert ids == [[0, 1, 2, 3, 4, 7], [0, 1, 3, 4, 7], [0, 1, 4, 7], [0, 1, 4, 7], [0, 1, 4, 7]]


def test_texts_and_other_columns_come_through(stored):
    texts, stages = stored
    want = {0: texts[0], 1: texts[1], 4: texts[4].replace("ann@example.org", "[EMAIL]"), 7: texts[7].split("\n")[0]}
    for r in stages[3].collect():
        k = r["doc_id"]
        assert tuple(r) == (k, want[k], "en", "s", len(want[k]), f"was {k}", k, f"id {k}")


def test_packed_pieces_hold_every_token_once(stored):
    pieces = stored[1][4].collect()
    for k in {r["doc_id"] for r in pieces}:
        own = sorted((r["start"], r["length"], r["doc_tokens"]) for r in pieces if r["doc_id"] == k)
        assert [s for s, _, _ in own] == [sum(n for _, n, _ in own[:i]) for i in range(len(own))]
        assert sum(n for _, n, _ in own) == own[0][2]
