"""The chain of toxic and fine words over whole texts. All insults and made-up words here are invented for the test."""

from __future__ import annotations

import numpy as np

from dashcart.llm import toxicity

MODEL = toxicity.ToxicityModel({"idiot": 8.0, "grum**": 8.0}, bias=-4.0, moves=(-0.5, 2.0))


def plain_chain(emissions: np.ndarray, moves: tuple[float, float]) -> np.ndarray:
    """Forward-backward over one text, word by word."""
    step, n = np.array([[1.0, np.exp(moves[0])], [1.0, np.exp(moves[1])]]), len(emissions)
    pot = np.column_stack([np.ones(n), np.exp(emissions)])
    ahead, back = [pot[0]], [np.ones(2)]
    for t in range(1, n):
        v = ahead[-1] @ step * pot[t]
        ahead.append(v / v.sum())
    for t in range(n - 1, 0, -1):
        v = step @ (pot[t] * back[-1])
        back.append(v / v.sum())
    both = np.array(ahead) * np.array(back[::-1])
    return both[:, 1] / both.sum(1)


def test_long_texts_are_one_chain():
    rng, counts = np.random.default_rng(7), np.array([0, 3, 64, 65, 300, 1, 129])
    values = rng.normal(0, 2, counts.sum())
    want = np.concatenate([plain_chain(v, MODEL.moves) for v in np.split(values, np.cumsum(counts)[:-1]) if len(v)])
    assert np.allclose(toxicity.word_probabilities(MODEL, values, counts), want)


def test_spans_hold_the_words_of_the_original_text(spark):
    texts = ["İstanbul, you idiot!", "word " * 63 + "Idiot idiot", "grumba saw a grumbo", "one grumba only", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r["doc_id"]: [texts[r["doc_id"]][s["start"]:s["end"]] for s in r["spans"]]
             for r in toxicity.score_documents(docs, MODEL).collect()}
    assert spans == {0: ["idiot"], 1: ["Idiot", "idiot"], 2: ["grumba", "grumbo"], 3: [], 4: [], 5: []}


def test_no_documents_give_no_rows(spark):
    assert toxicity.score_documents(spark.createDataFrame([], "doc_id long, text string"), MODEL).collect() == []
