"""Benchmark items that share a passage, on random words made up here."""

from __future__ import annotations

import random

from dashcart.llm import decontamination


def test_a_copied_passage_is_found_without_any_of_its_questions(spark):
    rng = random.Random(12)

    def text(words: int) -> str:
        return " ".join(f"w{rng.randrange(10_000)}" for _ in range(words))

    passage, opening = text(60), text(6)
    items = [(k, f"{passage} {text(12)}") for k in range(8)] + [(k, f"{opening} {text(20)}") for k in range(10, 20)]
    docs = [(1, f"{text(40)} {passage} {text(40)}"), (2, f"{text(30)} {opening} {text(30)}"), (3, items[10][1])]
    found = decontamination.find_benchmark_copies(spark.createDataFrame(docs, "doc_id long, text string"),
                                                  spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, k) for k in range(8)] + [(3, 12)]
