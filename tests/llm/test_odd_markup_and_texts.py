"""Cases that once lost text or stopped a job: stray quotes, comments, long blanks, shared passages and clashing columns. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from dashcart.llm import decontamination, html_text, packing, personal_data

P = ["The river rose in the night, and the lower road was closed.", "By noon the water had gone; only mud was left, and some wood."]
BODY = f"<p>{P[0]}</p><p>{P[1]}</p>"
COMMENT = "I saw it too, from the bridge."


@pytest.mark.parametrize("page", [
    f'<article><p class="a"">{P[0]}</p><p title=it\'s>{P[1]}</p></article>',
    f'<main><article>{BODY}</article><article class="comment"><p>{COMMENT}</p></article></main>',
    f'<article>{BODY}</article><section class="comments"><article><p>{COMMENT}</p></article></section>',
    f'<div class="has sidebar"><article>{BODY}</article><aside>Menu</aside></div>',
    f'<article><p>{P[0]}</p><p>{P[1].replace(" the", " <svg><path d=a></svg>the<label>Share</label>", 1)}</p></article>',
    f'<article><p>{P[0]}</p><p>{P[1].replace(" the", " <svg class=i />the", 1)}</p></article>',
])
def test_articles_survive_odd_markup_and_comments_go(page):
    assert html_text.main_text(f"<html><body><nav>Home</nav>{page}</body></html>") == "\n".join(P)


def test_long_blank_runs_are_tokenised():
    folder = os.environ["TOKENIZER_DIR"]
    fast, full = packing.ByteTokenizer(folder), Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    for text in ["a" + " " * 9_999 + "b", "a" + " \n" * 20_000 + "b", " " * 1_200_000]:
        assert list(fast.encode(text)) == full.encode(text, add_special_tokens=False).ids


def test_edited_copies_of_items_that_share_much_are_found(spark):
    rng = random.Random(3)

    def text(n: int) -> list[str]:
        return [f"w{rng.randrange(10_000)}" for _ in range(n)]

    shared = text(18)
    items = [(k, shared + text(22)) for k in range(6)]
    # Every third word of an item's own part is replaced, so that only the shared part has whole n-grams.
    edited = [w if k < 18 or k % 3 else f"new{k}" for k, w in enumerate(items[4][1])]
    docs = [(1, " ".join(text(50) + edited + text(50))), (2, " ".join(text(150)))]
    found = decontamination.find_benchmark_copies(spark.createDataFrame(docs, "doc_id long, text string"),
                                                  spark.createDataFrame([(k, " ".join(w)) for k, w in items], "item_id long, text string"))
    assert [(r["doc_id"], r["item_id"]) for r in found.collect()] == [(1, 4)]


def test_redaction_keeps_columns_of_any_name(spark):
    rows = [(1, "write to ann@example.org", "x", 5, "y"), (None, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string, _hash long, _more string")
    want = [(1, "write to [EMAIL]", "x", 5, "y"), rows[1]]
    assert sorted(map(tuple, personal_data.redact(docs).collect()), key=str) == sorted(want, key=str)
