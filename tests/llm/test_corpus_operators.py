"""The text operators against brute-force versions, round trips and held-out accuracy, on small rows made up here."""

from __future__ import annotations

import itertools
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dashcart.llm import (decontamination, hilbert, html_text, licenses, line_quality, near_duplicates, packing, personal_data,
                          quality_model, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept boolean, id long, score double"


def prose(rng: random.Random, words: int) -> str:
    stock = ["river", "stone", "quiet", "morning", "carries", "the", "of", "and", "window", "paper", "yellow", "under", "seven", "glass",
             "market", "letters", "slowly", "engine", "garden", "north"]
    out = [rng.choice(stock) + rng.choice(["", "", "s", "ing"]) for _ in range(words)]
    return " ".join(w + ("." if k % 9 == 8 else "") for k, w in enumerate(out)) + "."


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, very long and repeated texts, a null id, and columns whose names the operators also use."""
    rng = random.Random(5)
    long_text = prose(rng, 30_000)
    texts = [None, "", " \n\t ", prose(rng, 120), prose(rng, 120), long_text, "one two", "x" * 50_000]
    rows = [(i, t, "en", None if i % 2 else "s", None, True, 7, 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[4], None, "s", 3, None, None, None)], SCHEMA)


def repeated_words(words: list[str]) -> int:
    where: dict[tuple, list[int]] = {}
    for i in range(len(words) - 2):
        where.setdefault(tuple(words[i:i + 3]), []).append(i)
    return len({i + k for found in where.values() if len(found) > 1 for i in found for k in range(3)})


def test_line_statistics_equal_a_plain_count(spark, odd_docs):
    rng = random.Random(1)
    texts = ["a b c a b c a b c", "x\n\nx\nx y\n", "# a | b <c>\r\n# a | b <c>", "  word word", prose(rng, 300) * 2]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 100)), "doc_id long, text string"))
    for r in line_quality.score_lines(docs).collect():
        text = r["text"] or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"]) == (len(words), sum(map(len, words)))
        assert (r["n_symbols"], r["n_dup_lines"]) == (sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)))
        assert r["n_repeat_words"] == repeated_words(words)
        assert r["base_failed"] == (len(words) < 50 or 2 * repeated_words(words) > len(words))


def test_junk_lines_go_and_prose_stays(spark):
    good = prose(random.Random(2), 200)
    junk = "\n".join(["home | news | shop | about | contact", "We use cookies. Accept all cookies", "BUY!! NOW!! TODAY!! ONLY!!"])
    rows = [(1, f"{junk}\n{good}"), (2, "\n".join([junk] * 30)), (3, good)]
    out = {r["doc_id"]: r for r in line_quality.score_lines(spark.createDataFrame(rows, "doc_id long, text string")).where("kept").collect()}
    assert set(out) == {1, 3}
    assert out[1]["clean_text"] == out[3]["clean_text"] == good


def components(texts: dict[int, str]) -> dict[int, int]:
    sets = {}
    for i, t in texts.items():
        w = re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    own = {i: i for i in texts}
    for _ in texts:
        for a, b in itertools.combinations(texts, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                own[a] = own[b] = min(own[a], own[b])
    return own


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    texts: dict[int, str] = {0: "", 1: " ", 2: "Same words here", 3: "same  WORDS here"}
    for base in range(6):
        words = prose(rng, 150).split()
        for copy in range(8):  # a chain of edits: its ends are no longer similar, yet belong together
            if copy:
                words[rng.randrange(len(words))] = f"edit{copy}"
            texts[10 + base * 10 + copy] = " ".join(words)
    docs = spark.createDataFrame([*texts.items(), (90, None)], "doc_id long, text string")
    out = {r["doc_id"]: r for r in near_duplicates.group_near_duplicates(docs).collect()}
    want = components({**texts, 90: None})
    assert {i: r["component_id"] for i, r in out.items()} == want
    assert all(r["kept"] == (i == want[i]) for i, r in out.items())


def test_texts_just_under_the_threshold_do_not_hide_similar_ones(spark):
    # One text with three words changed in each copy: most copies share about 70 % with each other, some 75 % and more.
    rng = random.Random(11)
    base = prose(rng, 150).split()
    texts = {}
    for k in range(60):
        words = list(base)
        for place in rng.sample(range(len(words)), 3):
            words[place] = f"edit{k}x{place}"
        texts[k] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    out = {r["doc_id"]: r["component_id"] for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert out == components(texts)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(4)
    hits = []
    for _ in range(100):
        items = rng.integers(0, 2**63, 200).astype(np.uint64)
        one, two = items[:175], items[25:]
        sig = near_duplicates.superminhash(np.concatenate([one, two]), np.array([175, 175]), 241)
        hits.append((sig[0] == sig[1]).mean())
    assert abs(np.mean(hits) - 0.75) < 0.01 and np.std(hits) < (0.75 * 0.25 / 241) ** 0.5


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def plain_spans(text: str) -> list[str]:
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda h: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda h: all(int(p) <= 255 for p in h.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda h: 16 <= len(re.sub(r"\D", "", h)) <= 19 and luhn(re.sub(r"\D", "", h))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda h: 8 <= len(re.sub(r"\D", "", h)) <= 15)}
    return [f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in rules.items() for m in re.finditer(p, text) if ok(m[0])]


def test_base_spans_equal_the_plain_patterns(spark):
    # Addresses and numbers made up for the test.
    texts = ["mail é a.b@c.example.org.x@y.example, 10.0.0.1.2.3.4.5 and 999.1.1.1 or 001.02.3.4", "4111 1111 1111 1111 or 4111-1111-1111-1112",
             "+1 (555) 010-9999) +44 20 7946 0000. +1", "a@b a@b.c_d@e.f", None, "", "7" * 3000, "\U0001f600 +49 30 1234567"]
    rows = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    for r in rows.select("text", personal_data.span_list(F.col("pii_base")).alias("spans")).collect():
        assert r["spans"] == ",".join(plain_spans(r["text"] or ""))


def test_contexts_find_numbers_the_patterns_miss_and_redaction_covers_them(spark):
    # Numbers made up for the test; the last one lacks its country code.
    texts = [f"please ring office +1555010{n:04d} today" for n in range(1000, 1012)] + ["please ring office 15550109999 today"]
    texts += ["please ring office +15550109999 today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert out[0] == "please ring office [PHONE] today"
    assert out[12] == "please ring office [PHONE] today"
    assert len(out) == len(texts)


def test_numbers_learned_in_one_context_open_further_ones(spark):
    # Numbers made up for the test. "dial desk" has no number with a country code, only ones learned after "ring office".
    texts = [f"ring office +1555010{n:04d} today" for n in range(1000, 1040)]
    texts += [f"{where} 1555020{n:04d} today" for n in range(8) for where in ("ring office", "dial desk")]
    texts += ["dial desk (555) 030-7777, today", "room 15550400000 today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).collect()}
    assert {out[i] for i in range(40, 56)} == {"ring office [PHONE] today", "dial desk [PHONE] today"}
    assert out[56] == "dial desk [PHONE], today"
    assert out[57] == texts[57]


def test_hilbert_order_visits_every_cell_by_unit_steps(spark):
    cells = spark.range(512).selectExpr("id div 64 as x", "(id div 8) % 8 as y", "id % 8 as z")
    rows = cells.withColumn("h", hilbert.hilbert_index([F.col(c) for c in "xyz"], 3)).orderBy("h").collect()
    assert [r["h"] for r in rows] == list(range(512))
    assert all(sum(abs(a[k] - b[k]) for k in range(3)) == 1 for a, b in itertools.pairwise(rows))


def test_shards_have_equal_counts_and_gapless_slots(odd_docs):
    rows = hilbert.shard_by_curve(odd_docs, 4).collect()
    slots = {s: sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(4)}
    assert len(rows) == odd_docs.count() and {len(s) for s in slots.values()} <= {2, 3}
    assert all(s == list(range(len(s))) for s in slots.values())


def test_licences_are_found_in_altered_notices(spark):
    rows = [(1, "Text.\nReleased under the  MIT license"), (2, "We licensed the engine to a firm."), (3, None),
            (4, "Intro here. This work is licensed under the GNU General Public License, version 3. More.")]
    out = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in out} == {(1, "MIT"), (4, "GPL-3.0")}


def test_edited_benchmark_copies_are_found(spark):
    rng = random.Random(6)
    item = [f"w{rng.randrange(10_000)}" for _ in range(40)]
    edited = [("changed" if k % 10 == 5 else w) for k, w in enumerate(item) if k != 22]
    rows = [(1, prose(rng, 50) + " " + " ".join(item) + " " + prose(rng, 50)), (2, " ".join(edited).upper()), (3, " ".join(item[:8])),
            (4, None), (5, prose(rng, 500))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tests = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "too short")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_benchmark_copies(docs, tests).collect()}
    assert found == {(1, 7), (2, 7)}
    assert {r["doc_id"] for r in decontamination.without_benchmark_copies(docs, tests).collect()} == {3, 4, 5}


def test_packing_gives_back_every_document_without_padding(odd_docs):
    rows = packing.pack_documents(odd_docs, with_ids=True).collect()
    tokenizer = packing.ByteTokenizer()
    for doc, text in {(r["doc_id"], r["text"]) for r in odd_docs.where("doc_id is not null and doc_id <> 3").collect()}:
        pieces = sorted((r for r in rows if r["doc_id"] == doc), key=lambda r: r["start"])
        assert [i for p in pieces for i in p["ids"]] == [*tokenizer.encode(text or ""), 1]
    for r in rows:
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and r["length"] == len(r["ids"])
    for _, own in itertools.groupby(sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])), key=lambda r: r["sequence_id"]):
        at = 0
        for r in own:
            assert r["offset"] == at
            at += r["length"]
        assert at <= 2048 and at & (at - 1) == 0


def test_article_text_without_its_surroundings():
    # A page made up for the test, with unclosed and cut-off tags.
    page = """<html><head><title>T</title><script>var a="<p>no</p>";</script></head><body><nav><ul><li><a href="/">Home</a></li></ul></nav>
      <div class="cookie-notice">We use cookies, and more cookies.</div><article><h1>A  title</h1><p>First &amp; long paragraph, with
      several words, and stops. It goes on.<p>Short one.<form>Name: <input></form><div class="comments"><p>Nice post, thanks!</p></div>
      </article><aside>More, of, this.</aside><footer>&copy; us</footer><foo"""
    assert html_text.main_text(page) == "A title\nFirst & long paragraph, with several words, and stops. It goes on.\nShort one."
    assert [html_text.main_text(p) for p in (None, "", "<nav>x</nav>", "<")] == ["", "", "", "<"]


PARAGRAPH = "A long paragraph, with several words, and stops. It goes on for a while, and then it ends."


@pytest.mark.parametrize("page", [
    "<div class='layout has-sidebar'><article><p>{0}</p></article><div class='sidebar'><p>Other, shorter.</p></div></div>",
    "<div class='layout has-sidebar'><div><p>{0}</p></div><div class='sidebar'><p>Other, shorter.</p></div></div>",
    "<form action='/'><div><p>{0}</p></div><div class='menu'>Home</div></form>",
    "<div><h1>{0}</h1></div><div id='comments'><article class='comment'><p>{0} {0} {0}</p></article><p>{0} {0}</p></div>"])
def test_wrappers_named_like_side_parts_keep_their_article(page):
    assert html_text.main_text(f"<html><body>{page.format(PARAGRAPH)}</body></html>") == PARAGRAPH


@pytest.mark.parametrize("page", [
    "<article><h1>Title</h1><div class='body'><p>{0}</p><p>{0}</p></div></article>",
    "<div><h1>Title</h1><div class='body'><p>{0}</p><p>{0}</p></div></div>",
    "<article><h1>Title</h1><section id='a'><p>{0}</p><p>{0}</p><p>{0}</p></section><section id='b'><p>{0}</p></section></article>",
    "<div><h1>Title</h1><section id='a'><p>{0}</p><p>{0}</p></section><section id='b'><p>{0}</p></section></div>",
    "<article><h1>Title</h1><p>{0}</p><table><tr><td>{0}</td><td>{0}</td></tr><tr><td>{0}</td></tr></table><p>{0}</p></article>"])
def test_every_part_of_an_article_is_kept(page):
    found = html_text.main_text(f"<body><nav>Home</nav>{page.format(PARAGRAPH)}<footer>Us</footer></body>")
    assert found == "\n".join(["Title"] + [PARAGRAPH] * page.count("{0}"))


def test_toxicity_on_held_out_texts(spark, odd_docs):
    # Insults stand in for toxic text; the sentences are made up for the test.
    rng = random.Random(8)
    texts, labels = [], []
    for k in range(500):
        words = prose(rng, 80).split()
        if k % 4 == 0:
            for _ in range(3):
                words[rng.randrange(len(words))] = rng.choice(["idiot", "moronic", "moronish", "scum"])
        texts.append(" ".join(words))
        labels.append(int(k % 4 == 0))
    model = toxicity.fit(texts[:400], labels[:400])
    docs = spark.createDataFrame(list(enumerate(texts))[400:], "doc_id long, text string")
    out = {r["doc_id"]: r for r in toxicity.score_documents(docs, model).collect()}
    assert np.mean([(out[i]["score"] >= 0.5) == bool(labels[i]) for i in out]) > 0.95
    worst = out[400]
    assert {texts[400][s["start"]:s["end"]] for s in worst["spans"]} <= {"idiot", "moronic", "moronish", "scum"}
    assert toxicity.score_documents(odd_docs, model).count() == odd_docs.count()


def test_chain_marginals_equal_enumeration():
    e, moves = np.array([[0.3, -1.0, 2.0, 0.1]]), (-0.7, 0.4)
    weight = {}
    for path in itertools.product((0, 1), repeat=4):
        value = sum(e[0][t] for t in range(4) if path[t]) + sum(moves[path[t - 1]] for t in range(1, 4) if path[t])
        weight[path] = np.exp(value)
    want = [sum(w for p, w in weight.items() if p[t]) / sum(weight.values()) for t in range(4)]
    assert np.allclose(toxicity.marginals(e, np.ones((1, 4), bool), moves)[0][0], want)


def test_quality_on_held_out_texts(spark, odd_docs):
    rng = random.Random(9)
    texts = [prose(rng, 60 + k) if k % 3 else " ".join(w + "###" for w in prose(rng, 60 + k).split()) for k in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").unionByName(odd_docs.selectExpr("doc_id + 1000 as doc_id", "text"))
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(150)], "doc_id long, quality int")
    out = {r["doc_id"]: r["score"] for r in quality_model.score_quality(docs, labels).collect()}
    assert all((out[k] >= 0.5) == (k % 3 > 0) for k in range(150, 200))
    assert all(0 <= s <= 1 for s in out.values())


@pytest.mark.parametrize("run", [
    line_quality.score_lines, near_duplicates.keep_one_per_group, personal_data.redact, packing.pack_documents, licenses.find_licenses,
    lambda d: hilbert.shard_by_curve(d, 24), lambda d: decontamination.without_benchmark_copies(d, d.selectExpr("doc_id as item_id", "text"))])
def test_odd_and_empty_tables(odd_docs, run):
    assert run(odd_docs).count() >= 0
    assert run(odd_docs.limit(0)).count() == 0
