"""Licence notices as they stand in files: wrapped, in comment blocks and inside longer texts."""

from __future__ import annotations

import random
import re
import textwrap

from dashcart.llm import licenses

MIT = next(t for name, t in licenses.TEMPLATES if t.startswith("Permission is hereby"))
GPL = next(t for name, t in licenses.TEMPLATES if t.startswith("This program is free"))
REST = ("This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
        "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.")


def found(spark, texts: list[str]) -> set[tuple[int, str]]:
    out = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    return {(r["doc_id"], r["license"]) for r in out.collect()}


def test_wrapped_notices_in_longer_paragraphs(spark):
    after = "The above copyright notice shall be included in all copies. " * 8
    block = "\n *\n".join("\n".join(f" * {x}" for x in textwrap.wrap(p, 60)) for p in (GPL, REST, REST))
    texts = ["\n".join(textwrap.wrap(f"{MIT} {after}", 60)), f"/*\n{block}\n */\nint main;",
             "Some words first. Released under\nthe MIT License. And more words follow here."]
    assert found(spark, texts) == {(0, "MIT"), (1, "GPL-3.0"), (2, "MIT")}


def test_every_template_is_found_as_its_own_licence(spark):
    assert found(spark, [t for _, t in licenses.TEMPLATES]) == {(k, name) for k, (name, _) in enumerate(licenses.TEMPLATES)}
    assert {"MPL-2.0", "LGPL", "CC-BY-SA-4.0", "CC0-1.0"} <= {name for name, _ in licenses.TEMPLATES}


def test_reserved_rights_are_a_notice(spark):
    texts = ["Copyright 2020 Some Firm. All rights reserved.", "Copyright 2020 Some Firm, all rights reserved", "All seats were reserved."]
    assert found(spark, texts) == {(0, "all-rights-reserved"), (1, "all-rights-reserved")}


def test_related_licences_are_told_apart(spark):
    by = "This work is licensed under a Creative Commons"
    texts = {f"{by} Attribution-NonCommercial-ShareAlike 4.0 International License": "CC-BY-NC-SA-4.0",
             f"{by} Attribution-NoDerivatives 4.0 License.": "CC-BY-ND-4.0", f"{by} Attribution-Non-Commercial 4.0 International License": "CC-BY-NC-4.0",
             f"{by} Attribution-NonCommercial-NoDerivs 4.0 International License": "CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-SA 4.0": "CC-BY-NC-SA-4.0",
             "This work is licensed under the GNU General Public License, version 2": "GPL-2.0",
             "The work is licensed under the GNU General Public License, version 3": "GPL-3.0"}
    assert found(spark, list(texts)) == set(enumerate(texts.values()))
    assert found(spark, [f"{by} Attribution 3.0 International License"]) == set()


def test_altered_notices_equal_a_plain_comparison(spark):
    rng, texts = random.Random(5), []
    for _, notice in licenses.TEMPLATES:
        words = re.findall(r"[a-z0-9]+", notice.lower())
        for changes in (1, 2):
            altered = list(words)
            for _ in range(changes):
                altered[rng.randrange(len(altered))] = rng.choice(["other", "work", "sharealike", "3"])
            texts.append(" ".join(altered))

    def pairs(words: list[str]) -> set[tuple[str, str]]:
        return set(zip(words, words[1:], strict=False))

    want = set()
    for k, text in enumerate(texts):
        own, best = text.split(), (0.0, "")
        for name, notice in licenses.TEMPLATES:
            words = re.findall(r"[a-z0-9]+", notice.lower())
            numbers = [w for w in words if w.isdigit()]
            if set(own) & set(licenses.CONDITIONS) == set(words) & set(licenses.CONDITIONS) and (not numbers or numbers[0] in own):
                a, b = pairs(own), pairs(words)
                dice = 2 * len(a & b) / (len(a) + len(b))
                best = (dice, name) if dice > best[0] else best
        if best[0] >= 0.8:
            want.add((k, best[1]))
    assert len(want) > 20
    assert found(spark, texts) == want
