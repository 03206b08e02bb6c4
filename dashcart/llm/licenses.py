"""Find licence notices by the Dice coefficient over word bigrams between text segments and notice templates.

A segment is a line, a sentence (within its line, and across line ends), or a
paragraph (lines up to one without letters or digits), so one-line notices,
wrapped sentences and permission paragraphs in comment blocks are compared whole.
For a wanted coefficient t, only segments with between t/(2-t) and (2-t)/t
times a template's number of bigrams can reach it, so the rest are never
compared with that template.

Some licences differ in one word that changes what is allowed. A segment
therefore only counts for a template if both name the same conditions, such as
non-commercial use, and if it holds the template's version number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import any_of, let

# Words that tell related licences apart, in full and as abbreviations.
CONDITIONS = ["affero", "lesser", "nc", "nd", "noncommercial", "noderivatives", "sa", "sharealike"]

# The six Creative Commons licences with attribution.
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Notices as their licences word them, one per form in common use.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
            "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
            "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
            "conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    *[(f"GPL-{v}.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                     f"Public License as published by the Free Software Foundation, either version {v} of the License, or (at your "
                     "option) any later version.") for v in (3, 2)],
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met:"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    *[("LGPL", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
               f"Public License as published by the Free Software Foundation; either version {v} of the License, or (at your "
               "option) any later version.") for v in ("2.1", "3")],
    ("AGPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
             "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
             "option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *[(f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {full} 4.0 International License.")
      for short, full in CREATIVE_COMMONS.items()],
    *[(f"CC-{short}-4.0", f"Licensed under CC {short} 4.0.") for short in CREATIVE_COMMONS],
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("all-rights-reserved", "All rights reserved."),
]


def _normalised(text: Column) -> Column:
    """Lower-cased words with one blank between them; conditions are spelled as one word."""
    words = F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))
    joined = F.regexp_replace(words, r"\b(non|share) (commercial|alike)\b", "$1$2")
    return F.regexp_replace(joined, r"\bno ?deriv(s|atives?|ative works)\b", "noderivatives")


def _bigrams(plain: Column) -> Column:
    """Distinct pairs of neighbouring words; a single word stands for itself."""
    return let(F.split(plain, " "), lambda w: F.array_distinct(F.when(F.size(w) == 1, w).otherwise(F.transform(
        F.slice(w, F.lit(1), F.size(w) - 1), lambda x, i: F.concat_ws(" ", x, F.get(w, i + 1))))))


def _template_words(text: str) -> list[str]:
    return "".join(c if c.isalnum() else " " for c in text.lower()).split()


def _template_bigrams(text: str) -> list[str]:
    w = _template_words(text)
    return sorted(set(map(" ".join, zip(w, w[1:], strict=False))))


def _template_row(place: int, name: str, text: str) -> Column:
    """A template as one constant value."""
    words, bigrams = _template_words(text), _template_bigrams(text)
    return F.struct(F.array(*map(F.lit, bigrams)).alias("bigrams"), F.lit(" ".join(c for c in CONDITIONS if c in words)).alias("conditions"),
                    F.lit(next((w for w in words if w.isdigit()), "")).alias("version"), F.lit(-place).alias("order"),
                    F.lit(name).alias("license"))


def _anchors(templates: list[list[str]], low: float) -> list[str]:
    """Few words such that every segment that can reach the coefficient with a template has one of them.

    Such a segment shares ``low`` of the template's bigrams or more, so it
    cannot avoid words that together touch over 1 - ``low`` of them.
    """
    chosen: set[str] = set()

    def touched(bigrams: list[str], words: set[str]) -> int:
        return sum(not words.isdisjoint(b.split()) for b in bigrams)

    while open_ones := [b for b in templates if touched(b, chosen) <= (1 - low) * len(b)]:
        rest = {w for b in open_ones for pair in b for w in pair.split() if len(w) > 4} - chosen \
            or {w for b in open_ones for pair in b for w in pair.split()} - chosen
        chosen.add(max(sorted(rest), key=lambda w: sum((touched(b, chosen | {w}) - touched(b, chosen)) / len(b)
                                                       for b in open_ones)))
    return sorted(chosen)


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text: str = "text", min_dice: float = 0.8,
                  templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """One row per document and licence found: ``id_col``, ``license``, ``dice`` (best) and ``notices`` (distinct segments).

    Null and empty texts give no rows. Repeated documents under one id count
    once. A segment counts for its closest template only, among those with the same
    conditions and version; of templates with the same coefficient, the first in the list wins.
    """
    templates = TEMPLATES if templates is None else templates
    known = [(name, _template_bigrams(t)) for name, t in templates]
    low, high = min_dice / (2 - min_dice), (2 - min_dice) / min_dice
    shortest, longest = min(len(b) for _, b in known) * low, max(len(b) for _, b in known) * high
    anchors = _anchors([b for _, b in known], low)

    def anchored(column: Column) -> Column:
        return let(F.lower(column), lambda t: any_of([t.contains(a) for a in anchors]))

    whole = F.col(text)
    lines = F.split(whole, "\n", -1)
    sentences = F.split(whole, r"(?<=[.:!?])\s++|\n|\s++(?=[Aa](?i:ll rights reserved))", -1)
    gap = r"\n[^\p{L}\p{N}\n]*+\n"
    paragraphs = F.filter(F.split(whole, gap, -1), lambda p: p.contains("\n"))
    wrapped = F.filter(F.split(whole, rf"{gap}|(?<=[.:!?])\s++", -1), lambda p: p.contains("\n"))
    vocabulary = F.array(*[F.lit(b) for b in sorted({b for _, bs in known for b in bs})])
    parts = docs.where(anchored(whole)).select(
        F.col(id_col), F.explode_outer(F.array_distinct(F.concat(lines, sentences, wrapped, paragraphs))).alias("segment")) \
        .where(anchored(F.col("segment")))
    # One blank stands between two words, so blanks bound the number of bigrams before any array is built.
    fitting = parts.withColumn("_plain", _normalised(F.col("segment"))) \
        .withColumn("_gaps", F.length(F.regexp_replace("_plain", "[^ ]++", ""))) \
        .where((F.col("_gaps") >= shortest) & (F.col("_gaps") <= 2 * longest))
    sized = fitting.select(id_col, "segment", F.split("_plain", " ").alias("_words"), _bigrams(F.col("_plain")).alias("_own")) \
        .where(F.size("_own").between(shortest, longest) & F.arrays_overlap("_own", vocabulary)) \
        .withColumn("_conditions", F.array_join(F.array_intersect(F.array(*map(F.lit, CONDITIONS)), "_words"), " "))

    # One constant array of templates keeps the plan small, however many there are.
    rows = F.array(*[_template_row(i, name, t) for i, (name, t) in enumerate(templates)])

    def closest(segment: Column) -> Column:
        own, words, conditions = segment["own"], segment["words"], segment["conditions"]

        def compare(t: Column) -> Column:
            n, m = F.size(own), F.size(t["bigrams"])
            fits = n.between(m * low, m * high) & (t["conditions"] == conditions) \
                & ((t["version"] == "") | F.array_contains(words, t["version"]))
            return F.when(fits, F.struct((2.0 * F.size(F.array_intersect(own, t["bigrams"])) / (n + m)).alias("dice"),
                                         t["order"].alias("order"), t["license"].alias("license")))

        return F.array_max(F.transform(rows, compare))

    segment = F.struct(F.col("_own").alias("own"), F.col("_words").alias("words"), F.col("_conditions").alias("conditions"))
    scored = sized.withColumn("_hit", let(segment, closest)).where(F.col("_hit.dice") >= min_dice)
    return (scored.groupBy(id_col, F.col("_hit.license").alias("license"), F.xxhash64("segment").alias("_segment"))
            .agg(F.max("_hit.dice").alias("dice")).groupBy(id_col, "license")
            .agg(F.max("dice").alias("dice"), F.count(F.lit(1)).alias("notices")))
