"""Line-first cleaning: judge every line, drop the failing ones, then reject documents that lost too much.

A line fails when it reads as something other than prose:

* symbols and navigation: over one character in twenty is a symbol, a menu separator or an exclamation mark
  (``a### b***``, ``home | news | shop``, ``NEWS!! TODAY!!``),
* boilerplate: a short line with a stock phrase of web pages (cookie notices, sign-up prompts, script warnings),
* punctuation: a long line without a single sentence mark of any script (Thai and Lao do without them).

Everything is a projection over the document's own row, so there is no shuffle,
and a hot source or a group of copies cannot make one task slow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import count_of, let, words

SYMBOLS = "#*$%&|<>"
BOILERPLATE = (r"(?i)\b(?:accept (?:all )?cookies|we use cookies|cookie policy|enable javascript|all rights reserved"
               r"|privacy policy|terms of (?:use|service)|sign up (?:now|for)|log in to|subscribe to our|click here"
               r"|read more|share (?:this|on)|lorem ipsum)\b")

# Beside the Latin marks, the punctuation of other scripts (danda, Urdu and Ethiopic full stops) without commas and full-width symbols.
SENTENCE_MARKS = (r"[.!?:;…\p{IsThai}\p{IsLao}]|[\p{Po}&&[^\x{0}-\x{36F}\x{2000}-\x{206F}\x{55D}\x{60C}\x{66A}-\x{66D}\x{7F8}\x{1363}\x{1802}\x{1808}"
                  r"\x{3001}\x{FE10}\x{FE11}\x{FE50}\x{FE51}\x{FE5F}-\x{FE6B}\x{FF02}-\x{FF0C}\x{FF0F}\x{FF20}\x{FF3C}\x{FF64}]]")


def _line_passes(line: Column, max_mark_share: float, max_boilerplate_chars: int, max_run_chars: int) -> Column:
    marks = F.length(F.regexp_replace(line, f"[^{SYMBOLS}!]++", ""))
    size = F.length(line)
    return ~((marks > F.greatest(F.lit(3), size * F.lit(max_mark_share)))
             | ((size <= max_boilerplate_chars) & line.rlike(BOILERPLATE))
             | ((size >= max_run_chars) & ~line.rlike(SENTENCE_MARKS)))


def window_hashes(tokens: Column, width: int = 3) -> Column:
    """A 64-bit hash of every window of ``width`` neighbouring words."""
    every = F.transform(tokens, lambda x, i: F.xxhash64(x, *[F.get(tokens, i + k) for k in range(1, width)]))
    return F.slice(every, F.lit(1), F.greatest(F.size(tokens) - (width - 1), F.lit(0)))


def repeated_window_words(hashes: Column, width: int = 3) -> Column:
    """How many words lie in a window that occurs at least twice, from the hashes of all windows in order.

    One sort brings equal windows together, so the cost stays near linear for
    very long texts.
    """
    def covered(found: Column) -> Column:
        last = F.lit(width)
        gaps = F.transform(found, lambda p, i: F.least(last, F.coalesce(F.get(found, i + 1) - p, last)))
        return F.aggregate(gaps, F.lit(0), lambda a, g: a + g)

    def positions(ranked: Column) -> Column:
        twins = F.filter(ranked, lambda w, i: (F.get(ranked, i - 1)["h"] == w["h"]) | (F.get(ranked, i + 1)["h"] == w["h"]))
        return F.sort_array(F.transform(twins, lambda w: w["i"]))

    ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)) \
        .otherwise(let(let(ranked, positions), covered)).cast("long")


def score_lines(docs: DataFrame, text: str = "text", max_mark_share: float = 0.05, max_boilerplate_chars: int = 120,
                max_run_chars: int = 400, max_lost_share: float = 0.3, min_words: int = 50,
                max_repeat_share: float = 0.5) -> DataFrame:
    """Append text statistics, the cleaned text and the verdict to every document.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``clean_text`` (the passing lines, in order),
    ``lost_share`` (characters lost with failing lines over all characters),
    ``base_failed`` (under ``min_words`` words, or more than ``max_repeat_share``
    of them in repeated three-word windows) and ``kept``. A column of the input
    with one of these names is replaced. Null and empty texts have zero counts
    and are not kept. Repeated rows are judged alike and all stay.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "clean_text", "lost_share",
             "base_failed", "kept"]
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.split(whole, "\n", -1)
    passing = F.filter(lines, lambda x: _line_passes(x, max_mark_share, max_boilerplate_chars, max_run_chars))
    filled = F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    n, repeats = F.col("n_words"), F.col("n_repeat_words")
    return (docs.drop(*[c for c in added if c != text])
            .withColumns({"_words": words(F.col(text)), "_filled": filled})
            .withColumn("_windows", window_hashes(F.col("_words")))
            .withColumns({"n_words": F.size("_words").cast("long"),
                          "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                          "n_symbols": count_of(whole, SYMBOLS),
                          "n_dup_lines": (F.size("_filled") - F.size(F.array_distinct("_filled"))).cast("long"),
                          "n_repeat_words": repeated_window_words(F.col("_windows")),
                          "clean_text": F.array_join(passing, "\n")})
            .drop("_words", "_filled", "_windows")
            .withColumns({"lost_share": F.when(F.length(whole) > 0, 1 - F.length("clean_text") / F.length(whole))
                          .otherwise(F.lit(0.0)),
                          "base_failed": (n < min_words) | (repeats > n * F.lit(max_repeat_share))})
            # The row number holds a filter on the verdict above this projection. Pushed below, it would
            # be rewritten in terms of the text and split the text again for every word.
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost_share)
                        & (F.monotonically_increasing_id() >= 0)))
