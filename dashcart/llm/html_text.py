"""Main text of web pages by tag-path ratios.

Every text block of a page belongs to a path of tags from the root. Blocks of an
article share a path, and that path carries much text and punctuation per
block, while menus and footers have paths with short, unpunctuated blocks. Per
path, the mean text length and the mean number of punctuation marks are
taken; both are smoothed over neighbouring blocks and multiplied. Blocks whose
score is above the page's threshold are content. The article or main element with
most of their text, or else the smallest container around nearly all of it, is
the article, and all its blocks are kept, so that headings, tables and one-line
paragraphs survive. Elements that never hold article text
(navigation, forms, scripts, adverts, comment threads) take no part, unless they
turn out to wrap the page's text: a layout named after its sidebar, or a form around
the whole page.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Elements whose content is not markup; those that are not text at all; blocks; elements without an end tag.
RAW = ("script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp")
HIDDEN = {*RAW, "head", "nav", "footer", "aside", "form", "button", "select", "svg", "canvas", "object", "menu", "dialog",
          "video", "audio", "label", "input"}
BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt", "fieldset",
          "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header", "hr", "html", "li", "main",
          "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
# Parts of a text, which never are the container of a whole article.
PARTS = {"p", "li", "blockquote", "pre", "ul", "ol", "dl", "dt", "dd", "table", "thead", "tbody", "tfoot", "tr", "td", "th", "figure",
         "figcaption", "details", "summary", "address", "header", "h1", "h2", "h3", "h4", "h5", "h6"}
ARTICLE = "article"
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
CLOSES_ITSELF = {"p", "li", "dt", "dd", "tr", "td", "th", "option", "thead", "tbody", "tfoot"}
# Hidden parts that may stand inside a line of text.
INLINE_HIDDEN = HIDDEN - BLOCKS - VOID - set(RAW)
NOISE = re.compile(r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|cookies?|consent|disqus|footer|masthead"
                   r"|menu|nav|navbar|navigation|newsletter|notice|pagination|popup|promo|related|replies|respond|share|sharing"
                   r"|sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
# A quote opens a value only after an equals sign; a stray one is an ordinary character of the tag.
MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*\"[^\"]*(?:\"|$)|=\s*'[^']*(?:'|$)|[^>])*+)(?:>|$)", re.S)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
SPACE = re.compile(r"\s+")
PUNCTUATION = re.compile(r"[.,;:!?…]")


def _without_side_parts(found: list[tuple[tuple[str, ...], str, dict[int, str]]]) -> list[tuple[tuple[str, ...], str]]:
    """Drop the blocks inside side parts, but not those of a wrapper around most of the page's prose.

    A long comment thread is no such wrapper: the page's title stands outside it.
    """
    prose = [(path, len(t), parts) for path, t, parts in found if PUNCTUATION.search(t)]
    held: dict[int, int] = defaultdict(int)
    for _, size, parts in prose:
        for part in parts:
            held[part] += size
    total = sum(size for _, size, _ in prose)

    def around(parts: dict[int, str]) -> dict[int, str]:
        """The side parts that count for a block: an article with most of the page's prose is free of those outside it."""
        start = max((part for part, tag in parts.items() if tag == ARTICLE and 2 * held[part] > total), default=-1)
        return {part: tag for part, tag in parts.items() if part > start and tag != ARTICLE}

    titles = [parts for path, _, parts in found if path and path[-1].split(".")[0] == "h1"]
    wrappers = {part for _, _, parts in prose for part, tag in parts.items()
                if 2 * held[part] > total and (tag == "form" or all(part in t for t in titles))}
    return [(path, text) for path, text, parts in found if around(parts).keys() <= wrappers]


def text_blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The page's visible text blocks in order, each with its path of block elements from the root."""
    found: list[tuple[tuple[str, ...], str, dict[int, str]]] = []
    # Element, its step in the path, whether it or a parent is hidden, and the side parts around it by their place in the page.
    stack: list[tuple[str, str, bool, dict[int, str]]] = []
    parts: list[str] = []

    def flush() -> None:
        if parts:
            text = SPACE.sub(" ", html.unescape("".join(parts))).strip()
            if text and not (stack and stack[-1][2]):
                found.append((tuple(step for _, step, _, _ in stack), text, stack[-1][3] if stack else {}))
            parts.clear()

    at = 0
    while m := MARKUP.search(page, at):
        parts.append(page[at:m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if not tag:
            continue
        if m[1]:
            if tag in BLOCKS:
                flush()
            for k in range(len(stack) - 1, -1, -1):
                if stack[k][0] == tag:
                    flush()
                    del stack[k:]
                    break
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*>?", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in INLINE_HIDDEN:
            end = None if m[3].endswith("/") else re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = end.end() if end else at
            continue
        if tag in BLOCKS or tag in HIDDEN and tag not in VOID:
            flush()
        if tag in VOID:
            if tag == "br":
                parts.append(" ")
            continue
        if tag in BLOCKS or tag in HIDDEN:
            while stack and stack[-1][0] == "p" and tag in BLOCKS or stack and stack[-1][0] == tag and tag in CLOSES_ITSELF:
                stack.pop()
            names = " ".join(next(filter(None, n), "") for n in NAMES.findall(m[3]))
            inside = any(e in ("article", "main") for e, _, _, _ in stack)
            noisy = bool(NOISE.search(names))
            hidden = bool(stack and stack[-1][2]) or (tag in HIDDEN and tag != "form") or (tag == "header" and not inside)
            sides = stack[-1][3] if stack else {}
            if tag == "main":
                hidden, sides = False, {}
            elif tag == "form" or noisy and tag not in ("html", "body"):
                sides = sides | {at: "side part" if tag == ARTICLE else tag}
            elif tag == ARTICLE:
                sides = sides | {at: ARTICLE}
            stack.append((tag, tag + ("." + names.split()[0].lower() if names else ""), hidden, sides))
    parts.append(page[at:])
    flush()
    return _without_side_parts(found)


def _smoothed(values: np.ndarray) -> np.ndarray:
    kernel = np.exp(-np.arange(-2, 3) ** 2 / 2.0)
    weights = np.convolve(np.ones(len(values)), kernel, "full")[2:-2]
    return np.convolve(values, kernel, "full")[2:-2] / weights


def _container(weight: dict[tuple[str, ...], float]) -> tuple[str, ...]:
    """Path of the article, from the content text under every path."""
    def kind(path: tuple[str, ...]) -> str:
        return path[-1].split(".")[0] if path else ""

    total = weight[()]
    marked = {p: w for p, w in weight.items() if kind(p) in ("article", "main") and w >= 0.5 * total}
    fitting = marked or {p: w for p, w in weight.items() if kind(p) not in PARTS}
    most = max(fitting.values())
    return max((p for p, w in fitting.items() if w >= 0.9 * most), key=len)


def main_text(page: str | None) -> str:
    """The article text of one page: its blocks in order, one per line; empty if there is none."""
    blocks = text_blocks(page or "")
    if not blocks:
        return ""
    length = np.array([len(t) for _, t in blocks], float)
    marks = np.array([len(PUNCTUATION.findall(t)) for _, t in blocks], float)
    own = defaultdict(list)
    for i, (path, _) in enumerate(blocks):
        own[path].append(i)
    ratio, stops = np.zeros(len(blocks)), np.zeros(len(blocks))
    for places in own.values():
        ratio[places], stops[places] = length[places].mean(), marks[places].mean()
    score = _smoothed(ratio) * (1 + _smoothed(stops))
    content = score >= min(score.mean(), score.max()) * 0.5
    weight: dict[tuple[str, ...], float] = defaultdict(float)
    for i in np.flatnonzero(content):
        path = blocks[i][0]
        for depth in range(len(path) + 1):
            weight[path[:depth]] += length[i]
    article = _container(weight)
    inside = [path[:len(article)] == article for path, _ in blocks]
    first = inside.index(True)
    titles = [i for i, (path, _) in enumerate(blocks) if path and path[-1].split(".")[0] == "h1"]
    if titles and titles[0] < first and not any(inside[i] for i in titles):
        # The title stands before the container of the text, perhaps with a byline in between.
        start = max(i for i in titles if i < first)
        inside[start:first] = [True] * (first - start)
    return "\n".join(t for (_, t), kept in zip(blocks, inside, strict=True) if kept)


def extract_text(pages: DataFrame, html_col: str = "html", out_col: str = "text") -> DataFrame:
    """Append ``out_col`` with the main text of each page, replacing a column of that name.

    Null and empty pages, and pages without an article, give an empty text.
    Every row is read whole and on its own, so the order and number of rows stay.
    """
    @F.pandas_udf("string")
    def texts(column):
        return column.map(main_text)

    return pages.withColumn(out_col, texts(F.coalesce(F.col(html_col), F.lit(""))))
