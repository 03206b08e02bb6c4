"""Toxic spans and document scores from a linear-chain conditional random field.

Only documents carry labels, so token labels are derived first: words and word
beginnings that are over-represented in toxic documents, by a likelihood-ratio
test, mark the tokens of toxic documents. A beginning that is harmless once may
mark a toxic text where several words share it, so that counts as a cue of its own. A chain
with the states "fine" and "toxic" is trained on these sequences. For every document,
forward-backward gives each word's probability of being toxic; a document's score is a
logistic function of its strongest word and of the expected number of toxic words.

The model is fitted on the driver from a bounded sample of labelled documents.
Scoring reads every text whole. For speed it works on passages of 64 words side
by side, and hands each passage the chain's state before and after it, so the
result is that of one chain over the whole text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"\w+")
PASSAGE = 64
BEGINNINGS = (4, 5, 6)


def _words(text: str) -> list[str]:
    """Lower-cased words. Each is lower-cased alone, as that can change a text's length and its word borders."""
    return [w.lower() for w in WORD.findall(text)]


def _cues(word: str) -> list[str]:
    """The word itself, and its beginnings marked with a star."""
    return [word, *[word[:n] + "*" for n in BEGINNINGS if len(word) >= n]]


@dataclass
class ToxicityModel:
    """Weights of the chain (``cues``, ``bias``, ``moves`` between states) and of the document score.

    A cue is a word, a beginning (``abcd*``) or a beginning that several words of the text share (``abcd**``).
    A word counts for the first cue that it fits.
    """

    cues: dict[str, float] = field(default_factory=dict)
    bias: float = -6.0
    moves: tuple[float, float] = (0.0, 0.0)  # into "toxic" from "fine", and from "toxic"
    score: tuple[float, float, float] = (-4.0, 4.0, 2.0)

    def document_score(self, top: np.ndarray, expected: np.ndarray) -> np.ndarray:
        a, b, c = self.score
        return 1 / (1 + np.exp(-(a + b * top + c * np.log1p(expected))))


class _CueFinder(dict):
    """Finds the first fitting cue of each word; remembers a bounded number of words between calls."""

    def __init__(self, cues: Iterable[str], most: int = 200_000):
        super().__init__()
        self.place = {c: i for i, c in enumerate(cues)}
        self.none, self.most = len(self.place), most

    def __missing__(self, word: str) -> tuple[int, int]:
        own = _cues(word)
        value = self[word] = (min(self.place.get(c, self.none) for c in own),
                              min([self.place.get(c + "*", self.none) for c in own[1:]], default=self.none))
        return value

    def find(self, tokens: list[list[str]]) -> np.ndarray:
        """Place of every word's cue in the list of cues, or the list's length for none."""
        if len(self) > self.most:
            self.clear()
        counts = [len(ws) for ws in tokens]
        alone, shared = np.array([self[w] for ws in tokens for w in ws], int).reshape(-1, 2).T
        at = np.flatnonzero(shared < self.none)
        if len(at):
            text = np.repeat(np.arange(len(tokens)), counts)[at]
            _, group, size = np.unique(text * self.none + shared[at], return_inverse=True, return_counts=True)
            at = at[size[group] >= 2]
            alone[at] = np.minimum(alone[at], shared[at])
        return alone


def _emissions(model: ToxicityModel, finder: _CueFinder, tokens: list[list[str]]) -> np.ndarray:
    """Score of every word for the toxic state."""
    return model.bias + np.array([*model.cues.values(), 0.0])[finder.find(tokens)]


def marginals(emissions: np.ndarray, real: np.ndarray, moves: tuple[float, float], before: np.ndarray | float = 1.0,
              after: np.ndarray | float = 1.0) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward for many passages at once (rows: passages, columns: words).

    Returns the probability of the toxic state per word, and of staying in it
    from the word before. ``real`` is false for padding after a passage's end.
    ``before`` and ``after`` (rows: states, columns: passages) weigh the states of
    the first and last word by the text around the passage.
    """
    n, steps = emissions.shape
    pot = np.where(real, np.exp(np.clip(emissions, -30, 30)), 1.0)
    enter, stay = np.exp(moves[0]), np.exp(moves[1])
    forward, backward = np.empty((2, n, steps)), np.ones((2, n, steps))
    forward[0, :, 0], forward[1, :, 0] = 1.0, np.where(real[:, 0], pot[:, 0], 0.0)
    forward[:, :, 0] *= before
    backward[:, :, -1] *= after
    forward[:, :, 0] /= forward[:, :, 0].sum(0)
    for t in range(1, steps):
        fine, toxic = forward[:, :, t - 1]
        forward[0, :, t] = fine + toxic
        forward[1, :, t] = np.where(real[:, t], (fine * enter + toxic * stay) * pot[:, t], 0.0)
        forward[:, :, t] /= forward[:, :, t].sum(0)
    for t in range(steps - 2, -1, -1):
        fine = backward[0, :, t + 1]
        toxic = np.where(real[:, t + 1], backward[1, :, t + 1] * pot[:, t + 1], 0.0)
        backward[0, :, t], backward[1, :, t] = fine + toxic * enter, fine + toxic * stay
        backward[:, :, t] /= backward[:, :, t].sum(0)
    joint = forward * backward
    p = joint[1] / joint.sum(0)
    both = np.zeros((n, steps))
    ahead = pot[:, 1:] * backward[1, :, 1:] * real[:, 1:]
    from_toxic, from_fine = forward[1, :, :-1] * stay * ahead, forward[0, :, :-1] * enter * ahead
    rest = (forward[0, :, :-1] + forward[1, :, :-1]) * backward[0, :, 1:]
    both[:, 1:] = from_toxic / (from_toxic + from_fine + rest)
    return p * real, both


def _passages(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word goes in a matrix of passages, and each document's first passage."""
    rows = -(-counts // PASSAGE)
    first = np.concatenate([[0], np.cumsum(rows)])
    starts = np.concatenate([[0], np.cumsum(counts)])[:-1]
    within = np.arange(counts.sum()) - np.repeat(starts, counts)
    return np.repeat(first[:-1] * PASSAGE, counts) + within, first


def _surroundings(grid: np.ndarray, real: np.ndarray, first: np.ndarray, moves: tuple[float, float]) -> tuple[np.ndarray, np.ndarray]:
    """What the text before and after each passage says about the states of its first and last word."""
    before, after = np.ones((2, len(grid))), np.ones((2, len(grid)))
    rows = np.diff(first)
    long = np.flatnonzero(np.repeat(rows > 1, rows))
    if not len(long):
        return before, after
    step = np.array([[1.0, np.exp(moves[0])], [1.0, np.exp(moves[1])]])
    pot = np.where(real[long], np.exp(np.clip(grid[long], -30, 30)), 0.0)
    through = np.zeros((len(grid), 2, 2))  # from the first word's state to the last word's, up to a factor
    part = np.zeros((len(long), 2, 2))
    part[:, 0, 0], part[:, 1, 1] = 1.0, pot[:, 0]
    for t in range(1, grid.shape[1]):
        part = part @ step
        part[:, :, 1] *= pot[:, t, None]
        part /= part.sum((1, 2), keepdims=True)
    through[long] = part
    for k in range(1, rows.max()):
        at = first[:-1][rows > k] + k
        state = np.einsum("sn,nse->ne", before[:, at - 1], through[at - 1]) @ step
        before[:, at] = (state / state.sum(1, keepdims=True)).T
    for k in range(rows.max() - 1, 0, -1):
        at = first[:-1][rows > k] + k
        state = np.einsum("nse,en->ns", through[at], after[:, at]) @ step.T
        after[:, at - 1] = (state / state.sum(1, keepdims=True)).T
    return before, after


def word_probabilities(model: ToxicityModel, emissions: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability of being toxic for every word of several documents, given the documents' word counts."""
    place, first = _passages(counts)
    grid = np.zeros(first[-1] * PASSAGE)
    real = np.zeros(len(grid), bool)
    grid[place], real[place] = emissions, True
    if not len(grid):
        return grid
    grid, real = grid.reshape(-1, PASSAGE), real.reshape(-1, PASSAGE)
    return marginals(grid, real, model.moves, *_surroundings(grid, real, first, model.moves))[0].reshape(-1)[place]


def _summaries(p: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per document: the strongest word, and the expected number of toxic words among the likely ones."""
    doc = np.repeat(np.arange(len(counts)), counts)
    top = np.zeros(len(counts))
    np.maximum.at(top, doc, p)
    return top, np.bincount(doc, np.where(p >= 0.5, p, 0.0), len(counts))


def _unrelated(tokens: list[list[str]], run: int = 8) -> list[int]:
    """Places of the documents that share no run of words with an earlier one; copies would count as evidence many times."""
    seen: set[int] = set()
    kept = []
    for i, words in enumerate(tokens):
        runs = {hash(tuple(words[k:k + run])) for k in range(max(1, len(words) - run + 1))}
        if seen.isdisjoint(runs):
            kept.append(i)
        seen |= runs
    return kept


def _strong_cues(tokens: list[list[str]], labels: np.ndarray, min_evidence: float) -> list[str]:
    """Cues that stand mostly in toxic texts, strongest first."""
    seen = (Counter(), Counter())
    for words, label in zip(tokens, labels, strict=True):
        found = {c for w in set(words) for c in _cues(w)}
        shared = Counter(w[:n] for w in words for n in BEGINNINGS if len(w) >= n)
        seen[label].update(found | {b + "**" for b, n in shared.items() if n >= 2})
    share = labels.mean()
    strong = {}
    for cue, a in seen[1].items():
        b = seen[0][cue]
        rate = a / (a + b)
        evidence = 2 * (a * np.log(rate / share) + (b * np.log((1 - rate) / (1 - share)) if b else 0.0))
        if rate > max(0.7 if cue.endswith("**") else 0.9, share) and evidence >= min_evidence:
            strong[cue] = evidence
    return sorted(strong, key=lambda c: (-strong[c], c))


def fit(texts: list[str], toxic: list[int], min_evidence: float = 30.0, steps: int = 50, passages: int = 3000) -> ToxicityModel:
    """Fit the chain and the document score to labelled texts. Without both labels, the model keeps its low default scores.

    ``min_evidence`` is the least likelihood ratio (twice its logarithm) of a cue. The chain learns from at most
    ``passages`` passages of 64 words with a cue and as many without; the cues and the document score use all texts.
    """
    model, tokens = ToxicityModel(), [_words(t) for t in texts]
    kept = _unrelated(tokens)
    tokens, labels = [tokens[i] for i in kept], np.array([toxic[i] for i in kept], int)
    if not 0 < labels.sum() < len(labels):
        return model
    strong = _strong_cues(tokens, labels, min_evidence)
    counts = np.array([len(w) for w in tokens])
    finder = _CueFinder(strong)
    cue = (finder.find(tokens) + 1) % (len(strong) + 1)  # 0 for none
    place, first = _passages(counts)
    target = (cue > 0) & (np.repeat(labels, counts) == 1)
    # Passages without a cue all look alike, so a few of them are enough to learn the background.
    grid, real, truth = np.zeros(first[-1] * PASSAGE, int), np.zeros(first[-1] * PASSAGE, bool), np.zeros(first[-1] * PASSAGE)
    grid[place], real[place], truth[place] = cue, True, target
    grid, real, truth = (x.reshape(-1, PASSAGE) for x in (grid, real, truth))
    busy = grid.any(axis=1)
    keep = np.concatenate([np.flatnonzero(busy)[:passages], np.flatnonzero(~busy)[:passages]])
    grid, real, truth = grid[keep], real[keep], truth[keep]
    weights = np.zeros(len(strong) + 3)  # one per cue, after the bias and the two moves
    weights[0] = -4.0
    speed, spread = np.zeros_like(weights), np.zeros_like(weights)
    pairs = truth[:, 1:] * truth[:, :-1]
    for step in range(1, steps + 1):
        value = weights[0] + np.where(grid > 0, weights[grid + 2], 0.0)
        p, both = marginals(value, real, (weights[1], weights[2]))
        error = truth - p
        entered, stayed = truth[:, 1:].sum() - pairs.sum(), pairs.sum()
        slope = np.concatenate([[error.sum(), entered - (p[:, 1:] - both[:, 1:]).sum(), stayed - both[:, 1:].sum()],
                                np.bincount(grid.reshape(-1), error.reshape(-1), len(strong) + 1)[1:]]) - 0.1 * weights
        speed, spread = 0.9 * speed + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights += 0.3 * (speed / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    model = ToxicityModel({c: float(w) for c, w in zip(strong, weights[3:], strict=True)}, float(weights[0]),
                          (float(weights[1]), float(weights[2])))
    p = word_probabilities(model, _emissions(model, finder, tokens), counts)
    top, expected = _summaries(p, counts)
    x = np.column_stack([np.ones(len(labels)), top, np.log1p(expected)])
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    beta = np.zeros(3)
    for _ in range(25):  # Newton steps of a lightly regularised logistic regression
        q = 1 / (1 + np.exp(-x @ beta))
        w = balance * q * (1 - q)
        beta += np.linalg.solve((x * w[:, None]).T @ x + 0.5 * np.eye(3), x.T @ (balance * (labels - q)) - 0.5 * beta)
    model.score = tuple(map(float, beta))
    return model


def training_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text: str = "text", label: str = "toxic",
                    per_label: int = 1500, max_chars: int = 20_000) -> tuple[list[str], list[int]]:
    """At most ``per_label`` labelled texts of each label with up to ``max_chars`` characters, chosen by a hash of their id."""
    known = labels.where(F.col(label).isin(0, 1)).select(id_col, F.col(label).cast("int").alias("_label")).distinct()
    order = F.xxhash64(F.col(id_col))
    picked = known.where("_label = 1").orderBy(order, id_col).limit(per_label) \
        .union(known.where("_label = 0").orderBy(order, id_col).limit(per_label))
    rows = (docs.select(id_col, text).where(F.length(text) <= max_chars).join(F.broadcast(picked), id_col)
            .select(text, "_label").limit(3 * per_label).collect())
    return [r[0] for r in rows], [r[1] for r in rows]


def score_documents(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1) and ``spans``: start, end (code points) and probability of every toxic word.

    Null and empty texts get the score of a text without toxic words. Repeated rows are scored alike.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _CueFinder(model.cues)
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                texts = [t or "" for t in part.column(1).to_pylist()]
                tokens = [_words(t) for t in texts]
                counts = np.array([len(w) for w in tokens])
                p = word_probabilities(model, _emissions(model, finder, tokens), counts)
                top, expected = _summaries(p, counts)
                ends = np.cumsum(counts)
                spans: list[list[dict]] = [[] for _ in texts]
                for i in np.flatnonzero(top >= 0.5):
                    places = [m.span() for m in WORD.finditer(texts[i])]
                    own = p[ends[i] - counts[i]:ends[i]]
                    spans[i] = [{"start": places[k][0], "end": places[k][1], "probability": own[k]} for k in np.flatnonzero(own >= 0.5)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(model.document_score(top, expected)),
                     pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])))],
                    ["id", "score", "spans"])

    return docs.select(F.col(id_col).cast("long"), F.col(text)).mapInArrow(
        run, "id long, score double, spans array<struct<start:int,end:int,probability:double>>").withColumnRenamed("id", id_col)
