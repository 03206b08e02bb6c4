"""Hashes of words and of word runs for whole Arrow columns of text, computed in NumPy inside Python tasks.

Words are runs of bytes other than ASCII white space, with A-Z in lower case.
A column is worked through in blocks of rows, so memory depends on the block
size and on the longest single text, not on the batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES, BLOCK_ROWS = 1 << 20, 2000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the splitmix64 finaliser)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


# One random number per byte value; capitals share that of their small letter.
_BYTE = mix(np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint64) + _STEP)


def _hash_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in ``data`` and the byte at which it begins; no word crosses one of ``starts``."""
    solid = ~_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    starts = starts[starts < len(data)]
    begins[starts] = solid[starts]
    first = np.flatnonzero(begins)
    if not len(first):
        return np.zeros(0, np.uint64), first
    place = np.arange(len(data), dtype=np.int64)
    place -= np.repeat(first, np.diff(np.append(first, len(data)))) if first[0] == 0 else \
        np.concatenate([np.arange(first[0]), np.repeat(first, np.diff(np.append(first, len(data))))])
    longest = int(place.max()) + 1
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(longest, _STEP, np.uint64), dtype=np.uint64)
        value = np.where(solid, _BYTE[data] * powers[place], np.uint64(0))
        return mix(np.add.reduceat(value, first)), first


def word_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, word hashes of some rows in order, words per row) until all rows are done; a null has no words."""
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        end = min(end, row + BLOCK_ROWS, len(texts))
        at = offsets[row:end + 1] - offsets[row]
        hashes, first = _hash_words(data[offsets[row]:offsets[end]], at[:-1])
        yield row, hashes, np.diff(np.searchsorted(first, at))
        row = end


def run_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``width`` words inside each row, in order, and the row of each run.

    A row with fewer words has one run, its whole sequence; a row without words has none.
    """
    rows = np.repeat(np.arange(len(counts)), counts)
    n = max(0, len(words) - width + 1)
    runs = np.full(n, np.uint64(width), np.uint64)
    with np.errstate(over="ignore"):
        for k in range(width):
            runs = mix(runs * _STEP + words[k:k + n])
    inside = rows[:n] == rows[width - 1:] if n else np.zeros(0, bool)
    runs, at = runs[inside], rows[:n][inside]
    short = np.flatnonzero((counts > 0) & (counts < width))
    if len(short):
        ends = np.cumsum(counts)
        extra = np.empty(len(short), np.uint64)
        for i, r in enumerate(short):
            h = np.full(1, np.uint64(counts[r]), np.uint64)
            with np.errstate(over="ignore"):
                for w in words[ends[r] - counts[r]:ends[r]]:
                    h = mix(h * _STEP + w)
            extra[i] = h[0]
        runs, at = np.concatenate([runs, extra]), np.concatenate([at, short])
        order = np.argsort(at, kind="stable")
        runs, at = runs[order], at[order]
    return runs, at


def distinct_runs(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct run hashes of each row, sorted within the row, and how many each row has."""
    runs, at = run_hashes(words, counts, width)
    ends = np.cumsum(np.bincount(at, minlength=len(counts)))
    sets = [np.unique(part) for part in np.split(runs, ends[:-1])]
    return (np.concatenate(sets) if sets else runs), np.array([len(s) for s in sets], np.int64)
