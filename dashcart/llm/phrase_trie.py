"""Counts of word phrases in bounded memory: a shallow trie over word ids with hash containers at its ends.

Neighbouring word ids share one hash container. A container that outgrows its
limit bursts: its phrases move to containers one level further down, first one
per leading word, then one per leading pair. When the trie is full, its largest
subtrees leave it whole and the rest stays.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import chain

import numpy as np

WORD_BITS = 21
MOST_WORDS = 1 << WORD_BITS


class _Branch(dict):
    """An inner node: children by the leading bits of their phrases."""


def _containers(node: dict) -> list[dict]:
    return list(chain.from_iterable(map(_containers, node.values()))) if isinstance(node, _Branch) else [node]


class PhraseTrie:
    """Counts of phrases of up to ``longest`` (at most four) words.

    A phrase comes as ``head``, its group and first word id, and ``tail``, its
    further word ids packed from the left with zeros behind.
    """

    def __init__(self, longest: int, most: int = 1_000_000, burst: int = 4096):
        self.longest, self.most, self.burst = longest, most, burst
        self.tail_bits = WORD_BITS * (longest - 1)
        # How far to shift a phrase for the child's place: a block of 64 leading words, the leading word, the leading pair.
        self.levels = [self.tail_bits + 6, self.tail_bits, *([self.tail_bits - WORD_BITS] if longest > 2 else [])]
        self.root = _Branch()

    def add(self, head: np.ndarray, tail: np.ndarray) -> None:
        """Count every phrase in the arrays once."""
        if not len(head):
            return
        order = np.lexsort((tail, head))
        head, tail = head[order], tail[order]
        first = np.flatnonzero(np.concatenate([[True], (head[1:] != head[:-1]) | (tail[1:] != tail[:-1])]))
        counts = np.diff(np.append(first, len(head))).tolist()
        bits = self.tail_bits
        self._add([h << bits | t for h, t in zip(head[first].tolist(), tail[first].tolist())], counts, self.root, 0)

    def _add(self, keys: list[int], counts: list[int], branch: _Branch, level: int) -> None:
        """Put ordered phrases under a branch, one stretch with the same child after the other."""
        shift, at = self.levels[level], 0
        while at < len(keys):
            prefix = keys[at] >> shift
            end = bisect_left(keys, prefix + 1 << shift, at)
            child = branch.get(prefix)
            if isinstance(child, _Branch):
                self._add(keys[at:end], counts[at:end], child, level + 1)
            else:
                if child is None:
                    child = branch[prefix] = {}
                for i in range(at, end):
                    key = keys[i]
                    child[key] = child.get(key, 0) + counts[i]
                if len(child) > self.burst and level + 1 < len(self.levels):
                    branch[prefix] = _Branch()
                    moved = sorted(child)
                    self._add(moved, [child[key] for key in moved], branch[prefix], level + 1)
            at = end

    def spill(self, keep: int | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """Take out the largest subtrees until at most ``keep`` phrases are left, if there are more than ``most``; with 0, take out all.

        Returns the heads, tails and counts of the phrases taken out.
        """
        parts = {prefix: _containers(node) for prefix, node in self.root.items()}
        sizes = {prefix: sum(map(len, held)) for prefix, held in parts.items()}
        left, out = sum(sizes.values()), []
        if keep != 0 and left <= self.most:
            return None
        for prefix in sorted(sizes, key=sizes.get, reverse=True):
            if left <= (self.most // 2 if keep is None else keep):
                break
            left -= sizes[prefix]
            out += parts[prefix]
            del self.root[prefix]
        total, mask = sum(map(len, out)), (1 << self.tail_bits) - 1
        return (np.fromiter((key >> self.tail_bits for held in out for key in held), np.int64, total),
                np.fromiter((key & mask for held in out for key in held), np.int64, total),
                np.fromiter(chain.from_iterable(held.values() for held in out), np.int64, total))
