"""Pack tokenised documents into training sequences by harmonic classes, without a shuffle.

A document of more than half the capacity is in class 1, of more than a third in
class 2, and so on. A bin of class k takes k documents, whole, and is then
closed. What room it has left is filled from longer documents, which must be cut
anyway. Every worker packs its own partition, holding a few sequences' tokens
at a time. At the end it lays what is left back to back and cuts the last
sequence into power-of-two lengths, which need no padding either.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"
LONG_BLANK = 10_000
BLANK_RUN = re.compile(rf"(?<!\s)\s{{{LONG_BLANK}}}")


class ByteTokenizer:
    """Ids of ``<name>.json`` in a tokenizer folder.

    The same vocabulary lies beside it as ranks, which ``tiktoken`` encodes
    several times faster. Two kinds of text go to the ``tokenizers`` library: those
    that spell out the special token, which it knows, and those with very long
    runs of white space, on which the faster one runs out of stack.
    """

    def __init__(self, folder: str | None = None, name: str = "byte_bpe_50k"):
        import tiktoken
        self.path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        with open(f"{self.path}.tiktoken", "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.fast = tiktoken.Encoding(name, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.full = None

    def encode(self, text: str) -> list[int]:
        if SPECIAL not in text and not (len(text) >= LONG_BLANK and BLANK_RUN.search(text)):
            return self.fast.encode_ordinary(text)
        if self.full is None:
            from tokenizers import Tokenizer
            self.full = Tokenizer.from_file(f"{self.path}.json")
        return self.full.encode(text, add_special_tokens=False).ids


class HarmonicPacker:
    """Packs the documents of one worker; ``add`` and ``finish`` yield (doc, start, ids, doc_tokens, sequence, offset)."""

    def __init__(self, capacity: int = 2048, classes: int = 16, most_waiting: int = 64):
        self.capacity, self.classes, self.most_waiting = capacity, classes, most_waiting
        self.bins: dict[int, list[tuple]] = {}
        self.waiting: deque[tuple[int, list[tuple]]] = deque()
        self.loose: deque[tuple] = deque()
        self.loose_tokens = self.sequences = 0

    def add(self, doc: int | None, ids: np.ndarray) -> Iterator[tuple]:
        piece = (doc, 0, ids, len(ids))
        if len(ids) >= self.capacity or len(self.waiting) >= self.most_waiting:
            self._loosen(piece)
        else:
            k = min(self.classes, self.capacity // len(ids))
            own = self.bins.setdefault(k, [])
            own.append(piece)
            if len(own) == k:
                self.waiting.append((self.capacity - sum(len(p[2]) for p in own), self.bins.pop(k)))
        while self.waiting and self.waiting[0][0] <= self.loose_tokens:
            room, own = self.waiting.popleft()
            yield from self._sequence([*own, *self._take(room)])
        while self.loose_tokens >= 2 * self.capacity:
            yield from self._sequence(self._take(self.capacity))

    def finish(self) -> Iterator[tuple]:
        for own in [*(own for _, own in self.waiting), *self.bins.values()]:
            for piece in own:
                self._loosen(piece)
        self.waiting.clear()
        self.bins.clear()
        size = self.capacity
        while self.loose_tokens:
            while size > self.loose_tokens:
                size = 1 << ((size - 1).bit_length() - 1)
            yield from self._sequence(self._take(size))

    def _loosen(self, piece: tuple) -> None:
        self.loose.append(piece)
        self.loose_tokens += len(piece[2])

    def _take(self, tokens: int) -> list[tuple]:
        taken = []
        self.loose_tokens -= tokens
        while tokens:
            doc, start, ids, total = self.loose.popleft()
            if len(ids) > tokens:
                self.loose.appendleft((doc, start + tokens, ids[tokens:], total))
                ids = ids[:tokens]
            taken.append((doc, start, ids, total))
            tokens -= len(ids)
        return taken

    def _sequence(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, ids, total, self.sequences, offset
            offset += len(ids)
        self.sequences += 1


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text: str = "text", capacity: int = 2048, end_id: int = 1,
                   tokenizer_dir: str | None = None, with_ids: bool = False) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``capacity`` tokens.

    Columns: ``id_col``, ``start`` (the document's ids before the piece),
    ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers),
    ``doc_tokens`` (with the closing ``end_id``), ``sequence_id``, ``offset``,
    and ``ids`` if ``with_ids``. Null and empty texts are the closing id alone.
    Repeated rows are packed once each. Sequence ids name the partition in
    their upper bits, so a task that runs again gives the same ones.
    ``tokenizer_dir`` defaults to the TOKENIZER_DIR of the worker.
    """
    schema = "doc long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long" \
        + ", ids array<int>" * with_ids

    def rows(pieces: list[tuple], part: int) -> pa.RecordBatch:
        doc, start, ids, total, sequence, offset = zip(*pieces, strict=True)
        cols = [doc, start, [len(i) for i in ids], [zlib.crc32(i) for i in ids], total, [(part << 40) + s for s in sequence], offset]
        arrays = [pa.array(c, pa.int64()) for c in cols] + ([pa.array([i.tolist() for i in ids], pa.list_(pa.int32()))] if with_ids else [])
        return pa.RecordBatch.from_arrays(arrays, [c.split()[0] for c in schema.split(", ")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer, ready = None, HarmonicPacker(capacity), []
        part = TaskContext.get().partitionId()
        for b in batches:
            tokenizer = tokenizer or ByteTokenizer(tokenizer_dir)
            for doc, value in zip(b.column(0).to_pylist(), b.column(1), strict=True):
                ids = np.array([*tokenizer.encode(value.as_py() or ""), end_id], "<u4")
                ready.extend(packer.add(doc, ids))
                if len(ready) >= 5000:
                    yield rows(ready, part)
                    ready = []
        ready.extend(packer.finish())
        if ready:
            yield rows(ready, part)

    packed = docs.select(F.col(id_col).cast("long"), F.col(text)).mapInArrow(run, schema)
    return packed.withColumnRenamed("doc", id_col)
