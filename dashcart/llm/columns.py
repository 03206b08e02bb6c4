"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and use it several times in ``body``."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; an empty array for null or blank text."""
    def inner(parts: Column) -> Column:
        lead = (parts[0] == "").cast("int")
        tail = F.when(F.size(parts) > 1, F.element_at(parts, -1) == "").otherwise(F.lit(False)).cast("int")
        return F.slice(parts, lead + 1, F.size(parts) - lead - tail)

    return let(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", -1), inner)


def count_of(text: Column, chars: str) -> Column:
    """How many code points of ``text`` are among ``chars``."""
    return F.length(F.regexp_replace(text, f"[^{chars}]++", "")).cast("long")


def any_of(conditions: list[Column]) -> Column:
    return reduce(or_, conditions)


def byte_texts(column: pa.Array, limit: int = 4_000_000) -> Iterator[tuple[int, list[bytes]]]:
    """The UTF-8 texts of an Arrow column in parts of about ``limit`` bytes, each with its first row; null is empty."""
    at, size, part = 0, 0, []
    for value in column.cast(pa.large_binary()):
        part.append(value.as_py() or b"")
        size += len(part[-1])
        if size >= limit:
            yield at, part
            at, size, part = at + len(part), 0, []
    if part:
        yield at, part
