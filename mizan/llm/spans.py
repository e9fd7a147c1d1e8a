"""Spans found in texts, and texts rewritten with a map back to the source."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_right
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame

from mizan.llm.common import map_batches

#: kind, start, end in code points, end exclusive.
Span = tuple[str, int, int]


class Rewritten:
    """A text made from another one, with the source span of each of its characters.

    ``pieces`` are (start in the new text, source start, source end, even):
    an even piece maps character by character, any other as a whole.
    """

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.pieces: list[tuple[int, int, int, bool]] = []
        self.length = 0

    def add(self, text: str, start: int, end: int) -> None:
        if text:
            self.pieces.append((self.length, start, end, len(text) == end - start))
            self.parts.append(text)
            self.length += len(text)

    @property
    def text(self) -> str:
        return "".join(self.parts)

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Source span of the new text's characters from ``start`` up to ``end``."""
        def piece(i: int) -> tuple[int, int, int, bool]:
            return self.pieces[bisect_right(self.pieces, (i, float("inf"))) - 1]
        at, low, high, even = piece(start)
        first = low + start - at if even else low
        at, low, high, even = piece(end - 1)
        return first, low + end - at if even else high


def rewrite(text: str, pattern: re.Pattern[str], new: Callable[[re.Match[str]], str | None]) -> Rewritten | None:
    """``text`` with each match replaced, or None if nothing changes. A replacement of None keeps the match."""
    return replace(text, ((*m.span(), new(m)) for m in pattern.finditer(text)))


def replace(text: str, parts: Iterable[tuple[int, int, str | None]]) -> Rewritten | None:
    """``text`` with each part (start, end, replacement) replaced, as in ``rewrite``."""
    out, at = Rewritten(), 0
    for start, end, put in parts:
        if put is not None and put != text[start:end]:
            out.add(text[at:start], at, start)
            out.add(put, start, end)
            at = end
    if not at:
        return None
    out.add(text[at:], at, len(text))
    return out


def beyond(found: Iterable[Span], plain: Iterable[Span]) -> list[Span]:
    """The spans of ``found`` that lie in no span of ``plain`` of their kind. Plain spans of a kind don't overlap."""
    known: dict[str, list[tuple[int, int]]] = {}
    for kind, start, end in sorted(plain):
        known.setdefault(kind, []).append((start, end))

    def within(kind: str, start: int, end: int) -> bool:
        spans = known.get(kind, [])
        i = bisect_right(spans, (start, float("inf")))
        return i > 0 and spans[i - 1][1] >= end
    return [s for s in found if not within(*s)]


def joined(spans: Iterable[Span], kinds: tuple[str, ...]) -> str:
    """``kind:start:end`` by start, then by kind as listed, comma-joined."""
    order = {k: i for i, k in enumerate(kinds)}
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(set(spans), key=lambda s: (s[1], order[s[0]], s[2])))


def scan(docs: DataFrame, base: Callable[[str], list[Span]], more: Callable[[str, list[Span]], list[Span]],
         kinds: tuple[str, ...]) -> DataFrame:
    """``doc_id``, the number of base spans per kind, their checksum, and all spans with those that ``more`` adds."""
    names = ["doc_id", *[f"n_{k}" for k in kinds], "base_sha256", "spans"]

    def run(b: pa.RecordBatch) -> pa.RecordBatch:
        out: list[list] = [[] for _ in names[1:]]
        for text in b.column(1).to_pylist():
            found = base(text) if text else []
            counts = [sum(k == s[0] for s in found) for k in kinds]
            every = found + more(text, found) if text else found
            for column, value in zip(out, [*counts, hashlib.sha256(joined(found, kinds).encode()).hexdigest(), joined(every, kinds)]):
                column.append(value)
        return pa.RecordBatch.from_arrays([b.column(0), *map(pa.array, out)], names=names)
    schema = ", ".join(f"{n} {'string' if n in ('base_sha256', 'spans') else 'long'}" for n in names)
    return map_batches(docs.select("doc_id", "text"), run, schema)
