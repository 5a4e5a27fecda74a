"""Utilities for matching, formatting and masking text spans."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from lexweave.llm.documents import sanitized_text

SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
SPAN_FIELDS = dict(
    kind=pa.string(), start=pa.int32(), end=pa.int32(), by_pattern=pa.bool_()
)


class Span(NamedTuple):
    """A code point range ``[start, end)`` found by a regex pattern or a statistical detector."""

    kind: str
    start: int
    end: int
    by_pattern: bool = False


@dataclass(frozen=True)
class Pattern:
    """A detector for the leftmost non-overlapping matches of ``regex``, filtered by ``accepts``.

    ``regex`` must behave the same in Python and RE2. Where it does not match, any text matching
    ``skip`` is consumed, which keeps the search linear on long runs that cannot contain a match.
    """

    kind: str
    regex: str
    accepts: Callable[[re.Match], bool] = bool
    skip: str = "(?!)"

    def find(self, text: str) -> Iterator[Span]:
        for match in re.finditer(
            f"{self.regex}|(?P<skipped>{self.skip})", text, re.ASCII
        ):
            if match.lastgroup != "skipped" and self.accepts(match):
                yield Span(self.kind, *match.span(), by_pattern=True)


def match_patterns(texts: pa.Array, patterns: Sequence[Pattern]) -> list[list[Span]]:
    """Return the matched spans for each text, prefiltering with RE2 to skip texts with no match."""
    spans = [[] for _ in range(len(texts))]
    for pattern in patterns:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern.regex)
        ).to_pylist():
            spans[row] += pattern.find(texts[row].as_py())
    return spans


def coverage_mask(length: int, spans: Sequence[Span]) -> np.ndarray:
    """Return a boolean mask of the code points covered by any span."""
    covered = np.zeros(length, bool)
    for span in spans:
        covered[span.start : span.end] = True
    return covered


def spans_to_arrow(spans: Sequence[Sequence[Span]]) -> pa.Array:
    """Convert span lists to an Arrow array, each sorted by start. Ties keep their input order."""
    sorted_spans = [
        sorted(text_spans, key=lambda span: span.start) for text_spans in spans
    ]
    return pa.array(sorted_spans, pa.list_(pa.struct(SPAN_FIELDS)))


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def masked_text(spans: Column | str) -> Column:
    """Redact ``text`` by replacing each span with a ``[KIND]`` placeholder.

    Overlapping spans are merged and use the first span's placeholder.
    """

    def mask(text: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in text_spans:
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        return "".join([*parts, text[cursor:]])

    @F.arrow_udf("string")
    def mask_all(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            map(mask, texts.to_pylist(), span_lists.to_pylist()), pa.string()
        )

    return mask_all(sanitized_text(), spans)
