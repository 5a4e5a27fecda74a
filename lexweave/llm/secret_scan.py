"""Detect credentials in text using known patterns and entropy.

A candidate is a long run of characters used in keys. It is flagged as a secret if it contains a
window from a single character class whose Shannon entropy is close to that of a random key of
that class.
"""

from __future__ import annotations

import re
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lexweave.llm.arrays import (
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    runs,
)
from lexweave.llm.documents import map_texts
from lexweave.llm.spans import (
    SPANS_SCHEMA,
    Pattern,
    Span,
    coverage_mask,
    match_patterns,
    spans_to_arrow,
)

SECRET_PATTERNS = (
    Pattern(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        accepts=lambda match: len(match[1]) >= 8,
    ),
    Pattern("access", r"AKIA[A-Z0-9]{12,}"),
    Pattern("hex", r"[0-9a-f]{32,}"),
)

# Fixed-point scale for sums of c * log2(c), so the sliding window accumulates no rounding error.
UNITS_PER_BIT = 2**24


@dataclass(frozen=True)
class CharacterClass:
    """An ASCII alphabet with a ``window`` size and an entropy threshold in ``bits`` per character.

    A flagged window must also contain at least ``of_each_case`` uppercase letters and at least
    that many lowercase letters.
    """

    alphabet: str
    window: int
    bits: float
    of_each_case: int = 0


# At least 98% of random windows reach each threshold.
CLASSES = (
    CharacterClass(string.hexdigits, window=24, bits=3.0),
    CharacterClass(string.ascii_uppercase + string.digits, window=20, bits=3.45),
    CharacterClass(string.ascii_lowercase + string.digits, window=24, bits=3.65),
    CharacterClass(string.ascii_letters + string.digits, window=20, bits=3.65),
    CharacterClass(string.ascii_letters + string.digits + "+/_-", window=32, bits=4.25),
    # In a window this short, paths and snake_case names have as much entropy as keys. They use a
    # single case, so require mixed case to exclude them.
    CharacterClass(
        string.ascii_letters + string.digits + "+/_-",
        window=20,
        bits=3.65,
        of_each_case=2,
    ),
)


@dataclass(frozen=True)
class AllowList:
    """Rules for high-entropy strings that should not be reported as secrets.

    A candidate is allowed if it is in ``values``, contains a match of the ``holding`` regex, or
    directly follows a match of the ``after`` regex within the preceding 32 characters. The
    defaults cover plain words and identifiers, UUIDs, integrity hashes, alphabets, placeholders,
    inline images and labelled checksums.
    """

    values: frozenset[str] = frozenset()
    holding: str = (
        r"^(?:[A-Z]?[a-z]{3,}+|[A-Z]{3,}+(?![a-z])|[0-9]++(?![A-Za-z])|[/_+-])++$"
        r"|^[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$"
        r"|^sha(?:1|256|384|512)-"
        r"|(?i:abcdefgh|0123456789|example|placeholder)"
    )
    after: str = r"(?i:;base64,|\b(?:commit|checksum|md5|sha-?(?:1|256|512))[ :=\"']+)"

    def allows(self, text: str, start: int, end: int) -> bool:
        candidate = text[start:end]
        prefix = text[max(0, start - 32) : start]
        allowlisted = candidate in self.values or re.search(self.holding, candidate)
        return bool(allowlisted or re.search(rf"(?:{self.after})\Z", prefix))


def find_secrets(
    documents: DataFrame,
    classes: Sequence[CharacterClass] = CLASSES,
    allowed: AllowList = AllowList(),
) -> DataFrame:
    """Add a ``spans`` column with the secrets found in each row's full text, without a shuffle.

    Spans are sorted by start offset. ``SECRET_PATTERNS`` matches are always reported. High-entropy
    candidates are added with kind ``entropy`` unless they are allowlisted or fully covered by
    those matches. Null and empty texts have no spans, rows are scanned independently, and an
    existing ``spans`` column is replaced.
    """
    scan = partial(scan_texts, classes=classes, allowed=allowed)
    return documents.withColumn("spans", map_texts(scan, SPANS_SCHEMA))


def scan_texts(
    texts: pa.Array, classes: Sequence[CharacterClass], allowed: AllowList
) -> pa.Array:
    """Return the secret spans for each text in a batch."""
    spans = match_patterns(texts, SECRET_PATTERNS)
    text_list = texts.to_pylist()
    char_codes = np.frombuffer(
        "\n".join(text_list).encode("ascii", "replace"), np.uint8
    )
    offsets = lengths_to_offsets([len(text) + 1 for text in text_list])
    starts, ends = _high_entropy_candidates(char_codes, classes)
    rows = np.searchsorted(offsets, starts, "right") - 1
    candidates = zip(
        rows.tolist(),
        (starts - offsets[rows]).tolist(),
        (ends - offsets[rows]).tolist(),
    )
    for row, row_candidates in groupby(candidates, key=lambda candidate: candidate[0]):
        covered = coverage_mask(len(text_list[row]), spans[row])
        spans[row] += [
            Span("entropy", start, end)
            for _, start, end in row_candidates
            if not covered[start:end].all()
            and not allowed.allows(text_list[row], start, end)
        ]
    return spans_to_arrow(spans)


def sliding_entropy(symbols: np.ndarray, window: int) -> np.ndarray:
    """Compute the entropy, in bits per symbol, of each full window of the byte array ``symbols``.

    Entropy is derived from the sum of ``c * log2(c)`` over the window's symbol counts. Each step
    changes only the counts of the incoming and outgoing symbols, so the sum is updated
    incrementally.
    """
    order = np.argsort(symbols, kind="stable")
    sort_keys = symbols[order].astype(np.int64) * (len(symbols) + window) + order
    rank = np.arange(len(symbols))
    incoming_counts, outgoing_counts = np.empty((2, len(symbols)), np.int64)
    incoming_counts[order] = (
        rank + 1 - np.searchsorted(sort_keys, sort_keys - window, "right")
    )
    outgoing_counts[order] = np.searchsorted(sort_keys, sort_keys + window) - rank

    counts = np.arange(window + 1)
    terms = np.rint(counts * np.log2(np.maximum(counts, 1)) * UNITS_PER_BIT).astype(
        np.int64
    )
    term_increments = np.diff(terms, prepend=0)
    deltas = term_increments[incoming_counts]
    deltas[window:] -= term_increments[outgoing_counts[:-window]]
    return np.log2(window) - np.cumsum(deltas)[window - 1 :] / (window * UNITS_PER_BIT)


def _high_entropy_candidates(
    char_codes: np.ndarray, classes: Sequence[CharacterClass]
) -> tuple[np.ndarray, np.ndarray]:
    starts, ends = runs(
        _alphabet_mask(
            "".join(char_class.alphabet for char_class in classes), char_codes
        )
    )
    is_long_enough = ends - starts >= min(char_class.window for char_class in classes)
    starts = starts[is_long_enough]
    ends = ends[is_long_enough]
    # Include the character after each candidate. It is in no class, so it acts as a separator.
    symbols = np.append(char_codes, np.uint8(0))[
        concat_ranges(starts, ends - starts + 1)
    ]
    candidate_indices = list_parent_indices(ends - starts + 1)
    is_high_entropy = np.zeros(len(starts), bool)
    for char_class in classes:
        eligible = (
            _window_counts(char_class.alphabet, symbols, char_class.window)
            == char_class.window
        )
        if char_class.of_each_case:
            for letters in (string.ascii_uppercase, string.ascii_lowercase):
                eligible &= (
                    _window_counts(letters, symbols, char_class.window)
                    >= char_class.of_each_case
                )
        window_starts = np.flatnonzero(
            eligible & (sliding_entropy(symbols, char_class.window) >= char_class.bits)
        )
        is_high_entropy[candidate_indices[window_starts]] = True
    return starts[is_high_entropy], ends[is_high_entropy]


def _window_counts(alphabet: str, char_codes: np.ndarray, window: int) -> np.ndarray:
    """Count the characters in each full window that belong to ``alphabet``."""
    prefix_sums = lengths_to_offsets(_alphabet_mask(alphabet, char_codes))
    return prefix_sums[window:] - prefix_sums[:-window]


def _alphabet_mask(alphabet: str, char_codes: np.ndarray) -> np.ndarray:
    in_alphabet = np.zeros(256, bool)
    in_alphabet[list(alphabet.encode("ascii"))] = True
    return in_alphabet.take(char_codes)
