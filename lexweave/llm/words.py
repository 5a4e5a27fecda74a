"""Batch tokenization of texts into sequences of 64-bit word hashes."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexweave.llm.arrays import (
    GOLDEN_RATIO_64,
    to_byte_buffers,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    runs,
)

LANE_BYTES = 8
LANE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(LANE_BYTES + 1)], np.uint64)

# UTF-16 code units at or above this value are treated as emoji or scripts written without spaces.
FIRST_UNSPACED_CODE_POINT = 0x2E80


def _normalize_code_unit(unit: int) -> int:
    character = chr(unit)
    category = unicodedata.category(character)
    if category[0] not in "LMN" and category != "Cs":
        return 0
    normalized = unicodedata.normalize("NFKC", character).casefold()
    return ord(normalized) if len(normalized) == 1 and ord(normalized) < 2**16 else unit


# Maps each UTF-16 code unit to its NFKC-normalized, case-folded form, or to 0 for word separators.
NORMALIZATION_TABLE = np.array(
    [_normalize_code_unit(unit) for unit in range(2**16)], "<u2"
)


@dataclass(frozen=True)
class WordHashes:
    """Flattened word hashes for a batch of texts. Text ``i`` starts at ``offsets[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def of(self, text_index: int) -> np.ndarray:
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts) - np.arange(len(self.hashes))

    def grams(self, distances: Sequence[int]) -> np.ndarray:
        """Return one n-gram hash per word, combining the words at the given ``distances`` from it.

        ``(0, 1)`` gives bigrams and ``(0, 2)`` gives skip-grams. Positions past the end of a text
        are zero-padded.
        """
        remaining = self.remaining()
        combined = np.full(
            len(self.hashes), sum(1 << distance for distance in distances), np.uint64
        )
        for distance in distances:
            shifted = self.hashes[distance:]
            combined *= GOLDEN_RATIO_64
            combined[: len(shifted)] += shifted * (remaining[: len(shifted)] > distance)
        return mix64(combined)


def hash_whitespace_words(texts: pa.Array) -> WordHashes:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts).cast(pa.string()), "", " "
    )
    data, bounds = to_byte_buffers(padded)
    starts, ends = runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    return WordHashes(
        _hash_byte_ranges(data, starts, ends - starts), np.searchsorted(starts, bounds)
    )


def hash_normalized_words(texts: pa.Array) -> WordHashes:
    """Hash runs of letters and digits in any script, ignoring case and punctuation.

    In scripts written without spaces, each character is treated as a word.
    """
    return hash_words_and_stems(texts, ())[0]


def hash_words_and_stems(
    texts: pa.Array, stem_lengths: Sequence[int]
) -> tuple[WordHashes, list[np.ndarray]]:
    """Return the ``hash_normalized_words`` result and prefix hashes for each of ``stem_lengths``.

    Truncation acts as a language-independent stemmer that groups a word's inflected forms. Words
    shorter than the stem length are hashed whole.
    """
    encoded = [
        f"{text} ".replace("ß", "ss").encode("utf-16-le") for text in texts.to_pylist()
    ]
    units = NORMALIZATION_TABLE.take(np.frombuffer(b"".join(encoded), "<u2"))
    starts, ends = runs((units != 0) & (units < FIRST_UNSPACED_CODE_POINT))
    unspaced_idx = np.flatnonzero(units >= FIRST_UNSPACED_CODE_POINT)
    if len(unspaced_idx):
        starts, ends = np.sort(np.r_[starts, unspaced_idx]), np.sort(
            np.r_[ends, unspaced_idx + 1]
        )
    word_lengths = ends - starts
    hashes, *stems = (
        _hash_byte_ranges(
            units.view(np.uint8), 2 * starts, 2 * np.minimum(word_lengths, length)
        )
        for length in (word_lengths, *stem_lengths)
    )
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(buffer) // 2 for buffer in encoded])
    )
    return WordHashes(hashes, offsets), stems


def _hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash byte ranges in 8-byte lanes, each read as an unaligned 64-bit integer."""
    padded = np.concatenate([data, np.zeros(LANE_BYTES, np.uint8)])
    lane_view = np.ndarray(len(data), "<u8", padded, strides=1)
    hashes = mix64(lane_view[starts] & LANE_MASKS[np.minimum(lengths, LANE_BYTES)])

    multi_lane = np.flatnonzero(lengths > LANE_BYTES)
    n_extra = (lengths[multi_lane] - 1) // LANE_BYTES
    range_idx = np.repeat(multi_lane, n_extra)
    lane_offsets = concat_ranges(1, n_extra) * LANE_BYTES
    lanes = lane_view[starts[range_idx] + lane_offsets]
    lanes &= LANE_MASKS[np.minimum(lengths[range_idx] - lane_offsets, LANE_BYTES)]
    np.add.at(
        hashes,
        range_idx,
        mix64(lanes + lane_offsets.astype(np.uint64) * GOLDEN_RATIO_64),
    )
    return mix64(hashes + lengths.astype(np.uint64))
