"""Approximate substring index for finding texts within a small word-level edit distance.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence: each
step emits the current word and advances based on a random bit for that step and word. Two walks
misaligned by an edit quickly resynchronise, so a small edit distance maps to a small Hamming
distance, and sampling positions of the embedding gives a locality-sensitive hash (LSH).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from lexweave.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
)
from lexweave.llm.words import WordHashes

# Each item is split into windows of the largest size that does not exceed its length.
WINDOW_SIZES = np.array([1, 2, 3, 4, 5, 6, 8, 10, 13, 16, 20, 25, 32, 40, 50, 64])
KEYS_PER_WALK = 6
SAMPLES_PER_KEY = 3
WALK_COUNTS = (2, 4, 6, 8, 12, 16, 24, 32, 48, 64, 128, 256)
N_TRIALS = 500
WALK_BATCH_SIZE = 8192


class Match(NamedTuple):
    """A match of ``item`` in ``text``, with its edit ``distance`` and exclusive ``end`` offset."""

    text: int
    item: int
    distance: int
    end: int


@dataclass(frozen=True)
class CgkEmbeddings:
    """Independent CGK embeddings of ``size``-word windows, and the steps sampled for LSH keys."""

    size: int
    coins: np.ndarray
    sampled_steps: np.ndarray

    @classmethod
    def draw(cls, size: int, n_walks: int) -> CgkEmbeddings:
        # A walk needs two steps per word on average; further steps would mostly emit padding.
        rng = np.random.default_rng([size, n_walks])
        n_steps = 2 * size
        multipliers = (
            rng.integers(2**64, size=(n_steps, n_walks, 1), dtype=np.uint64) | 1
        )
        # Stratify the samples across the walk so that a key rarely depends on a single word.
        jitter = rng.random((SAMPLES_PER_KEY, n_walks, KEYS_PER_WALK))
        strata = np.arange(SAMPLES_PER_KEY)[:, None, None]
        return cls(
            size,
            multipliers,
            ((strata + jitter) * n_steps / SAMPLES_PER_KEY).astype(int),
        )

    @property
    def n_walks(self) -> int:
        return self.coins.shape[1]

    def embed(
        self, words: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
    ) -> np.ndarray:
        """Return the word hash per (step, walk, window), or 0 past the end of the window or text."""
        ends = np.minimum(starts + self.size, text_ends)
        positions = np.tile(starts, (self.n_walks, 1))
        embedded = np.empty((len(self.coins), *positions.shape), np.uint64)
        for emitted, multipliers in zip(embedded, self.coins):
            np.multiply(
                words.take(positions, mode="clip"), positions < ends, out=emitted
            )
            positions += (emitted * multipliers).view(np.int64) < 0
        return embedded

    def keys(
        self, words: np.ndarray, starts: np.ndarray, text_ends: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the LSH keys of all windows and their window indices, in bounded-size batches."""
        walk_ids = np.arange(self.n_walks)[:, None]
        batch_size = WALK_BATCH_SIZE // self.n_walks
        salts = (walk_ids * KEYS_PER_WALK + np.arange(KEYS_PER_WALK)).astype(np.uint64)[
            ..., None
        ]
        for offset in range(0, len(starts), batch_size):
            windows = np.arange(offset, min(offset + batch_size, len(starts)))
            embedded = self.embed(words, starts[windows], text_ends[windows])
            keys = salts
            for steps in self.sampled_steps:
                keys = keys * GOLDEN_RATIO_64 + embedded[steps, walk_ids]
            yield keys.ravel(), np.tile(windows, salts.size)


@dataclass(frozen=True)
class WindowTable:
    """Sorted lookup table from LSH key to item and window position, for one window size."""

    walks: CgkEmbeddings
    keys: np.ndarray
    items: np.ndarray
    places: np.ndarray

    @classmethod
    def build(
        cls, words: WordHashes, item_indices: np.ndarray, walks: CgkEmbeddings
    ) -> WindowTable:
        n_windows = -(-words.counts[item_indices] // walks.size)
        items = np.repeat(item_indices, n_windows)
        positions = np.minimum(
            concat_ranges(0, n_windows) * walks.size, words.counts[items] - walks.size
        )
        return cls.at(words, items, positions, walks)

    @classmethod
    def at(
        cls,
        words: WordHashes,
        items: np.ndarray,
        positions: np.ndarray,
        walks: CgkEmbeddings,
    ) -> WindowTable:
        batches = walks.keys(
            words.hashes, words.offsets[items] + positions, words.offsets[items + 1]
        )
        keys, windows = map(np.concatenate, zip(*batches))
        order = np.argsort(keys)
        items, positions = (
            array.astype(np.int32)[windows[order]] for array in (items, positions)
        )
        return cls(walks, keys[order], items, positions)

    def candidates(self, words: WordHashes, starts: np.ndarray) -> Iterator[np.ndarray]:
        """Yield (text, item, estimated item start) rows for windows with a matching key."""
        texts = np.searchsorted(words.offsets, starts, "right") - 1
        for keys, windows in self.walks.keys(
            words.hashes, starts, words.offsets[texts + 1]
        ):
            left = np.searchsorted(self.keys, keys)
            hits = np.flatnonzero(self.keys.take(left, mode="clip") == keys)
            n_entries = np.searchsorted(self.keys, keys[hits], "right") - left[hits]
            entries = concat_ranges(left[hits], n_entries)
            windows = np.repeat(windows[hits], n_entries)
            item_starts = starts[windows] - self.places[entries]
            yield np.column_stack([texts[windows], self.items[entries], item_starts])


class PassageIndex:
    """Index for finding items with at most a fraction ``edit_share`` of their words edited.

    For each window size, the number of walks is increased until the target ``recall`` is reached
    on items with the maximum allowed number of random edits. Recall is higher with fewer edits,
    and exact matches are always found. ``edit_share`` is a scalar or one value per item.
    """

    def __init__(
        self,
        items: WordHashes,
        min_words: int,
        edit_share: float | np.ndarray,
        recall: float,
    ):
        self._items = items
        self._allowed = np.floor(items.counts * edit_share + 1e-9).astype(int)
        self._pair_bits = (64 * len(np.unique(_bigram_hashes(items))) + 1).bit_length()
        self._known_pairs = np.zeros(2**self._pair_bits, bool)
        self._known_pairs[self._pair_slots(items)] = True

        sizes = WINDOW_SIZES[np.searchsorted(WINDOW_SIZES, items.counts, "right") - 1]
        sizes[items.counts < max(min_words, 1)] = 0
        self._tables: list[tuple[WindowTable, int]] = []
        self.measured_recall: dict[int, float] = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            item_indices = np.flatnonzero(sizes == size)
            walks, self.measured_recall[size] = self._enough_walks(
                item_indices, size, recall
            )
            # By the pigeonhole principle, some disjoint window has at most the average edit count.
            n_edits = self._allowed[item_indices] // (
                items.counts[item_indices] // size
            )
            self._tables.append(
                (WindowTable.build(items, item_indices, walks), n_edits.max())
            )

    def search(self, texts: WordHashes) -> list[Match]:
        """Return the closest verified match per (text, item), breaking ties by earliest end."""
        best: dict[tuple[int, int], Match] = {}
        for text, item, start, end in self._regions(texts):
            pattern = self._items.of(item).tolist()
            region = texts.hashes[start:end].tolist()
            distance, match_end = closest_substring(pattern, region)
            match = Match(
                text, item, distance, start + match_end - int(texts.offsets[text])
            )
            if distance <= self._allowed[item]:
                best[text, item] = min(match, best.get((text, item), match))
        return list(best.values())

    def _regions(self, texts: WordHashes) -> list[list[int]]:
        """Return the (text, item, start, end) candidate regions to verify.

        Estimated starts are bucketed by item length, so that the many candidates for one passage
        share a region. Each region extends one item length beyond its bucket on both sides.
        """
        bigram_cumsum = lengths_to_offsets(self._known_pairs[self._pair_slots(texts)])
        lengths = self._items.counts
        candidates = [np.empty((0, 3), int)]
        for table, n_edits in self._tables:
            starts = _candidate_starts(texts, bigram_cumsum, table.walks.size, n_edits)
            for rows in table.candidates(texts, starts):
                rows[:, 2] -= (rows[:, 2] - texts.offsets[rows[:, 0]]) % lengths[
                    rows[:, 1]
                ]
                candidates.append(_distinct_rows(rows))
        text, item, bucket_start = _distinct_rows(np.vstack(candidates)).T
        start = np.maximum(bucket_start - lengths[item], texts.offsets[text])
        end = np.minimum(bucket_start + 3 * lengths[item], texts.offsets[text + 1])
        return np.column_stack([text, item, start, end]).tolist()

    def _pair_slots(self, words: WordHashes) -> np.ndarray:
        return (_bigram_hashes(words) >> (64 - self._pair_bits)).view(np.int64)

    def _enough_walks(
        self, item_indices: np.ndarray, size: int, recall: float
    ) -> tuple[CgkEmbeddings, float]:
        rng = np.random.default_rng(size)
        sampled = rng.choice(item_indices, N_TRIALS)
        edited = [
            _apply_random_edits(self._items.of(item), self._allowed[item], rng)
            for item in sampled
        ]
        trials = WordHashes(
            np.concatenate(edited), lengths_to_offsets([len(words) for words in edited])
        )
        # Only the first few start positions are tried, which underestimates the actual recall.
        n_starts = np.minimum(
            trials.counts, np.maximum(trials.counts - size, 0) % size + 3
        )
        starts = concat_ranges(trials.offsets[:-1], n_starts)
        for n_walks in WALK_COUNTS:
            walks = CgkEmbeddings.draw(size, n_walks)
            is_found = np.zeros(N_TRIALS, bool)
            table = WindowTable.build(self._items, np.unique(sampled), walks)
            for rows in table.candidates(trials, starts):
                is_found[rows[sampled[rows[:, 0]] == rows[:, 1], 0]] = True
            if is_found.mean() >= recall:
                return walks, float(is_found.mean())
        raise ValueError(f"a recall of {recall} is out of reach with so many edits")


class PartialMatchIndex(PassageIndex):
    """Index for finding items that appear only partially in a text.

    Items are split into overlapping windows, sized so that ``part_words`` words remain after the
    maximum allowed edits. Any ``part_words`` consecutive words fall within one window and are
    always found, as are shorter ``lines`` of at least ``line_words`` words. ``line_items`` maps
    each line to its item.
    """

    def __init__(
        self,
        items: WordHashes,
        lines: WordHashes,
        line_items: np.ndarray,
        part_words: int,
        line_words: int,
        edit_share: float,
        recall: float,
    ):
        width = int(part_words / (1 - edit_share))
        stride = width - part_words + 1
        widths = np.minimum(items.counts, width)
        last_starts = items.counts - widths
        n_windows = np.where(
            items.counts > part_words, -(-last_starts // stride) + 1, 0
        )
        window_items = list_parent_indices(n_windows)
        starts = np.minimum(
            concat_ranges(0, n_windows) * stride, last_starts[window_items]
        )
        short_lines = np.flatnonzero(
            (lines.counts >= line_words) & (lines.counts < part_words)
        )
        hashes = np.r_[
            items.hashes[
                concat_ranges(
                    items.offsets[window_items] + starts, widths[window_items]
                )
            ],
            lines.hashes[
                concat_ranges(lines.offsets[short_lines], lines.counts[short_lines])
            ],
        ]
        counts = np.r_[widths[window_items], lines.counts[short_lines]]
        edit_fractions = np.maximum(counts - part_words, 0) / counts
        super().__init__(
            WordHashes(hashes, lengths_to_offsets(counts)), 1, edit_fractions, recall
        )
        self._wholes = items
        self._owners = np.r_[window_items, line_items[short_lines]]

        # Also index the middle of each window, whose keys still match if only the ends are trimmed.
        if len(fuzzy_windows := np.flatnonzero(self._allowed)):
            walks = CgkEmbeddings.draw(2 * part_words - width, 1)
            middle_table = WindowTable.at(
                self._items, fuzzy_windows, self._allowed[fuzzy_windows], walks
            )
            self._tables.append((middle_table, 0))

    def further_matches(
        self, texts: WordHashes, known_matches: Sequence[Match]
    ) -> list[Match]:
        """Return partial matches for (text, item) pairs that are not in ``known_matches``.

        The distance is computed between the full item and the region around its closest part.
        """
        seen = {(match.text, match.item) for match in known_matches}
        matches = []
        for text, part, _, end in sorted(
            self.search(texts), key=attrgetter("distance", "end")
        ):
            if (text, item := int(self._owners[part])) not in seen:
                seen.add((text, item))
                pattern = self._wholes.of(item).tolist()
                start = max(end - 2 * len(pattern), 0)
                region = texts.of(text)[start : end + 2 * len(pattern)].tolist()
                distance, match_end = closest_substring(pattern, region)
                matches.append(Match(text, item, distance, start + match_end))
        return matches


def closest_substring(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of ``text`` closest to ``pattern``.

    Ties are broken by earliest end. Uses Myers's bit-parallel algorithm (1999), which stores a
    column of the distance matrix as two bit vectors of positive and negative vertical deltas.
    """
    symbol_masks: dict = {}
    for row, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << row
    last_row = len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_or_neg = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_or_neg & vert_pos) + vert_pos) ^ vert_pos) | match_or_neg
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row & 1) - (horiz_neg >> last_row & 1)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = distance, end
    return best


def _candidate_starts(
    texts: WordHashes, bigram_cumsum: np.ndarray, size: int, n_edits: int
) -> np.ndarray:
    """Return the window starts that pass a bigram count filter, which has no false negatives.

    Each edit changes at most two bigrams, and all other bigrams of a matching window occur in
    the items. ``bigram_cumsum`` is the cumulative count of text bigrams found in the items.
    """
    min_bigrams = size - 1 - 2 * n_edits
    end_cumsum = np.pad(bigram_cumsum, (0, size - 1), "edge")[size - 1 :]
    starts = np.flatnonzero(
        (end_cumsum - bigram_cumsum)[: len(texts.hashes)] >= min_bigrams
    )
    text_ends = texts.offsets[np.searchsorted(texts.offsets, starts, "right")]
    return starts[
        bigram_cumsum[np.minimum(starts + size, text_ends) - 1] - bigram_cumsum[starts]
        >= min_bigrams
    ]


def _bigram_hashes(words: WordHashes) -> np.ndarray:
    return words.hashes[:-1] * GOLDEN_RATIO_64 + words.hashes[1:]


def _distinct_rows(rows: np.ndarray) -> np.ndarray:
    rows = rows[np.lexsort(rows.T[::-1])]
    return rows[np.diff(rows, axis=0, prepend=-1).any(axis=1)]


def _apply_random_edits(
    words: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Return a copy of ``words`` with ``n_edits`` random deletions, substitutions or insertions."""
    repeats = np.ones(len(words), int)
    positions = rng.choice(len(words), n_edits, replace=False)
    repeats[positions] = rng.integers(3, size=n_edits)
    edited = words[list_parent_indices(repeats)]
    new_positions = lengths_to_offsets(repeats)[positions[repeats[positions] > 0]]
    edited[new_positions] = rng.integers(
        2**64, size=len(new_positions), dtype=np.uint64
    )
    return edited
