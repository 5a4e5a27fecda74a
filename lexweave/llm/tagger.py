"""A character-level BiLSTM-CRF sequence tagger (Lample et al., 2016), implemented in NumPy.

Arrays have shape (time, feature, window), so each time step is a single matrix multiplication
over a batch of windows. Tags use BIO encoding: 0 is O, and span kind k has B tag ``2k + 1`` and
I tag ``2k + 2``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from lexweave.llm.arrays import lengths_to_offsets, concat_ranges, runs
from lexweave.llm.spans import Span

# One symbol per ASCII character, except that digits share one. Non-ASCII characters share another.
N_SYMBOLS = 129
SYMBOLS = np.arange(N_SYMBOLS, dtype=np.uint8)
SYMBOLS[ord("0") : ord("9") + 1] = ord("0")
PADDING = "\n"

# Each window scores ``STRIDE`` characters, with ``MARGIN`` characters of context on either side.
STRIDE = 200
MARGIN = 24
WINDOWS_PER_BATCH = 512


class LstmCache(NamedTuple):
    """Activations of one LSTM direction. ``states`` stacks each step's hidden state, input and bias."""

    states: np.ndarray
    gates: np.ndarray
    cells: np.ndarray

    @property
    def hidden(self) -> np.ndarray:
        return self.states[1:, : self.cells.shape[1]]


def to_symbols(text: str) -> np.ndarray:
    return SYMBOLS.take(np.frombuffer(text.encode("utf-32-le"), "<i4"), mode="clip")


def run_lstm(
    weights: np.ndarray, inputs: np.ndarray, remember: bool = False
) -> LstmCache:
    """Run the LSTM in one direction.

    Gates and cell states are cached for every step if ``remember`` is set, otherwise only for the
    last. The rows of ``weights`` are the input, forget and output gates and the cell candidate.
    Its columns are the hidden state, the input and a bias.
    """
    n_steps, _, n_windows = inputs.shape
    n_hidden = len(weights) // 4
    states = np.empty((n_steps + 1, weights.shape[1], n_windows), weights.dtype)
    states[0, :n_hidden], states[:-1, n_hidden:-1], states[:, -1] = 0, inputs, 1
    gates = np.empty(
        (n_steps if remember else 1, 4 * n_hidden, n_windows), weights.dtype
    )
    cells = np.zeros(
        (n_steps + 1 if remember else 1, n_hidden, n_windows), weights.dtype
    )
    # sigmoid(x) = (tanh(x / 2) + 1) / 2, so one tanh call covers all three gates and the candidate.
    scaled_weights = np.vstack([weights[: 3 * n_hidden] / 2, weights[3 * n_hidden :]])
    for step in range(n_steps):
        step_gates = gates[step % len(gates)]
        cell = cells[(step + 1) % len(cells)]
        np.tanh(np.matmul(scaled_weights, states[step], out=step_gates), out=step_gates)
        sigmoids = step_gates[: 3 * n_hidden]
        sigmoids *= 0.5
        sigmoids += 0.5
        input_gate, forget_gate, output_gate, candidate = step_gates.reshape(
            4, n_hidden, n_windows
        )
        np.multiply(forget_gate, cells[step % len(cells)], out=cell)
        cell += input_gate * candidate
        np.multiply(output_gate, np.tanh(cell), out=states[step + 1, :n_hidden])
    return LstmCache(states, gates, cells)


@dataclass(frozen=True)
class Tagger:
    """A BiLSTM-CRF with a few thousand parameters. ``transitions[a, b]`` scores tag b after tag a."""

    kinds: tuple[str, ...]
    embedding: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.recurrent,
            self.readout,
            self.bias,
            self.transitions,
        ]

    def emissions(
        self, windows: np.ndarray, remember: bool = False
    ) -> tuple[np.ndarray, list[LstmCache]]:
        """Return emission scores of shape (time, tag, window) and the caches of both directions."""
        inputs = np.ascontiguousarray(
            self.embedding.take(windows, axis=0).transpose(0, 2, 1)
        )
        forward = run_lstm(self.recurrent[0], inputs, remember)
        backward = run_lstm(self.recurrent[1], inputs[::-1], remember)
        scores = self.readout[0] @ forward.hidden
        scores += (self.readout[1] @ backward.hidden)[::-1]
        scores += self.bias[:, None]
        return scores, [forward, backward]

    def find_spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the spans in the highest-scoring tag sequence of each text.

        Overlapping windows are scored in batches, and each character takes its emissions from the
        window that gives it the most context. Viterbi decoding runs across window boundaries, so a
        span may cover any number of windows. Positions provably outside all spans are skipped.
        """
        lengths = np.array([len(text) for text in texts])
        n_windows = lengths // STRIDE + 1
        # Pad each text to a multiple of the stride, plus one stride to separate it from the next.
        padded = [
            text.ljust((n + 1) * STRIDE, PADDING) for text, n in zip(texts, n_windows)
        ]
        symbols = to_symbols("".join([PADDING * MARGIN, *padded]))
        all_windows = np.lib.stride_tricks.sliding_window_view(
            symbols, STRIDE + 2 * MARGIN
        )
        windows = all_windows[::STRIDE][
            concat_ranges(lengths_to_offsets(n_windows + 1)[:-1], n_windows)
        ]
        offsets = lengths_to_offsets(n_windows) * STRIDE
        pad_positions = concat_ranges(
            offsets[:-1] + lengths, n_windows * STRIDE - lengths
        )
        tags = self._best_tags(windows, pad_positions)

        starts = np.flatnonzero(tags & 1)
        spans = [[] for _ in texts]
        boundaries = np.union1d(starts, runs(tags > 0)[1])
        ends = boundaries[np.searchsorted(boundaries, starts, "right")]
        for row, start, end in zip(
            np.searchsorted(offsets, starts, "right") - 1, starts, ends
        ):
            kind = self.kinds[tags[start] // 2]
            offset = offsets[row]
            spans[row].append(Span(kind, int(start - offset), int(end - offset)))
        return spans

    def _best_tags(self, windows: np.ndarray, pad_positions: np.ndarray) -> np.ndarray:
        """Decode all strides into a flat tag array, storing full scores only for candidate positions."""
        gains = [
            (batch[:, 1:].max(axis=1) - batch[:, 0]).T
            for batch in self._scores(windows)
        ]
        gains = np.vstack(gains).ravel()
        gains[pad_positions] = -np.inf
        starts, ends = runs(self._may_be_inside(gains))
        positions = concat_ranges(starts, ends - starts)
        tags = np.zeros(len(gains), np.int8)
        if len(positions):
            window_indices, inverse = np.unique(
                positions // STRIDE, return_inverse=True
            )
            scores = np.concatenate(list(self._scores(windows[window_indices])), axis=2)
            candidate_scores = scores[positions % STRIDE, :, inverse]
            tags[positions] = viterbi(candidate_scores, ends - starts, self.transitions)
        return tags

    def _scores(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        for batch in np.array_split(windows, -(-len(windows) // WINDOWS_PER_BATCH)):
            yield self.emissions(np.ascontiguousarray(batch.T))[0][MARGIN:-MARGIN]

    def _may_be_inside(self, gains: np.ndarray) -> np.ndarray:
        """Return a mask of the positions that could be inside a span on the Viterbi path.

        ``gains`` is the best non-O emission minus the O emission at each position. A tagged segment
        must score at least as high as it would if all O. Assuming best-case transitions, this gives
        a lower bound on the sum of its gains, which is checked for all segments using prefix sums.
        """
        relative_transitions = self.transitions - self.transitions[0, 0]
        max_inner = relative_transitions[1:, 1:].max()
        entry_and_exit = (
            relative_transitions[0, 1:].max()
            + relative_transitions[1:, 0].max()
            - max_inner
        )
        prefix_sums = np.zeros(len(gains) + 1)
        np.cumsum(
            np.maximum(gains + max_inner, -1e3), dtype=np.float64, out=prefix_sums[1:]
        )
        max_end_sums = np.maximum.accumulate(prefix_sums[:0:-1])[::-1]
        max_segment_sums = max_end_sums - np.minimum.accumulate(prefix_sums[:-1])
        return (max_segment_sums >= -entry_and_exit - 1e-3) & (gains > -np.inf)


def viterbi(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best tags for concatenated segments, assuming an O tag before and after each."""
    order = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[order]
    n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max())).tolist()
    path_scores = np.full((len(lengths), len(transitions)), -np.inf)
    path_scores[:, 0] = 0
    backpointers = np.empty(scores.shape, np.int8)
    for step, n in enumerate(n_active):
        candidates = path_scores[:n, :, None] + transitions
        backpointers[starts[:n] + step] = candidates.argmax(axis=1)
        path_scores[:n] = candidates.max(axis=1) + scores[starts[:n] + step]
    tags = np.empty(len(scores), np.int8)
    current = (path_scores + transitions[:, 0]).argmax(axis=1)
    for step, n in reversed(list(enumerate(n_active))):
        tags[starts[:n] + step] = current[:n]
        current[:n] = backpointers[starts[:n] + step, current[:n]]
    return tags
