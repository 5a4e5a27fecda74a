"""Tagger training: CRF likelihood, backpropagation through time, and the Adam optimizer."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from lexweave.llm.spans import Span
from lexweave.llm.tagger import (
    MARGIN,
    N_SYMBOLS,
    PADDING,
    LstmCache,
    Tagger,
    to_symbols,
)

Example = tuple[str, Sequence[Span]]

FORBIDDEN_TRANSITION_SCORE = -1e4
MAX_GRADIENT_NORM = 5.0


@dataclass(frozen=True)
class TrainingConfig:
    """Tagger hyperparameters. Each training step samples ``batch`` windows of ``window`` symbols."""

    n_embedding: int = 8
    n_hidden: int = 12
    window: int = 80
    batch: int = 48
    steps: int = 900
    rate: float = 0.03


def fit_tagger(
    examples: Sequence[Example], kinds: Sequence[str], config: TrainingConfig
) -> Tagger:
    """Train a tagger for the given span kinds. Training is deterministic."""
    rng = np.random.default_rng(0)
    tagger = init_tagger(kinds, config, rng)
    symbols, tags = _concat_examples(
        [*examples, (PADDING * config.window, [])], tagger.kinds
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in tagger.parameters] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        starts = rng.integers(len(symbols) - config.window, size=config.batch)
        positions = np.arange(config.window)[:, None] + starts
        _, gradients = loss_and_gradients(tagger, symbols[positions], tags[positions])
        grad_norm = np.sqrt(sum(np.sum(grad**2) for grad in gradients))
        learning_rate = config.rate * min(1, 2 * (1 - step / (config.steps + 1)))
        for param, grad, m, v in zip(
            tagger.parameters, gradients, first_moments, second_moments
        ):
            grad = grad / max(1, grad_norm / MAX_GRADIENT_NORM)
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            denominator = np.sqrt(v / (1 - 0.99**step)) + 1e-8
            param -= learning_rate * m / (1 - 0.9**step) / denominator
    return tagger


def init_tagger(
    kinds: Sequence[str], config: TrainingConfig, rng: np.random.Generator
) -> Tagger:
    """Initialize with small random weights, a positive forget-gate bias and BIO constraints."""
    n_hidden = config.n_hidden
    n_tags = 2 * len(kinds) + 1
    embedding = rng.normal(0, 0.5, (N_SYMBOLS, config.n_embedding))
    recurrent = rng.normal(0, 0.2, (2, 4 * n_hidden, n_hidden + config.n_embedding + 1))
    recurrent[:, n_hidden : 2 * n_hidden, -1] = 1.5
    transitions = np.zeros((n_tags, n_tags))
    for inside_tag in range(2, n_tags, 2):
        transitions[:, inside_tag] = FORBIDDEN_TRANSITION_SCORE
        transitions[inside_tag - 1 : inside_tag + 1, inside_tag] = 0
    readout = rng.normal(0, 0.2, (2, n_tags, n_hidden))
    params = embedding, recurrent, readout, np.zeros(n_tags), transitions
    return Tagger(tuple(kinds), *(param.astype(np.float32) for param in params))


def loss_and_gradients(
    tagger: Tagger, windows: np.ndarray, tags: np.ndarray
) -> tuple[float, list[np.ndarray]]:
    """Return the mean loss per window and its gradient with respect to each parameter.

    The loss is the CRF negative log-likelihood plus a softmax cross-entropy on the emissions. The
    second term makes O predictions confident enough for decoding to skip text outside spans.
    """
    scores, caches = tagger.emissions(windows, remember=True)
    is_gold = tags[:, None] == np.arange(len(tagger.bias))[:, None]
    exp_scores = np.exp(scores, dtype=np.float64)
    softmax_probs = exp_scores / exp_scores.sum(axis=1, keepdims=True)
    partial_nll, marginals, d_transitions = _crf_forward_backward(
        exp_scores, tags, tagger.transitions
    )
    loss = partial_nll - scores[is_gold].sum() - np.log(softmax_probs[is_gold]).sum()
    d_scores = (marginals + softmax_probs - 2 * is_gold).astype(scores.dtype)
    d_recurrent, d_readout, d_inputs = [], [], 0
    for cache, weights, readout, direction in zip(
        caches, tagger.recurrent, tagger.readout, (1, -1)
    ):
        d_readout.append(_sum_outer_products(d_scores[::direction], cache.hidden))
        d_gates, d_states = _backprop_through_time(
            weights, cache, readout.T @ d_scores[::direction]
        )
        d_recurrent.append(_sum_outer_products(d_gates, cache.states[:-1]))
        d_inputs = d_inputs + d_states[::direction, readout.shape[1] : -1]
    d_features = d_inputs.transpose(1, 0, 2)
    d_embedding = [
        np.bincount(windows.ravel(), grad.ravel(), N_SYMBOLS) for grad in d_features
    ]
    d_bias = d_scores.sum(axis=(0, 2))
    n_windows = windows.shape[1]
    gradients = np.transpose(d_embedding), d_recurrent, d_readout, d_bias, d_transitions
    return loss / n_windows, [np.asarray(grad) / n_windows for grad in gradients]


def _crf_forward_backward(
    exp_scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Run the scaled forward-backward algorithm.

    Return the log partition function minus the gold transition scores, the marginal probability
    of each tag at each step, and the gradient with respect to the transitions.
    """
    n_steps, n_tags, _ = exp_scores.shape
    exp_transitions = np.exp(transitions, dtype=np.float64)
    alpha = np.empty_like(exp_scores)
    beta = np.ones_like(exp_scores)
    norms = np.empty_like(exp_scores[:, :1])
    for step in range(n_steps):
        raw_alpha = (
            exp_scores[step] * (exp_transitions.T @ alpha[step - 1])
            if step
            else exp_scores[0]
        )
        norms[step] = raw_alpha.sum(axis=0)
        alpha[step] = raw_alpha / norms[step]
    exp_scores = exp_scores / norms
    for step in range(n_steps - 1, 0, -1):
        beta[step - 1] = exp_transitions @ (exp_scores[step] * beta[step])

    gold_counts = np.bincount(
        (tags[:-1] * n_tags + tags[1:]).ravel(), minlength=n_tags**2
    )
    gold_counts = gold_counts.reshape(n_tags, n_tags)
    expected_counts = exp_transitions * _sum_outer_products(
        alpha[:-1], (exp_scores * beta)[1:]
    )
    partial_nll = np.log(norms).sum() - (gold_counts * transitions).sum()
    return partial_nll, alpha * beta, expected_counts - gold_counts


def _backprop_through_time(
    weights: np.ndarray, cache: LstmCache, d_hidden: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients with respect to each step's gate pre-activations and stacked input."""
    n_steps, n_hidden, n_windows = d_hidden.shape
    input_gate, forget_gate, output_gate, candidate = np.split(cache.gates, 4, axis=1)
    tanh_cells = np.tanh(cache.cells[1:])
    dh_dc = output_gate * (1 - tanh_cells**2)
    local_grads = [
        candidate * input_gate * (1 - input_gate),
        cache.cells[:-1] * forget_gate * (1 - forget_gate),
        tanh_cells * output_gate * (1 - output_gate),
        input_gate * (1 - candidate**2),
    ]
    d_gates = np.stack(local_grads, axis=1)
    d_states = np.zeros_like(cache.states)
    d_cell = np.zeros((n_hidden, n_windows), weights.dtype)
    for step in reversed(range(n_steps)):
        d_hidden_total = d_hidden[step] + d_states[step + 1, :n_hidden]
        d_step_gates = d_gates[step]
        d_cell += d_hidden_total * dh_dc[step]
        d_step_gates[:2] *= d_cell
        d_step_gates[2] *= d_hidden_total
        d_step_gates[3] *= d_cell
        np.matmul(
            weights.T, d_step_gates.reshape(4 * n_hidden, n_windows), out=d_states[step]
        )
        d_cell *= forget_gate[step]
    return d_gates.reshape(cache.gates.shape), d_states[:-1]


def _sum_outer_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum the outer products of two feature vectors over all steps and windows."""
    return (left @ right.transpose(0, 2, 1)).sum(axis=0)


def _concat_examples(
    examples: Sequence[Example], kinds: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate padded examples into symbol and tag arrays. If spans overlap, keep the first."""
    symbols, tags = [], []
    for i, (text, spans) in enumerate(examples):
        symbols.append(to_symbols(text + PADDING * (1 + i % MARGIN)))
        tags.append(np.zeros(len(symbols[-1]), np.int16))
        for span in spans:
            span_tags = tags[-1][max(span.start, 0) : min(max(span.end, 0), len(text))]
            if span.kind in kinds and not span_tags.any():
                span_tags[:] = 2 * kinds.index(span.kind) + 2
                span_tags[:1] -= 1
    return np.concatenate(symbols), np.concatenate(tags)
