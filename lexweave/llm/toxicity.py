"""Toxicity scoring with logistic regression on hashed word n-grams and skip-grams.

Training uses FTRL-Proximal (McMahan et al., 2013) with per-feature learning rates. L1
regularization keeps the weights sparse, so the model is small enough to ship with each task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexweave.lineage import checkpoint_frame, checkpoint_with_metrics
from lexweave.llm.arrays import (
    to_binary_array,
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    slices_by_size,
    sorted_unique_per_list,
)
from lexweave.llm.documents import bounded_sample, map_texts
from lexweave.llm.words import hash_words_and_stems

# Word prefixes of these lengths are also features, so rare forms of a word share weights.
STEM_LENGTHS = (4, 6)
# Word offsets from the start of each n-gram: bigrams and 1-skip bigrams.
PAIR_SHAPES = ((0, 1), (0, 2))
# Feature value for each quarter of the hash space: words, stems, and two quarters of pairs. Stems
# are ambiguous, and pairs are numerous and rarely recur, so both are down-weighted.
VALUES = np.array([1.0, 0.4, 0.3, 0.3])
# Texts with more features than this are scaled down to the L2 norm of a text with this many.
FULL_FEATURES = 600
# Approximate word count at which length normalization starts. Longer texts are also scored in
# sliding windows of this size with 50% overlap.
WINDOW_WORDS = 128
MAX_LOGIT = 35.0
TRANSFER_BYTES = 8 * 2**20


@dataclass(frozen=True)
class FtrlConfig:
    """Training settings. ``l1`` and ``l2`` are per epoch.

    The model is fitted on a sample of the labelled documents, capped at ``max_examples``
    documents (half per class) and about ``max_sample_bytes`` of features.
    """

    hash_bits: int = 22
    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 0.8
    l2: float = 0.01
    epochs: int = 5
    max_examples: int = 16_000
    max_sample_bytes: int = 96 * 2**20


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse linear model that stores the non-zero weights of ``2 ** hash_bits`` hashed features.

    ``clean_deviation`` is the estimated standard deviation of window logits on non-toxic text.
    """

    hash_bits: int
    features: np.ndarray
    weights: np.ndarray
    intercept: float
    clean_deviation: float = 0.0

    @cached_property
    def _table(self) -> np.ndarray:
        table = np.zeros(2**self.hash_bits, np.float32)
        table[self.features] = self.weights * _feature_values(
            self.features, self.hash_bits
        )
        return table

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the higher of each text's full-text score and its most toxic window's score."""
        ngrams, offsets = _ngrams_by_word(texts, self.hash_bits)
        # Score windows first, because deduplicating the full-text features sorts them in place.
        window_logits = self._worst_windows(ngrams, offsets)
        text_logits = self._evidence(*_feature_sets(ngrams, offsets))
        return pa.array(
            _sigmoid(self.intercept + np.maximum(text_logits, window_logits))
        )

    def _evidence(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        sums = list_sums(self._table[features].astype(np.float64), offsets)
        return sums * _length_normalization(np.diff(offsets))

    def _worst_windows(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each long text's maximum window logit, corrected for multiple comparisons.

        The maximum of n noisy sums is about ``sqrt(2 * log(n))`` standard deviations above their
        mean. Without this correction, clean texts would be rejected just for being long. The mean
        is computed per text and capped at 0, so a uniformly toxic text cannot raise its own
        baseline. Logits exclude the intercept.
        """
        n_words = np.diff(offsets)
        stride = WINDOW_WORDS // 2
        last_starts = n_words - WINDOW_WORDS
        n_windows = np.where(last_starts > 0, -(-last_starts // stride) + 1, 0)
        text_indices = list_parent_indices(n_windows)
        starts = offsets[text_indices] + np.minimum(
            concat_ranges(0, n_windows) * stride, last_starts[text_indices]
        )
        sizes = np.full(len(starts), WINDOW_WORDS)
        logits = self._evidence(
            *_feature_sets(
                ngrams[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
            )
        )
        means = np.minimum(
            np.bincount(text_indices, logits)[text_indices] / n_windows[text_indices], 0
        )
        expected_max = means + self.clean_deviation * np.sqrt(
            2 * np.log(n_windows[text_indices])
        )
        max_logits = np.full(len(n_words), -np.inf)
        np.maximum.at(max_logits, text_indices, logits - np.maximum(expected_max, 0))
        return max_logits


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, settings: FtrlConfig = FtrlConfig()
) -> ToxicityModel:
    """Train on the full text of documents that have a ``(doc_id, toxic)`` row in ``labels``.

    Null ids and null labels are ignored, rows are deduplicated, and a document is toxic if any of
    its labels is true. With no toxic examples, every text scores approximately 0.
    """
    examples, toxic, class_counts = _sample_examples(documents, labels, settings)
    if toxic.all() or not toxic.any():
        intercept = MAX_LOGIT if toxic.any() else -MAX_LOGIT
        return ToxicityModel(
            settings.hash_bits, np.empty(0, int), np.empty(0), intercept
        )
    sample_log_odds = math.log(toxic.sum() / (~toxic).sum())
    weights = fit_ftrl(examples, toxic, sample_log_odds, settings)
    features = np.flatnonzero(weights[:-1])
    # The sample may overrepresent the minority class, so use the class prior from all labels.
    intercept = float(weights[-1]) + math.log(class_counts[True] / class_counts[False])
    model = ToxicityModel(settings.hash_bits, features, weights[features], intercept)
    return _calibrate(model, [examples[i] for i in np.flatnonzero(~toxic)])


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column ranging from 0 to 1, replacing any existing column of that name.

    The score depends only on the row's full text, and reflects toxic passages within otherwise
    clean text. Null and empty texts score at most the fraction of toxic labels. Does not shuffle.
    """
    return documents.withColumn("score", map_texts(model.scores, "double"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return documents.filter(map_texts(model.scores, "double") < threshold)


def hashed_ngrams(texts: pa.Array, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed features. See ``VALUES`` for the hash space layout."""
    return _feature_sets(*_ngrams_by_word(texts, hash_bits))


def fit_ftrl(
    examples: Sequence[np.ndarray],
    toxic: np.ndarray,
    offset: float,
    settings: FtrlConfig,
) -> np.ndarray:
    """Fit and return the feature weights, with the bias last. ``offset`` is added to every logit.

    The bias is capped at 0, so only a text's words can raise its score.
    """
    bias_index = 2**settings.hash_bits
    z_accum, n_accum = np.zeros((2, bias_index + 1), np.float32)
    l1 = settings.l1 * settings.epochs
    l2 = settings.l2 * settings.epochs

    def compute_weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        denominator = (settings.beta + np.sqrt(n)) / settings.alpha + l2
        weights = (np.clip(z, -l1, l1) - z) / denominator
        weights[-1] = min(weights[-1], 0)
        return weights

    rng = np.random.default_rng(0)
    for _ in range(settings.epochs):
        for i in rng.permutation(len(examples)):
            ngrams = examples[i]
            features = np.append(ngrams, bias_index)
            values = np.append(
                _feature_values(ngrams, settings.hash_bits)
                * _length_normalization(len(ngrams)),
                1,
            )
            z, n = z_accum[features], n_accum[features]
            weights = compute_weights(z, n)
            gradient = (_sigmoid(offset + weights @ values) - toxic[i]) * values
            n_accum[features] = updated_n = n + gradient**2
            sigma = (np.sqrt(updated_n) - np.sqrt(n)) / settings.alpha
            z_accum[features] = z + gradient - sigma * weights
    return compute_weights(z_accum, n_accum)


def _sample_examples(
    documents: DataFrame, labels: DataFrame, settings: FtrlConfig
) -> tuple[list[np.ndarray], np.ndarray, dict[bool, int]]:
    """Return a stratified sample's features and labels, and the class counts before sampling."""
    non_null_df = labels.select("doc_id", "toxic").dropna()
    deduped_df = checkpoint_frame(
        non_null_df.groupBy("doc_id").agg(
            F.max(F.col("toxic").cast("boolean")).alias("toxic")
        )
    )
    class_counts = {False: 0, True: 0} | dict(
        deduped_df.groupBy("toxic").count().collect()
    )
    id_hash = F.xxhash64("doc_id")
    clean_df, toxic_df = (
        bounded_sample(
            deduped_df.filter(F.col("toxic") == label),
            n,
            settings.max_examples // 2,
            id_hash,
        )
        for label, n in class_counts.items()
    )
    sampled_df = documents.select("doc_id", "text").join(
        F.broadcast(clean_df.union(toxic_df)), "doc_id"
    )
    ngrams = map_texts(
        lambda texts: to_binary_array(*hashed_ngrams(texts, settings.hash_bits)),
        "binary",
    )
    sample_key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**32)) / 2**32
    features_df, metrics = checkpoint_with_metrics(
        sampled_df.select(sample_key.alias("place"), "toxic", ngrams.alias("grams")),
        n_bytes=F.sum(F.octet_length("grams")),
    )
    capped_df = features_df.filter(
        F.col("place") * (metrics["n_bytes"] or 0) <= settings.max_sample_bytes
    )
    n_partitions = (
        min(metrics["n_bytes"] or 0, settings.max_sample_bytes) // TRANSFER_BYTES + 1
    )
    rows = sorted(
        capped_df.repartition(n_partitions, "place").distinct().toLocalIterator()
    )
    examples = [np.frombuffer(row.grams, np.int32) for row in rows]
    return examples, np.array([row.toxic for row in rows], bool), class_counts


def _calibrate(
    model: ToxicityModel, clean_examples: Sequence[np.ndarray]
) -> ToxicityModel:
    """Estimate ``clean_deviation``, treating a window as ``FULL_FEATURES`` independent features.

    Short examples are merged first, because a feature they share counts only once per window.
    """
    groups = slices_by_size(
        np.array([len(ngrams) for ngrams in clean_examples]), FULL_FEATURES
    )
    merged = (np.unique(np.concatenate(clean_examples[group])) for group in groups)
    mean_squares = [
        np.square(model._table[ngrams]).mean() for ngrams in merged if len(ngrams)
    ]
    return replace(
        model, clean_deviation=math.sqrt(FULL_FEATURES * np.mean(mean_squares or [0]))
    )


def _ngrams_by_word(texts: pa.Array, hash_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of hashed features per word, and the row offset of each text."""
    words, stems = hash_words_and_stems(texts, STEM_LENGTHS)
    quarter = 2 ** (hash_bits - 2)
    shift = 66 - hash_bits
    unigrams = [
        words.hashes >> shift,
        *((hashes >> shift) + quarter for hashes in stems),
    ]
    bigrams = [
        (words.grams(shape) >> (shift - 1)) + 2 * quarter for shape in PAIR_SHAPES
    ]
    return np.stack([*unigrams, *bigrams], axis=1).astype(np.int32), words.offsets


def _feature_sets(
    ngrams: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return sorted_unique_per_list(ngrams.ravel(), offsets * ngrams.shape[1])


def _feature_values(features: np.ndarray, hash_bits: int) -> np.ndarray:
    return VALUES[features >> (hash_bits - 2)]


def _length_normalization(n_features: np.ndarray | int) -> np.ndarray:
    return np.sqrt(FULL_FEATURES / np.maximum(n_features, FULL_FEATURES))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -MAX_LOGIT, MAX_LOGIT)))
