"""Train logistic regression classifiers on documents with ``line_id``, ``labels`` and ``text``."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import product
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexweave.functions.numeric import sum_or_zero
from lexweave.lineage import checkpoint_frame
from lexweave.operators.joins import union_all
from lexweave.operators.labels import targets
from lexweave.operators.logistic.bundles import (
    Bundle,
    Fit,
    gradient,
    probabilities,
    sgd_changes,
)
from lexweave.operators.logistic.epochs import (
    Epoch,
    Layout,
    Trained,
    no_weights,
    run_epochs,
    run_further_epoch,
)
from lexweave.operators.logistic.model import LogisticModel

# Classifiers are independent, so they are trained in sequential shards of this size.
LABELS_PER_SHARD = 64


@dataclass(frozen=True)
class Hyperparameters:
    """Epoch t uses learning rate ``rate / t**2``; each step multiplies all weights by ``decay``."""

    n_buckets: int = 1_000_000
    rate: float = 0.5
    l2: float = 1e-4
    epochs: int = 20

    def __post_init__(self):
        if not 0 < self.n_buckets < 2**31:
            raise ValueError("the bucket count must be a positive 32-bit integer")
        if self.epochs < 1:
            raise ValueError("training takes at least one epoch")
        if not 0 <= self.decay(1) <= 1:
            raise ValueError(
                f"the shrink factor 1 - 2*rate*l2 is {self.decay(1)}, outside 0 to 1"
            )

    def rate_in(self, epoch: int) -> float:
        return self.rate / epoch**2

    def decay(self, epoch: int) -> float:
        return 1 - 2 * self.rate_in(epoch) * self.l2


class CorpusStats(NamedTuple):
    """Corpus size and a histogram of block lengths."""

    n_docs: int
    text_bytes: int
    blocks_by_length: dict[float, int]


class Optimizer(Protocol):
    """Strategy for computing an epoch's weight update from a corpus."""

    def census(self, documents: DataFrame) -> CorpusStats: ...

    def block(self, stats: CorpusStats, layout: Layout) -> Column: ...

    def epoch(
        self, stats: CorpusStats, epoch_num: int, rate: float, decay: np.ndarray
    ) -> Epoch: ...


@dataclass(frozen=True)
class BatchGradient:
    """Full-batch optimizer that takes one step per epoch along the mean gradient."""

    def census(self, documents: DataFrame) -> CorpusStats:
        return CorpusStats(*documents.agg(F.count("*"), _text_bytes()).first(), {})

    def block(self, stats: CorpusStats, layout: Layout) -> Column:
        return F.pmod(F.xxhash64("line_id"), F.lit(layout.n_bundles))

    def epoch(
        self, stats: CorpusStats, epoch_num: int, rate: float, decay: np.ndarray
    ) -> Epoch:
        return Epoch(partial(gradient, scale=rate / stats.n_docs), decay)


@dataclass(frozen=True)
class OrderedSgd:
    """Per-document SGD on blocks of consecutive ``line_id``, averaging weights across blocks.

    The model depends only on the data, not on the cluster or partitioning.
    """

    block_size: int = 1000

    def census(self, documents: DataFrame) -> CorpusStats:
        blocks = documents.groupBy(self._block()).agg(
            F.count("*").alias("length"), _text_bytes().alias("bytes")
        )
        # Safe to collect: line IDs are unique, so at most ``block_size`` distinct lengths exist.
        histogram = blocks.groupBy("length").agg(F.count("*"), F.sum("bytes")).collect()
        return CorpusStats(
            sum(length * n_blocks for length, n_blocks, _ in histogram),
            sum(n_bytes for _, _, n_bytes in histogram),
            {length: n_blocks for length, n_blocks, _ in histogram},
        )

    def block(self, stats: CorpusStats, layout: Layout) -> Column:
        return self._block()

    def epoch(
        self, stats: CorpusStats, epoch_num: int, rate: float, decay: np.ndarray
    ) -> Epoch:
        return _averaged_sgd(stats, rate, decay, None)

    def _block(self) -> Column:
        """Return ``floor(line_id / block_size)`` using exact integer arithmetic."""
        return F.expr(
            f"line_id div {self.block_size:d} - int(line_id % {self.block_size:d} < 0)"
        )


@dataclass(frozen=True)
class ShuffledSgd:
    """Per-document SGD on random blocks, reshuffling each block and averaging weights every epoch.

    Suitable for input in any order, including files sorted by label.
    """

    block_size: int = 1000
    seed: int = 0

    def census(self, documents: DataFrame) -> CorpusStats:
        n_docs, text_bytes, _ = BatchGradient().census(documents)
        n_blocks = max(1, math.ceil(n_docs / self.block_size))
        return CorpusStats(n_docs, text_bytes, {n_docs / n_blocks: n_blocks})

    def block(self, stats: CorpusStats, layout: Layout) -> Column:
        n_blocks = sum(stats.blocks_by_length.values())
        return F.pmod(F.xxhash64("line_id", F.lit(self.seed)), F.lit(n_blocks))

    def epoch(
        self, stats: CorpusStats, epoch_num: int, rate: float, decay: np.ndarray
    ) -> Epoch:
        return _averaged_sgd(stats, rate, decay, (self.seed, epoch_num))


def _text_bytes() -> Column:
    # Add 64 bytes per packed document to account for non-feature overhead.
    return sum_or_zero(F.octet_length("text").cast("long") + 64)


def _averaged_sgd(
    stats: CorpusStats, rate: float, decay: np.ndarray, seed: tuple | None
) -> Epoch:
    """Build an SGD epoch averaged across blocks. Each block decays all weights, even unused ones."""
    blocks_by_length = stats.blocks_by_length
    n_blocks = sum(blocks_by_length.values())

    def compute_updates(bundle: Bundle, weights: np.ndarray) -> tuple[np.ndarray, Fit]:
        updates, fit = sgd_changes(bundle, weights, rate, decay, seed)
        return updates / n_blocks, fit

    return Epoch(
        compute_updates,
        sum(count * decay**length for length, count in blocks_by_length.items())
        / n_blocks,
    )


def _with_pre_update_metrics(epoch: Epoch) -> Epoch:
    """Wrap an epoch to report fit metrics for its initial weights."""

    def compute_updates(bundle: Bundle, weights: np.ndarray) -> tuple[np.ndarray, Fit]:
        updates, _ = epoch.learn(bundle, weights)
        return updates, Fit.of(probabilities(bundle, weights), bundle.targets())

    return replace(epoch, learn=compute_updates)


class Trainer:
    """Trains classifiers on a corpus using the optimizer given by ``method``."""

    def __init__(
        self,
        documents: DataFrame,
        labels: Sequence[str],
        method: Optimizer,
        settings: Hyperparameters,
    ):
        self._documents = documents
        self._labels = tuple(labels)
        self._method, self._settings = method, settings
        self._census = method.census(documents)

    @property
    def n_docs(self) -> int:
        return self._census.n_docs

    def train(self) -> LogisticModel:
        """Train a model for all epochs, starting from zero weights."""
        return self.train_each([self._settings.l2])

    def train_each(self, l2_strengths: Sequence[float]) -> LogisticModel:
        """Train one variant per L2 strength in a single model, repeating the labels for each.

        All variants process the documents in the same order.
        """
        result = self._run(self._all_epochs, l2_strengths)
        return self._model(result, len(l2_strengths))

    def train_traced(self) -> tuple[LogisticModel, DataFrame]:
        """Train a model and return it with ``log_likelihood`` and ``weight_norm`` per ``epoch``.

        Each document's likelihood is evaluated just before its update. The norm is computed at
        the end of the epoch.
        """
        result = self._run(self._all_epochs, [self._settings.l2])
        history = {
            "epoch": np.array(self._all_epochs, np.int32),
            "log_likelihood": [fit.log_likelihood for fit in result.fits],
            "weight_norm": np.sqrt(result.squared_norms),
        }
        return self._model(result), self._documents.sparkSession.createDataFrame(
            pa.table(history)
        )

    def trace(self) -> DataFrame:
        """Return the training ``log_likelihood`` after each ``epoch``; epoch 0 has zero weights."""
        epoch_nums = range(1, self._settings.epochs + 2)
        fits = self._run(epoch_nums, [self._settings.l2], test_first=True).fits
        history = {
            "epoch": np.arange(len(fits), dtype=np.int32),
            "log_likelihood": [fit.log_likelihood for fit in fits],
        }
        return self._documents.sparkSession.createDataFrame(pa.table(history))

    def update(
        self, weights: DataFrame, epoch: int, test_first: bool = False
    ) -> Trained:
        """Run one epoch from ``weights``. If ``test_first``, report pre-update fit metrics."""
        return self._run([epoch], [self._settings.l2], weights, test_first)

    @property
    def _all_epochs(self) -> range:
        return range(1, self._settings.epochs + 1)

    def _model(self, result: Trained, n_variants: int = 1) -> LogisticModel:
        return LogisticModel(
            self._labels * n_variants, self._settings.n_buckets, result.weights
        )

    def _run(
        self,
        epoch_nums: Sequence[int],
        l2_strengths: Sequence[float],
        initial_weights: DataFrame | None = None,
        test_first: bool = False,
    ) -> Trained:
        """Run the given epochs for every combination of L2 strength and label."""
        variants = [replace(self._settings, l2=l2) for l2 in l2_strengths]
        classifiers = list(product(variants, self._labels))
        if not (self.n_docs and classifiers):
            weights = (
                no_weights(self._documents.sparkSession)
                if initial_weights is None
                else initial_weights
            )
            return Trained(weights, [Fit()] * len(epoch_nums), [0.0] * len(epoch_nums))
        shards = []
        for offset in range(0, len(classifiers), LABELS_PER_SHARD):
            settings, labels = zip(*classifiers[offset : offset + LABELS_PER_SHARD])
            epochs = [
                self._epoch(epoch_num, settings, test_first) for epoch_num in epoch_nums
            ]
            shard_weights = F.slice("weights", offset + 1, len(labels))
            shards.append(
                self._run_band(
                    labels,
                    epochs,
                    initial_weights
                    and initial_weights.withColumn("weights", shard_weights),
                )
            )
        return shards[0] if len(shards) == 1 else _merge_label_shards(shards)

    def _epoch(
        self, epoch_num: int, settings: Sequence[Hyperparameters], test_first: bool
    ) -> Epoch:
        decay = np.array([params.decay(epoch_num) for params in settings])
        epoch = self._method.epoch(
            self._census, epoch_num, self._settings.rate_in(epoch_num), decay
        )
        return _with_pre_update_metrics(epoch) if test_first else epoch

    def _run_band(
        self,
        labels: Sequence[str],
        epochs: Sequence[Epoch],
        initial_weights: DataFrame | None,
    ) -> Trained:
        spark = self._documents.sparkSession
        stats = self._census
        layout = Layout.fitting(
            spark, stats.text_bytes, len(labels), self._settings.n_buckets
        )
        block = self._method.block(stats, layout).alias("block")
        columns = [block, "line_id", "text", targets(labels).alias("targets")]
        examples = self._documents.select(columns)
        if initial_weights is None:
            return run_epochs(examples, layout, epochs)
        (epoch,) = epochs
        return run_further_epoch(examples, layout, epoch, initial_weights)


def _merge_label_shards(shards: Sequence[Trained]) -> Trained:
    """Merge label shards into one model. All shards have the same features."""
    shard_dfs = [
        shard.weights.withColumn("band", F.lit(i)) for i, shard in enumerate(shards)
    ]
    sorted_shards = F.sort_array(F.collect_list(F.struct("band", "weights")))
    weights = (
        union_all(shard_dfs)
        .groupBy("feature")
        .agg(F.flatten(sorted_shards.weights).alias("weights"))
    )
    fits = np.sum([shard.fits for shard in shards], axis=0).tolist()
    squared_norms = np.sum([shard.squared_norms for shard in shards], axis=0).tolist()
    return Trained(
        checkpoint_frame(weights), [Fit(*metrics) for metrics in fits], squared_norms
    )
