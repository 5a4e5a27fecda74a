"""Document scoring with a Naive Bayes model.

For a document with m in-vocabulary tokens, the score of label y is rearranged as::

    log_prior(y) + sum of ln(count(token, y) + 1) - m * ln(n_tokens(y) + vocab_size)

so that each word contributes only a short ``evidence`` vector of ``ln(count + 1)``. Each distinct
word in a document joins to one such row instead of one row per label, and a document's vectors
are summed before the shuffle. Large label sets are hash-partitioned into bands of a few dozen
labels, each with its own vectors, so that no row or broadcast has to hold every label.
"""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexweave.functions.hints import evaluate_once
from lexweave.functions.numeric import sum_vectors
from lexweave.lineage import (
    SizedFrame,
    checkpoint_with_metrics,
    checkpoint_with_size,
    estimate_total_bytes,
)
from lexweave.operators.bayes.model import BayesModel
from lexweave.operators.joins import lookup_join
from lexweave.operators.skew import make_source_sampler
from lexweave.operators.vocabulary import term_frequencies

LABELS_PER_BAND = 32

# Scores within this tolerance of the maximum are tied. Ties resolve to the smallest label.
TIE_TOLERANCE = 1e-6


class BayesScorer:
    """Naive Bayes scorer with precomputed lookup tables. Build once and reuse across batches."""

    def __init__(self, model: BayesModel):
        self._variant = list(model.variant)
        labels, metrics = checkpoint_with_metrics(
            model.labels, n_labels=F.approx_count_distinct("label")
        )
        self._n_bands = max(1, math.ceil(metrics["n_labels"] / LABELS_PER_BAND))
        self._bands, self._width = self._deal_labels(labels)
        self._evidence = checkpoint_with_size(self._word_evidence(model.word_counts))

    def scores(self, documents: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the unnormalized ``log_score`` of every ``label`` for each value of ``keys``.

        Documents with the same key are scored together, and keys with no in-vocabulary tokens
        produce no rows. Documents that have the model's variant columns are scored by the
        matching variant; otherwise they are scored by every variant.
        """
        band_scores = self._banded_scores(documents, keys)
        return band_scores.select(*keys, *self._variant, F.inline("scores"))

    def predict(self, documents: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the highest-scoring ``label`` and its ``log_score`` for each value of ``keys``."""
        group_cols = [*keys, *self._variant]
        max_score = F.array_max("scores.log_score")
        if self._n_bands > 1:
            max_score = F.max(max_score).over(Window.partitionBy(*group_cols))
        tied = F.filter(
            "scores", lambda score: score["log_score"] >= F.col("best") - TIE_TOLERANCE
        )
        predictions = (
            self._banded_scores(documents, keys)
            .withColumn("best", max_score)
            .select(*group_cols, evaluate_once(F.array_min(tied)).alias("winner"))
        )
        if self._n_bands > 1:
            predictions = predictions.groupBy(*group_cols).agg(
                F.min("winner").alias("winner")
            )
        return predictions.select(*group_cols, "winner.*")

    def _deal_labels(self, labels: DataFrame) -> tuple[SizedFrame, int]:
        """Hash labels into bands; return a ``members`` array per band and the largest band size."""
        token_cost = F.log(F.col("n_tokens") + F.col("vocab_size")).alias("token_cost")
        members = F.sort_array(
            F.collect_list(F.struct("label", "log_prior", token_cost))
        )
        band = F.pmod(F.hash("label"), F.lit(self._n_bands)).alias("band")
        bands = labels.groupBy(*self._variant, band).agg(members.alias("members"))
        checkpointed, metrics = checkpoint_with_metrics(
            bands,
            n_rows=F.count("*"),
            n_bytes=estimate_total_bytes(bands),
            width=F.max(F.size("members")),
        )
        return (
            SizedFrame(checkpointed, metrics["n_rows"], metrics["n_bytes"]),
            metrics["width"] or 1,
        )

    def _word_evidence(self, word_counts: DataFrame) -> DataFrame:
        """Build each word's ``evidence`` vector for band 0 and every band the word occurs in."""
        member = F.posexplode("members.label").alias("place", "label")
        positions = self._bands.view(
            lambda bands: bands.select(*self._variant, "band", member)
        )
        indexed_counts = lookup_join(word_counts, positions, [*self._variant, "label"])
        if self._n_bands > 1:
            vocab_rows = word_counts.select(
                *self._variant, "word", F.lit(0).alias("band")
            )
            indexed_counts = indexed_counts.unionByName(
                vocab_rows, allowMissingColumns=True
            )
        log_counts = (
            f"log1p(sum(if(place = {index}, n, 0)))" for index in range(self._width)
        )
        evidence = F.expr(f"array({', '.join(log_counts)})").alias("evidence")
        return indexed_counts.groupBy(*self._variant, "word", "band").agg(evidence)

    def _banded_scores(self, documents: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per key and band, with a ``scores`` array of (label, log score)."""
        group_cols = [*keys, *self._variant]
        variant_cols = [name for name in self._variant if name in documents.columns]
        count_terms = partial(term_frequencies, keep=[*keys, *variant_cols])
        join_keys = [*variant_cols, "word"]
        sample = make_source_sampler(documents, count_terms)
        weighted_sum = sum_vectors("evidence", self._width, times="tf").alias(
            "evidence"
        )
        sums = (
            lookup_join(
                count_terms(documents), self._evidence, join_keys, sample=sample
            )
            .groupBy(*group_cols, "band")
            .agg(F.sum("tf").alias("n_known"), weighted_sum)
        )
        if self._n_bands > 1:
            # Band 0 counts every known token. Copy its count to all bands, even without evidence.
            evidence = sum_vectors("evidence", self._width).alias("evidence")
            last_band = F.when(F.col("band") == 0, self._n_bands - 1).otherwise(
                F.col("band")
            )
            sums = (
                sums.withColumn("told", F.explode(F.sequence("band", last_band)))
                .withColumn(
                    "evidence",
                    F.when(F.col("told") == F.col("band"), F.col("evidence")),
                )
                .groupBy(*group_cols, F.col("told").alias("band"))
                .agg(F.max("n_known").alias("n_known"), evidence)
            )

        def score_label(member, index):
            cost = F.col("n_known") * member["token_cost"]
            score = member["log_prior"] + F.col("evidence")[index] - cost
            return F.struct(member["label"].alias("label"), score.alias("log_score"))

        # Every document has a row for every band, so this join is not skewed.
        joined = sums.join(self._bands.hinted(), [*self._variant, "band"])
        return joined.select(
            *group_cols,
            evaluate_once(F.transform("members", score_label)).alias("scores"),
        )
