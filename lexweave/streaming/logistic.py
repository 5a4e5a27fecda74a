"""Streaming logistic regression: incremental training and inference with the latest model."""

from collections.abc import Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexweave.functions.numeric import f1_score, sum_or_zero
from lexweave.operators.logistic.model import WEIGHTS_SCHEMA, LogisticModel
from lexweave.operators.logistic.training import (
    BatchGradient,
    OrderedSgd,
    Hyperparameters,
    ShuffledSgd,
    Trainer,
)
from lexweave.sources.versions import VersionedTable
from lexweave.streaming.deliveries import (
    CLOSES,
    DocumentConsumer,
    each_part,
    iter_new_deliveries,
)

# Learners with count-based epochs decay their learning rate after this many documents.
DOCUMENTS_PER_EPOCH = 44_925

_EXAMPLES_SCHEMA = "line_id long, labels array<string>, text string"


class Learner(DocumentConsumer):
    """A consumer that commits a new version of ``weights`` after each training update."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        labels: Sequence[str],
        settings: Hyperparameters,
    ):
        super().__init__(spark, folder)
        self._labels = tuple(labels)
        self._settings = settings
        self.weights = VersionedTable(spark, f"{folder}/weights", WEIGHTS_SCHEMA)

    def newest_model(self) -> tuple[int, LogisticModel]:
        """Return the latest version number and its model. Safe to call from any process."""
        versions = self.weights.live_versions()
        model = LogisticModel(
            self._labels, self._settings.n_buckets, self.weights.read(versions)
        )
        return (versions[-1].number if versions else 0), model


class StreamTrainer(Learner):
    """Takes one gradient step per delivery; step t uses the learning rate of epoch t.

    When streaming, a delivery is buffered until it and all known earlier ones are complete. A late
    document for the last processed delivery, or any earlier one, fails the query.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        labels: Sequence[str],
        settings: Hyperparameters = Hyperparameters(),
    ):
        super().__init__(spark, folder, labels, settings)
        # Buffer the rows of pending deliveries, plus the end marker of the last processed one.
        schema = (
            f"{_EXAMPLES_SCHEMA}, delivery int, {CLOSES} boolean, is_finished boolean"
        )
        self._waiting = VersionedTable(spark, f"{folder}/waiting", schema)

    def apply(self, documents: DataFrame, tag: str) -> None:
        """Train on complete deliveries. Each is applied once, regardless of ``tag``."""
        for delivery_tag, delivery_df in iter_new_deliveries(documents, self.weights):
            self.weights.replace(delivery_tag, self._learn(delivery_df, delivery_tag))

    def _receive(self, batch_df: DataFrame, tag: str) -> None:
        if self._waiting.has(tag):
            return
        buffered = self._waiting.read()
        delivery = F.col("delivery")
        is_end_marker = F.col(CLOSES)
        incoming = self._numbered(batch_df, tag).withColumn("is_finished", F.lit(False))
        combined = incoming.select(buffered.columns).union(buffered)
        last_ready = _last_ready_delivery(combined)
        is_ready = F.lit(False) if last_ready is None else delivery <= last_ready
        self.apply(
            combined.filter(is_ready & ~is_end_marker).drop(CLOSES, "is_finished"), tag
        )
        retained = combined.filter(
            ~is_ready | (is_end_marker & (delivery == last_ready))
        )
        self._waiting.replace(tag, retained.withColumn("is_finished", is_ready))

    def _learn(self, documents: DataFrame, delivery_tag: str) -> DataFrame:
        n_steps, model = self.newest_model()
        trainer = Trainer(documents, self._labels, BatchGradient(), self._settings)
        return trainer.update(model.weights, epoch=n_steps + 1).weights


class OnlineLearner(StreamTrainer):
    """Runs single-pass, per-document SGD with test-then-train evaluation on each delivery.

    ``measures`` gets one row of metrics per delivery, for the model trained on earlier deliveries.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        labels: Sequence[str],
        settings: Hyperparameters = Hyperparameters(),
        documents_per_epoch: int = DOCUMENTS_PER_EPOCH,
        method: ShuffledSgd = ShuffledSgd(),
    ):
        super().__init__(spark, folder, labels, settings)
        self._documents_per_epoch = documents_per_epoch
        self._method = method
        schema = (
            "delivery int, n_docs long, mean_log_likelihood double, micro_f1 double"
        )
        self.measures = VersionedTable(spark, f"{folder}/measures", schema)

    def _learn(self, documents: DataFrame, delivery_tag: str) -> DataFrame:
        # A crashed run may have committed this delivery's metrics but not its weights.
        prior_versions = [v for v in self.measures.versions() if v.tag != delivery_tag]
        (n_seen,) = (
            self.measures.read(prior_versions).agg(sum_or_zero("n_docs")).first()
        )
        trainer = Trainer(documents, self._labels, self._method, self._settings)
        epoch = 1 + n_seen // self._documents_per_epoch
        weights, (eval_stats,), _ = trainer.update(
            self.weights.read(), epoch, test_first=True
        )

        log_likelihood, *confusion_counts = map(F.lit, eval_stats)
        n_targets = F.count("*") * len(self._labels)
        metrics = documents.groupBy("delivery").agg(
            F.count("*").alias("n_docs"),
            F.try_divide(log_likelihood, n_targets).alias("mean_log_likelihood"),
            F.coalesce(f1_score(*confusion_counts), F.lit(0.0)).alias("micro_f1"),
        )
        self.measures.append(delivery_tag, metrics)
        return weights


class SequentialTrainer(Learner):
    """Trains on documents in arrival order, starting a new epoch after a fixed document count.

    ``line_id`` must be contiguous from 0, as it is for streamed plain-text lines. Documents in an
    incomplete epoch are buffered and replayed with each micro-batch, so ``weights`` is always up
    to date and does not depend on how the input was split into files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        labels: Sequence[str],
        settings: Hyperparameters = Hyperparameters(),
        documents_per_epoch: int = DOCUMENTS_PER_EPOCH,
        method: OrderedSgd = OrderedSgd(),
    ):
        super().__init__(spark, folder, labels, settings)
        self._documents_per_epoch = documents_per_epoch
        self._method = method
        self._epochs = VersionedTable(spark, f"{folder}/epochs", WEIGHTS_SCHEMA)
        self._unfinished = VersionedTable(
            spark, f"{folder}/unfinished", _EXAMPLES_SCHEMA
        )

    def apply(self, documents: DataFrame, tag: str) -> None:
        if self._unfinished.has(tag):
            return
        buffered = self._unfinished.read()
        epoch_size = self._documents_per_epoch
        combined = documents.select(buffered.columns).union(buffered)

        def get_pending_documents() -> DataFrame:
            saved_epochs = [
                int(v.tag.removeprefix("epoch")) for v in self._epochs.versions()
            ]
            return combined.filter(
                F.col("line_id") >= max(saved_epochs, default=0) * epoch_size
            )

        epoch_col = F.expr(f"line_id div {epoch_size:d} + 1")
        offset = F.col("line_id") % epoch_size
        pending = get_pending_documents().withColumns(
            {"epoch": epoch_col, "line_id": offset}
        )
        weights, last_complete = self._epochs.read(), None
        for epoch, epoch_df in each_part(pending, "epoch"):
            trainer = Trainer(epoch_df, self._labels, self._method, self._settings)
            weights = trainer.update(weights, epoch).weights
            if trainer.n_docs == epoch_size:
                last_complete = f"epoch{epoch}", weights
        # Training only resumes from the last complete epoch, so skip saving the rest of a backlog.
        if last_complete:
            self._epochs.replace(*last_complete)
        self.weights.replace(tag, weights)
        self._unfinished.replace(tag, get_pending_documents())


class LogisticLabeller(DocumentConsumer):
    """Appends each incoming document's predicted labels to ``predictions`` exactly once.

    Each micro-batch uses the latest model committed by ``trainer`` and records its version in
    ``model_version``. Version 0 is the untrained model, which predicts no labels.
    """

    def __init__(self, spark: SparkSession, folder: str, trainer: Learner):
        super().__init__(spark, folder)
        self._trainer = trainer
        self.predictions = VersionedTable(
            spark,
            f"{folder}/predictions",
            "line_id long, doc_id string, delivery int, model_version int, "
            "predictions array<struct<label: string, p: double>>",
        )

    def apply(self, documents: DataFrame, tag: str) -> None:
        version, model = self._trainer.newest_model()
        predictions = model.predict(documents, ["line_id", "doc_id", "delivery"])
        self.predictions.append(
            tag, predictions.withColumn("model_version", F.lit(version))
        )


def _last_ready_delivery(df: DataFrame) -> int | None:
    """Return the last complete delivery with no incomplete one before it, or ``None``."""
    flags = {
        "is_complete": CLOSES,
        "has_documents": f"NOT {CLOSES}",
        "is_finished": "is_finished",
    }
    agg_exprs = [F.bool_or(F.expr(flag)).alias(name) for name, flag in flags.items()]
    deliveries = sorted(df.groupBy("delivery").agg(*agg_exprs).collect())
    finished = [row.delivery for row in deliveries if row.is_finished]
    for row in deliveries:
        if row.has_documents and finished and row.delivery <= finished[-1]:
            raise ValueError(
                f"new files came for delivery {row.delivery}, whose turn is over"
            )
    ready = list(takewhile(lambda row: row.is_complete, deliveries))
    return ready[-1].delivery if ready else None
