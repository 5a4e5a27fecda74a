"""Logistic regression jobs for labelled document files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lexweave.lineage import checkpoint_frame
from lexweave.operators.logistic.model import LogisticModel
from lexweave.operators.logistic.training import (
    Optimizer,
    OrderedSgd,
    Hyperparameters,
    ShuffledSgd,
    Trainer,
)
from lexweave.sources.folders import validate_output_path, is_complete
from lexweave.sources.formats import document, read_documents
from lexweave.sources.lines import tab_separated, write_lines
from lexweave.sources.store import store_table
from lexweave.sources.writers import write_label_predictions
from lexweave.streaming.deliveries import read_deliveries
from lexweave.streaming.logistic import DOCUMENTS_PER_EPOCH, SequentialTrainer


def classify_job(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    labels: Sequence[str],
    settings: Hyperparameters = Hyperparameters(),
    method: Optimizer = ShuffledSgd(),
    numbered: bool = False,
    drop_malformed: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Train one classifier per label, then write a line of predicted labels per test document.

    ``settings`` specifies the bucket count, learning rate, L2 strength and number of epochs.
    If ``numbered`` is set, each input line has its ``line_id`` as a fourth field.
    """
    validate_output_path(spark, output, replace)
    train_df = read_documents(spark, train, drop_malformed, numbered)
    test_df = read_documents(spark, test, drop_malformed, numbered)
    model = Trainer(train_df, labels, method, settings).train()
    predictions = checkpoint_frame(model.predict(test_df, ["line_id", "doc_id"]))
    write_label_predictions(predictions, output, replace)
    return predictions


def train_job(
    spark: SparkSession,
    train: str,
    output: str,
    labels: Sequence[str],
    settings: Hyperparameters = Hyperparameters(),
    method: Optimizer = OrderedSgd(),
    numbered: bool = False,
    drop_malformed: bool = False,
) -> DataFrame:
    """Train a model and return the ``log_likelihood`` and ``weight_norm`` for each ``epoch``.

    Writes the trace to ``output/trace`` as ``epoch TAB log_likelihood`` lines, then saves the model
    to ``output/model``. The output directory must be unused, so both always come from the same run.
    """
    validate_output_path(spark, output, replace=False)
    train_df = read_documents(spark, train, drop_malformed, numbered)
    model, trace = Trainer(train_df, labels, method, settings).train_traced()
    sorted_trace = trace.coalesce(1).sortWithinPartitions("epoch")
    write_lines(
        sorted_trace, tab_separated("epoch", "log_likelihood"), f"{output}/trace"
    )
    model_metadata = {"labels": list(model.labels), "n_buckets": model.n_buckets}
    store_table(
        model.weights.withMetadata("weights", model_metadata), f"{output}/model"
    )
    return trace


def load_model(spark: SparkSession, folder: str) -> LogisticModel:
    """Load the model that ``train_job`` saved in ``folder``, with its labels and bucket count."""
    if not is_complete(spark, f"{folder}/model"):
        raise FileNotFoundError(f"{folder} holds no complete logistic model")
    weights = spark.read.parquet(f"{folder}/model")
    return LogisticModel(**weights.schema["weights"].metadata, weights=weights)


def follow_lines_job(
    spark: SparkSession,
    landing: str,
    state: str,
    labels: Sequence[str],
    settings: Hyperparameters = Hyperparameters(),
    documents_per_epoch: int = DOCUMENTS_PER_EPOCH,
    drop_malformed: bool = False,
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a ``SequentialTrainer`` on a stream of plain document lines.

    Training state is stored in the ``state`` directory. Without an ``interval``, the query stops
    after processing all available input.
    """
    trainer = SequentialTrainer(spark, state, labels, settings, documents_per_epoch)
    return trainer.start(
        read_deliveries(spark, landing, document, drop_malformed), interval
    )
