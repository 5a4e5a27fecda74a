"""Naive Bayes jobs for labelled document files."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from lexweave.operators.bayes.events import count_events
from lexweave.operators.bayes.model import BayesModel, train
from lexweave.operators.bayes.scoring import BayesScorer
from lexweave.sources import formats
from lexweave.sources.folders import is_complete
from lexweave.sources.store import store_table
from lexweave.sources.writers import write_event_counts

MODEL_TABLES = ("word_counts", "labels")


def count_job(
    spark: SparkSession,
    documents: str,
    output: str,
    n_files: int | None = None,
    drop_malformed: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Count the training events in document files and write them as ``key TAB count`` lines."""
    events = count_events(
        formats.read_records(spark, documents, formats.document, drop_malformed)
    )
    if n_files is not None:
        events = events.repartition(n_files, "event_key")
    write_event_counts(events, output, replace)
    return formats.read_records(spark, output, formats.event_count).select(
        "event_key", "n"
    )


def load_counts_job(
    spark: SparkSession, counts: str, output: str, drop_malformed: bool = False
) -> DataFrame:
    """Load ``count_job`` output into a table of ``event``, ``label``, ``word`` and ``n``."""
    events = formats.read_records(spark, counts, formats.event_count, drop_malformed)
    return store_table(events.drop("event_key"), output)


def train_job(
    spark: SparkSession,
    documents: str,
    output: str,
    reuse: bool = False,
    drop_malformed: bool = False,
) -> BayesModel:
    """Train on document files and save the model tables under ``output``.

    If ``reuse`` is set and a complete model exists, return it without reading the documents.
    Each table is tagged with a run ID, so tables from different runs never load as one model.
    """
    if reuse and (saved_model := _try_load_model(spark, output)):
        return saved_model
    model = train(
        formats.read_records(spark, documents, formats.document, drop_malformed)
    )
    run_metadata = {"run": uuid.uuid4().hex}
    tables = {
        name: getattr(model, name).withMetadata("label", run_metadata)
        for name in MODEL_TABLES
    }
    return BayesModel(
        *(store_table(table, f"{output}/{name}") for name, table in tables.items())
    )


def load_model(spark: SparkSession, folder: str) -> BayesModel:
    """Load the model that ``train_job`` saved in ``folder``."""
    if saved_model := _try_load_model(spark, folder):
        return saved_model
    raise FileNotFoundError(f"{folder} holds no complete Naive Bayes model")


def classify_job(
    spark: SparkSession,
    train: str,
    test: str,
    output: str,
    reuse: bool = False,
    drop_malformed: bool = False,
) -> DataFrame:
    """Predict the most likely label for each ``doc_id`` in the test files.

    Saves the model to ``output/model`` and overwrites ``output/predictions`` with the result.
    """
    model = train_job(spark, train, f"{output}/model", reuse, drop_malformed)
    test_df = formats.read_records(spark, test, formats.document, drop_malformed)
    return store_table(
        BayesScorer(model).predict(test_df, ["doc_id"]), f"{output}/predictions"
    )


def _try_load_model(spark: SparkSession, folder: str) -> BayesModel | None:
    paths = [f"{folder}/{name}" for name in MODEL_TABLES]
    if not all(is_complete(spark, path) for path in paths):
        return None
    tables = [spark.read.parquet(path) for path in paths]
    run_ids = {table.schema["label"].metadata.get("run") for table in tables}
    return BayesModel(*tables) if len(run_ids) == 1 and None not in run_ids else None
