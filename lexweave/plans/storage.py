"""Plans that store, reuse and export DataFrames, returning the data read back from ``folder``.

If no folder is given, they use a new scratch folder.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexweave.functions.text import split_labels
from lexweave.lineage import checkpoint_frame, scratch_folder
from lexweave.operators.bayes.events import count_events
from lexweave.operators.joins import union_all
from lexweave.operators.phrases.lists import score_by_year
from lexweave.operators.phrases.scoring import Weights, phrase_sort_order
from lexweave.operators.vocabulary import count_tokens
from lexweave.plans import graph, logistic, phrases
from lexweave.sources import formats, writers
from lexweave.sources.lines import read_lines, tab_separated, write_lines
from lexweave.sources.store import load_or_compute, store_table
from lexweave.sources.tables import load_documents, load_table

# The (input table, reuse stored result) pair for each successive run.
RESTARTS = (("train_docs", True), ("test_docs", True), ("test_docs", False))


def stored_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store the test rows with parsed labels, then overwrite them with the training rows."""
    folder = folder or scratch_folder(spark, "documents")
    columns = ["line_id", "doc_id", split_labels("label_list").alias("labels"), "text"]
    store_table(load_table(spark, data_dir, "test_docs").select(*columns), folder)
    return store_table(
        load_table(spark, data_dir, "train_docs").select(*columns), folder
    )


def restarted_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Return the token counts for each run in ``RESTARTS``: computed, reused, then recomputed."""
    folder = folder or scratch_folder(spark, "token-counts")
    results = []
    for run, (table, reuse) in enumerate(RESTARTS, start=1):
        compute = partial(count_tokens, load_documents(spark, data_dir, table))
        counts = load_or_compute(spark, folder, compute, reuse)
        # Checkpoint the result because a later run may overwrite its source files.
        results.append(
            checkpoint_frame(counts.select(F.lit(run).alias("run"), "word", "n"))
        )
    return union_all(results)


def exported_bigrams(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the bigram table as tab-separated lines, overwriting any previous export."""
    folder = folder or scratch_folder(spark, "bigram-lines")
    bigrams = load_table(spark, data_dir, "bigram_counts")
    write_lines(bigrams, tab_separated("ngram", "pub_year", "n"), folder, replace=True)
    return read_lines(spark, folder)


def exported_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the key and count of each Naive Bayes training event, one per line."""
    folder = folder or scratch_folder(spark, "event-lines")
    writers.write_event_counts(
        count_events(load_documents(spark, data_dir, "train_docs")), folder
    )
    return read_lines(spark, folder)


def exported_labels(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the predicted labels, one line per test document."""
    folder = folder or scratch_folder(spark, "label-lines")
    writers.write_label_predictions(logistic.likely_labels(spark, data_dir), folder)
    return read_lines(spark, folder)


def exported_phrases(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export all phrase scores for the foreground year, globally sorted by descending score."""
    folder = folder or scratch_folder(spark, "phrase-lines")
    counts = phrases.load_yearly_counts(spark, data_dir)
    scores = score_by_year(counts, {phrases.FOREGROUND_YEAR: Weights()})
    writers.write_phrase_scores(scores.orderBy(*phrase_sort_order()), folder)
    return formats.read_records(spark, folder, formats.phrase_score)


def exported_community(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the scores of the pages in a seed page's community."""
    folder = folder or scratch_folder(spark, "score-lines")
    writers.write_node_scores(graph.community(spark, data_dir), folder)
    return formats.read_records(spark, folder, formats.node_score)
