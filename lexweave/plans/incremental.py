"""Incremental plans that apply a table's deliveries to state persisted in ``folder``.

Rerunning a plan with the same ``folder`` applies only the deliveries added since the last run. If
``folder`` is omitted, the plan starts from empty state in a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexweave.lineage import scratch_folder
from lexweave.operators.phrases.ngrams import BIGRAM_COLUMNS, parse_bigrams
from lexweave.plans.graph import FINE_WALK, load_first_request
from lexweave.sources.tables import (
    load_adjacency,
    load_counts,
    load_documents,
    load_table,
)
from lexweave.streaming.bayes import IncrementalWordCounts
from lexweave.streaming.deliveries import iter_new_deliveries
from lexweave.streaming.graph import IncrementalPageRank
from lexweave.streaming.phrases import YearlyTotals


def current_word_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert new deliveries and return word counts by label over each page's latest version."""
    state = IncrementalWordCounts(spark, folder or scratch_folder(spark, "word-counts"))
    documents = load_documents(spark, data_dir, "train_docs")
    for tag, batch in iter_new_deliveries(documents, state.documents):
        state.apply(batch, tag)
    return state.counts.current()


def merged_bigram_totals(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge each new delivery into the yearly bigram totals and return the result."""
    totals = YearlyTotals(
        spark, folder or scratch_folder(spark, "bigram-totals"), BIGRAM_COLUMNS
    )
    totals.apply_deliveries(
        parse_bigrams(load_counts(spark, data_dir, "bigram_counts"))
    )
    return totals.current()


def refreshed_ranking(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute single-seed PageRank on the first delivery, then update it with all later edges."""
    ranking = IncrementalPageRank(
        spark, folder or scratch_folder(spark, "ranking"), FINE_WALK
    )
    adjacency = load_adjacency(spark, data_dir)
    seed = load_first_request(spark, data_dir)
    bounds = load_table(spark, data_dir, "adjacency").agg(
        F.min("delivery"), F.max("delivery")
    )
    for delivery in bounds.first():
        ranking.advance(adjacency, seed, delivery or 0)
    return ranking.state.read()
