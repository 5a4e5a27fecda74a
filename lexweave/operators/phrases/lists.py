"""Rank key phrases by year, topic word or label."""

from collections.abc import Collection, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexweave.functions.numeric import sum_vectors
from lexweave.lineage import checkpoint_frame, checkpoint_with_size
from lexweave.operators.joins import lookup_join
from lexweave.operators.labels import targets
from lexweave.operators.phrases.ngrams import (
    BIGRAM_COLUMNS,
    parse_bigrams,
    parse_unigrams,
    drop_stop_words,
    token_pairs,
)
from lexweave.operators.phrases.scoring import (
    Weights,
    top_phrases,
    count_foregrounds,
    compute_phrase_metrics,
    lookup_by_foreground,
    score_phrases,
)


class YearlyCounts(NamedTuple):
    """Unigram and bigram counts, each with ``pub_year`` and ``n`` columns."""

    unigrams: DataFrame
    bigrams: DataFrame


def filter_ngram_counts(
    unigram_counts: DataFrame, bigram_counts: DataFrame, stop_words: DataFrame
) -> YearlyCounts:
    """Parse both ``ngram`` tables, dropping malformed bigrams and rows with stop words."""
    stop_list = checkpoint_with_size(stop_words)
    return YearlyCounts(
        drop_stop_words(parse_unigrams(unigram_counts), stop_list),
        drop_stop_words(parse_bigrams(bigram_counts), stop_list),
    )


def count_by_year(
    counts: YearlyCounts, years: Collection[int], group_cols: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Aggregate unigram and bigram counts with each year as a foreground."""
    if not years:
        raise ValueError("name at least one foreground year")
    foregrounds = [F.col("pub_year") == year for year in years]
    return (
        count_foregrounds(counts.unigrams, ["word"], foregrounds),
        count_foregrounds(counts.bigrams, [*group_cols, *BIGRAM_COLUMNS], foregrounds),
    )


def score_by_year(
    counts: YearlyCounts,
    weights_by_year: Mapping[int, Weights],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Score every bigram with each ``fg_year`` as foreground and all other years as background."""
    metrics = compute_phrase_metrics(
        *count_by_year(counts, weights_by_year, group_cols),
        len(weights_by_year),
        group_cols
    )
    scored = score_phrases(metrics, list(weights_by_year.values()))
    return scored.withColumn("fg_year", lookup_by_foreground(list(weights_by_year)))


def top_phrases_for_year(
    counts: YearlyCounts, year: int, weights: Weights, k: int
) -> DataFrame:
    """Return a year's top ``k`` phrases. Bigrams absent from that year are also ranked."""
    return top_phrases(score_by_year(counts, {year: weights}), k)


def phrases_by_year(
    counts: YearlyCounts, weights_by_year: Mapping[int, Weights], k: int
) -> DataFrame:
    """Return the top ``k`` phrases per ``fg_year``, equivalent to running each year separately."""
    return top_phrases(score_by_year(counts, weights_by_year), k, ["fg_year"])


def top_phrases_by_topic(
    counts: YearlyCounts,
    topic_words: DataFrame,
    weights_by_year: Mapping[int, Weights],
    k: int,
) -> DataFrame:
    """Return the top ``k`` phrases containing the topic word, per ``topic`` and ``fg_year``."""
    topics = topic_words.select(F.col("word").alias("topic")).distinct()
    candidate_topic = F.explode(F.array_distinct(F.array(*BIGRAM_COLUMNS)))
    topic_bigrams = lookup_join(
        counts.bigrams.withColumn("topic", candidate_topic),
        topics,
        ["topic"],
        "left_semi",
    )
    scored = score_by_year(
        counts._replace(bigrams=topic_bigrams), weights_by_year, ["topic"]
    )
    return top_phrases(scored, k, ["topic", "fg_year"])


def top_phrases_by_label(
    documents: DataFrame,
    labels: Sequence[str],
    stop_words: DataFrame,
    weights: Weights,
    k: int,
) -> DataFrame:
    """Return the top ``k`` phrases in each ``label``'s documents, with the rest as background."""
    if not labels:
        schema = "label string, rank int, phrase string, score double"
        return documents.sparkSession.createDataFrame([], schema)
    stop_list = checkpoint_with_size(stop_words)
    n_labels = len(labels)
    docs_with_targets = documents.withColumn("targets", targets(labels))
    occurrences = token_pairs(docs_with_targets, ["targets"]).withColumn("n", F.lit(1))
    foregrounds = [F.col("targets")[i] for i in range(n_labels)]
    bigram_counts = checkpoint_frame(
        count_foregrounds(occurrences, BIGRAM_COLUMNS, foregrounds)
    )
    # Each token starts exactly one pair, so unigrams can be counted without rescanning the text.
    unigram_counts = bigram_counts.groupBy(F.col("word1").alias("word")).agg(
        sum_vectors("fg", n_labels).alias("fg"), F.sum("total").alias("total")
    )
    metrics = compute_phrase_metrics(
        drop_stop_words(unigram_counts, stop_list),
        drop_stop_words(bigram_counts.filter(F.isnotnull("word2")), stop_list),
        n_labels,
    )
    scored = score_phrases(metrics.filter(F.col("fg") > 0), [weights] * n_labels)
    return top_phrases(
        scored.withColumn("label", lookup_by_foreground(labels)), k, ["label"]
    )
