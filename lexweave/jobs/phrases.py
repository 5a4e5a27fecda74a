"""Key phrase extraction jobs for unigram and bigram count files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lexweave.lineage import checkpoint_frame
from lexweave.operators.phrases import lists
from lexweave.operators.phrases.scoring import Weights
from lexweave.sources import formats
from lexweave.sources.folders import validate_output_path
from lexweave.sources.writers import write_phrase_lists


def read_yearly_counts(
    spark: SparkSession,
    unigrams: str,
    bigrams: str,
    stop_words: str,
    drop_malformed: bool,
) -> lists.YearlyCounts:
    """Read the n-gram count files, dropping rows that contain a stop word."""
    return lists.filter_ngram_counts(
        formats.read_records(spark, unigrams, formats.unigram, drop_malformed),
        formats.read_records(spark, bigrams, formats.bigram, drop_malformed),
        formats.read_word_list(spark, stop_words),
    )


def year_job(
    spark: SparkSession,
    year: int,
    unigrams: str,
    bigrams: str,
    stop_words: str,
    output: str,
    weights: Weights = Weights(),
    n_phrases: int = 10,
    drop_malformed: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Write a year's top phrases as ``word1-word2:score`` lines, in descending score order."""
    validate_output_path(spark, output, replace)
    counts = read_yearly_counts(spark, unigrams, bigrams, stop_words, drop_malformed)
    top_phrases = checkpoint_frame(
        lists.top_phrases_for_year(counts, year, weights, n_phrases)
    )
    write_phrase_lists(top_phrases, output, replace=replace)
    return top_phrases


def years_job(
    spark: SparkSession,
    years: Mapping[int, Weights],
    unigrams: str,
    bigrams: str,
    stop_words: str,
    output: str,
    n_phrases: int = 50,
    topic_words: str | None = None,
    drop_malformed: bool = False,
    replace: bool = False,
) -> DataFrame:
    """Write the top phrases for each year using that year's weights, reading the counts only once.

    If a ``topic_words`` file is given, write one list per topic and year instead.
    """
    partition_cols = ["fg_year"] if topic_words is None else ["topic", "fg_year"]
    validate_output_path(spark, output, replace, partition_cols)
    counts = read_yearly_counts(spark, unigrams, bigrams, stop_words, drop_malformed)
    if topic_words is None:
        top_phrases = checkpoint_frame(lists.phrases_by_year(counts, years, n_phrases))
    else:
        topics = formats.read_word_list(spark, topic_words)
        top_phrases = checkpoint_frame(
            lists.top_phrases_by_topic(counts, topics, years, n_phrases)
        )
    write_phrase_lists(top_phrases, output, partition_cols, replace)
    return top_phrases
