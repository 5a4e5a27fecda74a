"""Key phrase extraction by year, topic word and label, and the underlying n-gram counts.

Plans that write files take an ``output`` directory, which defaults to a new scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexweave.lineage import checkpoint_frame, checkpoint_with_size, scratch_folder
from lexweave.operators.heavy_hitters import heavy_hitters
from lexweave.operators.joins import attach_scalars, union_all
from lexweave.operators.phrases import lists
from lexweave.operators.phrases.ngrams import (
    BIGRAM_COLUMNS,
    parse_bigrams,
    count_ngrams,
    drop_stop_words,
)
from lexweave.operators.phrases.scoring import (
    Weights,
    corpus_totals,
    count_foregrounds,
    compute_informativeness,
    compute_phrase_metrics,
)
from lexweave.sources.tables import load_counts, load_documents, load_labels, load_table
from lexweave.sources.writers import write_ngram_counts, write_phrase_lists

FOREGROUND_YEAR = 1960
DECADE_WEIGHTS = {
    1960: Weights(phraseness=50),
    1970: Weights(phraseness=50),
    1980: Weights(phraseness=50),
    1990: Weights(phraseness=1),
}
SHORT_LIST, LONG_LIST = 10, 50
HEAVY_HITTER_THRESHOLD = 0.001


def load_yearly_counts(spark: SparkSession, data_dir: str) -> lists.YearlyCounts:
    """Load valid unigram and bigram rows, excluding those that contain stop words."""
    return lists.filter_ngram_counts(
        load_counts(spark, data_dir, "unigram_counts"),
        load_counts(spark, data_dir, "bigram_counts"),
        load_table(spark, data_dir, "stop_words"),
    )


def counts_without_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the unigram and bigram rows that contain no stop words."""
    tables = zip(("unigram", "bigram"), load_yearly_counts(spark, data_dir))
    return union_all(
        [
            df.select(F.lit(kind).alias("kind"), "ngram", "pub_year", "n")
            for kind, df in tables
        ]
    )


def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bigram's count in the foreground year and across all other years."""
    _, counts = _count_foreground_year(spark, data_dir)
    fg = F.col("fg")[0]
    return counts.select(
        *BIGRAM_COLUMNS, fg.alias("fg"), (F.col("total") - fg).alias("bg")
    )


def unigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's count in the foreground year, or 0 if it only occurs in other years."""
    counts, _ = _count_foreground_year(spark, data_dir)
    return counts.select("word", F.col("fg")[0].alias("fg"))


def totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five corpus totals used to smooth phrase probabilities."""
    unigrams, bigrams = _count_foreground_year(spark, data_dir)
    unigram_totals = corpus_totals(unigrams, "unigram", 1)
    bigram_totals = corpus_totals(bigrams, "bigram", 1)
    bigram_fg = F.col("bigram_fg")[0]
    return attach_scalars(bigram_totals, unigram_totals).select(
        "n_bigrams",
        "n_unigrams",
        bigram_fg.alias("bigram_fg"),
        (F.col("bigram_total") - bigram_fg).alias("bigram_bg"),
        F.col("unigram_fg")[0].alias("unigram_fg"),
    )


def measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bigram's counts, phraseness and informativeness before weighting."""
    return compute_phrase_metrics(
        *_count_foreground_year(spark, data_dir), width=1
    ).drop("foreground")


def candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bigram's counts with the foreground counts of its two words."""
    return measures(spark, data_dir).select(*BIGRAM_COLUMNS, "fg", "bg", "u1", "u2")


def phraseness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how much more often each bigram occurs than if its words were independent."""
    return measures(spark, data_dir).select(*BIGRAM_COLUMNS, "phraseness")


def informativeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how much more often each bigram occurs in the foreground year than in other years."""
    stop_words = checkpoint_with_size(load_table(spark, data_dir, "stop_words"))
    bigrams = drop_stop_words(
        parse_bigrams(load_counts(spark, data_dir, "bigram_counts")), stop_words
    )
    counts = count_foregrounds(
        bigrams, BIGRAM_COLUMNS, [F.col("pub_year") == FOREGROUND_YEAR]
    )
    return compute_informativeness(counts, width=1).drop("foreground")


def best_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 phrases for the foreground year."""
    counts = load_yearly_counts(spark, data_dir)
    return lists.top_phrases_for_year(counts, FOREGROUND_YEAR, Weights(), SHORT_LIST)


def top_phrases_by_year(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    weights_by_year: dict[int, Weights] = DECADE_WEIGHTS,
) -> DataFrame:
    """Write and return the top 50 phrases per year, scored with that year's weights."""
    top_phrases = checkpoint_frame(
        lists.phrases_by_year(
            load_yearly_counts(spark, data_dir), weights_by_year, LONG_LIST
        )
    )
    write_phrase_lists(
        top_phrases, output or scratch_folder(spark, "phrases"), ["fg_year"]
    )
    return top_phrases


def best_by_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the top 50 phrases containing each topic word, per decade."""
    counts = load_yearly_counts(spark, data_dir)
    topics = load_table(spark, data_dir, "topic_words")
    top_phrases = checkpoint_frame(
        lists.top_phrases_by_topic(counts, topics, DECADE_WEIGHTS, LONG_LIST)
    )
    write_phrase_lists(
        top_phrases, output or scratch_folder(spark, "phrases"), ["topic", "fg_year"]
    )
    return top_phrases


def best_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 phrases that distinguish each label's documents from the rest."""
    return lists.top_phrases_by_label(
        load_documents(spark, data_dir, "train_docs"),
        load_labels(spark, data_dir),
        load_table(spark, data_dir, "stop_words"),
        Weights(),
        SHORT_LIST,
    )


def document_ngrams(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count document n-grams per delivery and write the counts as input for phrase extraction."""
    counts = checkpoint_frame(
        count_ngrams(load_documents(spark, data_dir, "train_docs"), "delivery")
    )
    write_ngram_counts(counts, "delivery", output or scratch_folder(spark, "ngrams"))
    return counts


def frequent_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bigrams that account for at least 0.1% of all occurrences, with estimated counts."""
    return heavy_hitters(
        load_yearly_counts(spark, data_dir).bigrams,
        BIGRAM_COLUMNS,
        "n",
        HEAVY_HITTER_THRESHOLD,
    )


def _count_foreground_year(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return lists.count_by_year(load_yearly_counts(spark, data_dir), [FOREGROUND_YEAR])
