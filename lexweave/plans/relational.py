"""Projections, joins, aggregations, sorts and unions over the document, count and link tables."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexweave.functions.numeric import laplace_smooth, sum_or_zero
from lexweave.functions.text import split_labels, tokens, words
from lexweave.lineage import checkpoint_frame
from lexweave.operators import grouping, joins
from lexweave.operators.bayes.model import count_words
from lexweave.operators.folds import Fold, fold_unordered, fold_in_order
from lexweave.operators.graph.structure import edges, in_degrees
from lexweave.operators.phrases.ngrams import (
    BIGRAM_COLUMNS,
    parse_bigrams,
    parse_unigrams,
)
from lexweave.operators.ranking import add_global_rank, top_rows
from lexweave.operators.skew import make_source_sampler
from lexweave.operators.vocabulary import count_tokens, term_frequencies
from lexweave.plans.phrases import FOREGROUND_YEAR
from lexweave.sources.tables import (
    load_adjacency,
    load_counts,
    load_documents,
    load_table,
)

N_MOST_LINKED = 50
N_LARGEST_COUNTS = 3
RECENCY_DECAY = 0.9


def document_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the labels, characters and tokens in each training row, including malformed rows."""
    return load_table(spark, data_dir, "train_docs").select(
        "line_id",
        "doc_id",
        F.array_size(split_labels("label_list")).alias("n_labels"),
        F.length("text").alias("n_chars"),
        F.array_size(tokens("text")).alias("n_tokens"),
    )


def document_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each training row into one row per label, with its 1-based position."""
    label = F.posexplode(split_labels("label_list")).alias("place", "label")
    return (
        load_table(spark, data_dir, "train_docs")
        .select("line_id", "doc_id", label)
        .select("line_id", (F.col("place") + 1).alias("label_no"), "doc_id", "label")
    )


def foreground_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bigram rows with a positive count in the foreground year."""
    bigrams = load_table(spark, data_dir, "bigram_counts")
    return bigrams.filter((F.col("pub_year") == FOREGROUND_YEAR) & (F.col("n") > 0))


def words_with_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each test document's term frequencies to the per-label training word counts."""
    documents = load_documents(spark, data_dir, "test_docs")
    count_terms = partial(term_frequencies, keep=["line_id"])
    train_counts = count_words(load_documents(spark, data_dir, "train_docs"))
    sampler = make_source_sampler(documents, count_terms)
    joined = joins.lookup_join(
        count_terms(documents), train_counts, ["word"], sample=sampler
    )
    return joined.select("line_id", "word", "label", "tf", "n")


def bigrams_with_first_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each bigram row to the count of its first word in the same year."""
    bigrams = load_table(spark, data_dir, "bigram_counts")
    word_counts = (
        load_counts(spark, data_dir, "unigram_counts")
        .groupBy(F.col("ngram").alias("word1"), "pub_year")
        .agg(F.sum("n").alias("word1_n"))
    )

    def add_first_word(df: DataFrame) -> DataFrame:
        return df.withColumn("word1", F.get(words("ngram"), 0))

    join_keys = ["word1", "pub_year"]
    sampler = make_source_sampler(bigrams, add_first_word)
    joined = joins.lookup_join(
        add_first_word(bigrams), word_counts, join_keys, "left", sampler
    )
    return joined.select("ngram", "pub_year", "n", "word1", "word1_n")


def stop_list_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unigram rows that match each stop word, retaining unmatched stop words."""
    unigrams = load_table(spark, data_dir, "unigram_counts").withColumn(
        "word", F.col("ngram")
    )
    stop_words = load_table(spark, data_dir, "stop_words")
    joined = joins.lookup_join(unigrams, stop_words, ["word"], "right")
    return joined.select("word", "ngram", "pub_year", "n")


def vocabulary_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the word counts from the training documents and the unigram table."""
    document_counts = count_tokens(load_documents(spark, data_dir, "train_docs"))
    unigram_counts = _word_totals(spark, data_dir)
    return document_counts.toDF("word", "doc_n").join(
        unigram_counts.toDF("word", "unigram_n"), "word", "full"
    )


def shared_word_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the per-label, test set and per-decade counts on word."""
    by_label = count_words(load_documents(spark, data_dir, "train_docs"))
    test_counts = count_tokens(load_documents(spark, data_dir, "test_docs"))
    decade = (F.floor(F.col("pub_year") / 10) * 10).cast("int").alias("decade")
    by_decade = (
        _load_unigrams(spark, data_dir)
        .groupBy("word", decade)
        .agg(F.sum("n").alias("decade_n"))
    )
    inputs = [
        test_counts.toDF("word", "test_n"),
        by_label.withColumnRenamed("n", "train_n"),
        by_decade,
    ]
    return joins.join_all(inputs, ["word"]).select(
        "word", "label", "decade", "train_n", "test_n", "decade_n"
    )


def documents_with_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the full label dictionary and the matching label IDs to each test row."""
    documents = load_table(spark, data_dir, "test_docs").withColumn(
        "own", split_labels("label_list")
    )
    joined = joins.attach_rows(
        documents, load_table(spark, data_dir, "label_dictionary"), "entries"
    )
    matching_entries = F.filter(
        "entries", lambda entry: F.array_contains("own", entry["label"])
    )
    return joined.select(
        "line_id",
        F.col("entries.label").alias("dictionary"),
        matching_entries["label_id"].alias("label_ids"),
    )


def word_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Laplace-smoothed word probabilities from corpus totals attached to each row."""
    counts = checkpoint_frame(_word_totals(spark, data_dir))
    with_totals = joins.attach_scalars(
        counts,
        counts.agg(F.count("*").alias("n_words")),
        counts.agg(F.sum("n").alias("total_n")),
    )
    return with_totals.withColumn(
        "p", laplace_smooth(F.col("n"), F.col("n_words"), F.col("total_n"))
    )


def incoming_link_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each page's incoming link sources in chunks to bound row size for hub pages."""
    links = edges(load_adjacency(spark, data_dir)).withColumnRenamed("dst", "node")
    return grouping.collect_chunks(links, ["node"], "src", "sources")


def incoming_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each page's incoming link sources into a single sorted array."""
    return grouping.merge_chunks(
        incoming_link_chunks(spark, data_dir), ["node"], "sources"
    )


def records_per_bigram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows for each bigram string."""
    bigrams = load_table(spark, data_dir, "bigram_counts")
    return bigrams.groupBy("ngram").agg(F.count("*").alias("n_rows"))


def word_totals_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum counts by word and year, including groups with null keys."""
    unigrams = load_table(spark, data_dir, "unigram_counts")
    return unigrams.groupBy("ngram", "pub_year").agg(sum_or_zero("n").alias("total_n"))


def _recency_struct(n_rows: Column, decayed_count: Column, peak: Column) -> Column:
    peak = F.greatest(peak, decayed_count)
    return F.struct(
        n_rows.alias("n_rows"), decayed_count.alias("recent_n"), peak.alias("peak_n")
    )


def _update_recency(summary: Column, n: Column) -> Column:
    return _recency_struct(
        summary.n_rows + 1, RECENCY_DECAY * summary.recent_n + n, summary.peak_n
    )


def _merge_recency(earlier: Column, later: Column) -> Column:
    """Merge two partial aggregates, assuming the counts in ``later`` are in ascending order.

    This holds within a year. Over such a segment the decayed count can only fall and then rise,
    so any new peak is at the end of the segment.
    """
    decayed_count = earlier.recent_n * RECENCY_DECAY**later.n_rows + later.recent_n
    return _recency_struct(earlier.n_rows + later.n_rows, decayed_count, earlier.peak_n)


RECENCY_FOLD = Fold(
    lambda: F.expr("struct(0L AS n_rows, 0D AS recent_n, 0D AS peak_n)"),
    _update_recency,
    _merge_recency,
    cut_at=["pub_year"],
)


def recency_weighted_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponentially decayed count and its peak value for each bigram string."""
    bigrams = load_counts(spark, data_dir, "bigram_counts")
    return fold_in_order(bigrams, ["ngram"], ["pub_year"], "n", RECENCY_FOLD)


def _merge_record_highs(earlier: Column, later: Column) -> Column:
    prev_max = F.try_element_at(earlier.records, F.lit(-1)).n
    new_highs = F.filter(
        later.records, lambda entry: prev_max.isNull() | (entry.n > prev_max)
    )
    return F.struct(F.concat(earlier.records, new_highs).alias("records"))


RECORD_HIGHS_FOLD = Fold(
    lambda: F.struct(
        F.array().cast("array<struct<pub_year: int, n: long>>").alias("records")
    ),
    lambda summary, entry: _merge_record_highs(
        summary, F.struct(F.array(entry).alias("records"))
    ),
    _merge_record_highs,
)


def record_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years in which each word's count reached a new maximum, with those counts."""
    yearly_counts = (
        _load_unigrams(spark, data_dir)
        .groupBy("word", "pub_year")
        .agg(F.sum("n").alias("n"))
    )
    entries = checkpoint_frame(
        yearly_counts.withColumn("year", F.struct("pub_year", "n"))
    )
    return fold_in_order(entries, ["word"], ["pub_year"], "year", RECORD_HIGHS_FOLD)


def _merge_count_summaries(one: Column, other: Column) -> Column:
    counts = F.sort_array(F.concat(one.top_counts, other.top_counts), asc=False)
    return F.struct(
        (one.n_values + other.n_values).alias("n_values"),
        (one.total + other.total).alias("total"),
        F.slice(counts, 1, N_LARGEST_COUNTS).alias("top_counts"),
    )


def _update_count_summary(summary: Column, n: Column) -> Column:
    row_summary = F.struct(
        F.lit(1).alias("n_values"), n.alias("total"), F.array(n).alias("top_counts")
    )
    return _merge_count_summaries(summary, row_summary)


COUNT_SUMMARY_FOLD = Fold(
    lambda: F.expr(
        "struct(0L AS n_values, 0D AS total, array()::array<long> AS top_counts)"
    ),
    _update_count_summary,
    _merge_count_summaries,
)


def count_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean count and the top 3 counts for each bigram string."""
    bigrams = load_table(spark, data_dir, "bigram_counts").filter(F.isnotnull("n"))
    return fold_unordered(bigrams, ["ngram"], "n", COUNT_SUMMARY_FOLD).select(
        "ngram",
        "n_values",
        (F.col("total") / F.col("n_values")).alias("mean_n"),
        "top_counts",
    )


def word_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a year-to-count map for each word."""
    return grouping.sum_into_map(
        _load_unigrams(spark, data_dir), ["word"], "pub_year", "n", "by_year"
    )


def first_word_counts_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the year-to-count maps of all bigrams, grouped by first word."""
    bigrams = parse_bigrams(load_counts(spark, data_dir, "bigram_counts"))
    maps = grouping.sum_into_map(bigrams, BIGRAM_COLUMNS, "pub_year", "n", "by_year")
    return grouping.merge_maps(maps, ["word1"], "by_year").withColumnRenamed(
        "n_maps", "n_bigrams"
    )


def bigram_table_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row of summary statistics for the bigram table."""
    return load_table(spark, data_dir, "bigram_counts").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("ngram").alias("n_ngrams"),
        sum_or_zero("n").alias("total_n"),
        F.min("pub_year").alias("first_year"),
        F.max("pub_year").alias("last_year"),
    )


def distinct_bigram_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the rows of the bigram table."""
    return load_table(spark, data_dir, "bigram_counts").distinct()


def ranked_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all bigrams by total count in descending order."""
    bigrams = parse_bigrams(load_counts(spark, data_dir, "bigram_counts"))
    totals = bigrams.groupBy(*BIGRAM_COLUMNS).agg(F.sum("n").alias("score"))
    return add_global_rank(totals, [F.desc("score"), *BIGRAM_COLUMNS])


def most_linked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 pages by in-degree."""
    degrees = in_degrees(load_adjacency(spark, data_dir))
    top_pages = top_rows(degrees, [F.desc("in_degree"), "node"], N_MOST_LINKED)
    return top_pages.select("rank", "node", "in_degree")


def known_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct page titles across the document and link tables."""
    adjacency = load_table(spark, data_dir, "adjacency")
    inputs = [
        load_table(spark, data_dir, "train_docs").select("doc_id"),
        load_table(spark, data_dir, "test_docs").select("doc_id"),
        adjacency.select("src"),
        adjacency.select(F.explode("targets")),
    ]
    return joins.union_distinct([titles.toDF("title") for titles in inputs])


def _load_unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_unigrams(load_counts(spark, data_dir, "unigram_counts"))


def _word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load_unigrams(spark, data_dir).groupBy("word").agg(F.sum("n").alias("n"))
