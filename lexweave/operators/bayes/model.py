"""Naive Bayes training. A model consists of two count tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexweave.functions.numeric import laplace_smooth, sum_or_zero
from lexweave.functions.text import tokens
from lexweave.lineage import checkpoint_frame
from lexweave.operators.joins import attach_scalars, attach_totals
from lexweave.operators.ranking import top_rows


@dataclass(frozen=True)
class BayesModel:
    """A Naive Bayes model, or several models keyed by the ``variant`` columns.

    ``word_counts`` has ``word``, ``label`` and ``n`` for each observed pair. ``labels`` has
    ``label``, ``n_docs``, ``n_tokens``, ``log_prior`` and ``vocab_size``.
    """

    word_counts: DataFrame
    labels: DataFrame
    variant: Sequence[str] = ()


def label_tokens(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode documents into one row per ``word`` occurrence and ``label``."""
    occurrences = documents.select(
        *keep, "labels", F.explode(tokens("text")).alias("word")
    )
    return occurrences.select(*keep, "word", F.explode("labels").alias("label"))


def count_words(documents: DataFrame) -> DataFrame:
    """Count the occurrences (``n``) of each ``word`` per ``label``."""
    return label_tokens(documents).groupBy("word", "label").agg(F.count("*").alias("n"))


def priors(documents: DataFrame) -> DataFrame:
    """Compute each label's count (``n_docs``) and smoothed ``log_prior`` without tokenizing."""
    assignments = documents.select(F.explode("labels").alias("label"))
    counts = checkpoint_frame(
        assignments.groupBy("label").agg(F.count("*").alias("n_docs"))
    )
    totals = counts.agg(
        F.count("*").alias("n_labels"), F.sum("n_docs").alias("n_assignments")
    )
    return attach_scalars(counts, totals).select("label", "n_docs", _log_prior())


def token_totals(documents: DataFrame) -> DataFrame:
    """Return the total token count (``n_tokens``) per ``label``."""
    doc_lengths = documents.select("labels", F.size(tokens("text")).alias("size"))
    by_label = doc_lengths.withColumn("label", F.explode("labels")).groupBy("label")
    return by_label.agg(F.sum("size").alias("n_tokens"))


def count_words_and_labels(
    documents: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count words and label assignments in one scan. Label count rows have a null ``word``."""
    occurrences = F.explode(F.array_append(tokens("text"), F.lit(None).cast("string")))
    return (
        documents.select(*group_cols, "labels", occurrences.alias("word"))
        .select(*group_cols, "word", F.explode("labels").alias("label"))
        .groupBy(*group_cols, "word", "label")
        .agg(F.count("*").alias("n"))
    )


def model_from_counts(
    counts: DataFrame, variant_cols: Sequence[str] = ()
) -> BayesModel:
    """Build a model, or one per variant, from the output of ``count_words_and_labels``."""
    counts = checkpoint_frame(counts)
    is_word, n = F.isnotnull("word"), F.col("n")
    per_label = counts.groupBy(*variant_cols, "label").agg(
        sum_or_zero(F.when(~is_word, n)).alias("n_docs"),
        sum_or_zero(F.when(is_word, n)).alias("n_tokens"),
    )
    totals = counts.groupBy(*variant_cols).agg(
        F.count_if(~is_word).alias("n_labels"),
        F.sum(F.when(~is_word, n)).alias("n_assignments"),
        F.count_distinct("word").alias("vocab_size"),
    )
    labels = attach_totals(per_label, totals, variant_cols).select(
        *variant_cols, "label", "n_docs", "n_tokens", _log_prior(), "vocab_size"
    )
    return BayesModel(counts.filter(is_word), labels, variant_cols)


def train(documents: DataFrame) -> BayesModel:
    """Train a model on a labelled corpus."""
    return model_from_counts(count_words_and_labels(documents))


def train_fold_models(documents: DataFrame, n_folds: int) -> BayesModel:
    """Train one model per ``fold``, holding out that fold's documents.

    The corpus is counted once; each model uses the total counts minus those of its held-out fold.
    """
    out_of_fold_counts = [
        F.sum(F.when(F.col("fold") != fold, F.col("n")).otherwise(0))
        for fold in range(n_folds)
    ]
    counts = (
        count_words_and_labels(documents, ["fold"])
        .groupBy("word", "label")
        .agg(F.array(*out_of_fold_counts).alias("outside"))
        .select("word", "label", F.posexplode("outside").alias("fold", "n"))
        .filter(F.col("n") > 0)
    )
    return model_from_counts(counts, ["fold"])


def train_pruned(documents: DataFrame, min_counts: Sequence[int]) -> BayesModel:
    """Train one model per ``min_count``, pruning words whose total count is below it."""
    counts = (
        count_words_and_labels(documents)
        .withColumn("word_total", F.sum("n").over(Window.partitionBy("word")))
        .withColumn("min_count", F.explode(F.lit(sorted(set(min_counts)))))
        .filter(F.isnull("word") | (F.col("word_total") >= F.col("min_count")))
    )
    return model_from_counts(counts.drop("word_total"), ["min_count"])


def top_discriminative_words(word_counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` words per label, ranked by one-vs-rest likelihood ratio.

    ``log_ratio`` compares the word's smoothed probability under the label and under all others.
    """
    counts = checkpoint_frame(word_counts)
    n, n_rest = F.col("n"), F.col("elsewhere")
    one_vs_rest = counts.withColumn(
        "elsewhere", F.sum(n).over(Window.partitionBy("word")) - n
    )
    top_k = top_rows(
        one_vs_rest, [*_by_descending_fraction(n + 1, n_rest + 1), "word"], k, ["label"]
    )

    label_totals = counts.groupBy("label").agg(F.sum(n).alias("own_total"))
    totals = counts.agg(
        F.sum(n).alias("total"), F.count_distinct("word").alias("vocab_size")
    )
    vocab_size = F.col("vocab_size")
    label_total = F.col("own_total")
    label_prob = laplace_smooth(n, vocab_size, label_total)
    rest_prob = laplace_smooth(n_rest, vocab_size, F.col("total") - label_total)
    return attach_scalars(top_k.join(label_totals, "label"), totals).select(
        "label",
        "rank",
        "word",
        "n",
        (F.log(label_prob) - F.log(rest_prob)).alias("log_ratio"),
    )


def _log_prior() -> Column:
    prior = laplace_smooth(F.col("n_docs"), F.col("n_labels"), F.col("n_assignments"))
    return F.log(prior).alias("log_prior")


def _by_descending_fraction(numerator, denominator):
    """Return descending sort keys for a fraction, with more precision than a single double."""
    remainder = numerator % denominator
    return [
        F.desc(F.call_function("div", numerator, denominator)),
        F.desc(remainder / denominator),
    ]
