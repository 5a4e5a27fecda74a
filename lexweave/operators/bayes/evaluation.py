"""Naive Bayes evaluation. A prediction is correct if it matches any of the document's labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexweave.functions.numeric import sum_or_zero
from lexweave.operators.bayes.model import train_pruned, train_fold_models
from lexweave.operators.bayes.scoring import BayesScorer
from lexweave.operators.joins import attach_scalars, lookup_join


def with_predictions(documents: DataFrame, predictions: DataFrame) -> DataFrame:
    """Left-join the predicted ``label`` to each document on ``doc_id``."""
    return lookup_join(documents, predictions.drop("log_score"), ["doc_id"], "left")


def accuracy(documents: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row with counts and ``accuracy``. Missing predictions count as incorrect."""
    counts = with_predictions(documents, predictions).agg(
        F.count("*").alias("n_test"),
        F.count("label").alias("n_predicted"),
        _count_correct(),
    )
    return counts.withColumn("accuracy", F.try_divide("n_correct", "n_test"))


def confusion_matrix(documents: DataFrame, predictions: DataFrame) -> DataFrame:
    """Count documents by ``gold_label`` and ``predicted_label``, with shares per gold label."""
    pairs = with_predictions(documents, predictions).select(
        F.explode(F.array_distinct("labels")).alias("gold_label"),
        F.col("label").alias("predicted_label"),
    )
    counts = pairs.groupBy("gold_label", "predicted_label").agg(
        F.count("*").alias("n_docs")
    )
    gold_label_total = F.sum("n_docs").over(Window.partitionBy("gold_label"))
    return counts.withColumn("share", F.col("n_docs") / gold_label_total)


def cross_validate(documents: DataFrame, n_folds: int) -> DataFrame:
    """Return the cross-validation accuracy per fold, assigning folds by ``line_id``."""
    if n_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    fold_docs = documents.withColumn(
        "fold", F.pmod("line_id", F.lit(n_folds)).cast("int")
    )
    scorer = BayesScorer(train_fold_models(fold_docs, n_folds))
    correct = (
        scorer.predict(fold_docs, ["line_id", "labels"])
        .groupBy("fold")
        .agg(_count_correct())
    )
    fold_sizes = fold_docs.groupBy("fold").agg(F.count("*").alias("n_docs"))
    counts = fold_sizes.join(correct, "fold", "left").fillna(0, "n_correct")
    return counts.withColumn("accuracy", F.col("n_correct") / F.col("n_docs"))


def pruning_report(
    train: DataFrame, test: DataFrame, min_counts: Sequence[int]
) -> DataFrame:
    """Report model size and test accuracy after pruning words rarer than each ``min_count``."""
    models = train_pruned(train, min_counts)
    predictions = BayesScorer(models).predict(test, ["doc_id"])
    correct = (
        with_predictions(test, predictions).groupBy("min_count").agg(_count_correct())
    )
    model_sizes = models.word_counts.groupBy("min_count").agg(
        F.count_distinct("word").alias("vocab_size"), F.count("*").alias("n_entries")
    )
    thresholds = train.sparkSession.range(1).select(
        F.explode(F.lit(min_counts)).alias("min_count")
    )
    metric_cols = ["vocab_size", "n_entries", "n_correct"]
    report = (
        thresholds.unionByName(model_sizes, allowMissingColumns=True)
        .unionByName(correct, allowMissingColumns=True)
        .filter(F.isnotnull("min_count"))
        .groupBy("min_count")
        .agg(*[sum_or_zero(name).alias(name) for name in metric_cols])
    )
    return attach_scalars(report, test.agg(F.count("*").alias("n_test"))).select(
        "min_count", *metric_cols, F.try_divide("n_correct", "n_test").alias("accuracy")
    )


def _count_correct() -> Column:
    return F.count_if(F.array_contains("labels", F.col("label"))).alias("n_correct")
