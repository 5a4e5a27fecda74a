"""Naive Bayes training, prediction and evaluation on the labelled documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexweave.operators.bayes import evaluation, model
from lexweave.operators.bayes.events import count_events, parse_event_key
from lexweave.operators.bayes.scoring import BayesScorer
from lexweave.sources.tables import load_documents, load_table

N_INFORMATIVE_WORDS = 20
N_FOLDS = 5
MIN_COUNTS = [1, 2, 5, 20]


def event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training event counts as typed rows: per label, per label and word, and totals."""
    events = count_events(_load_train_docs(spark, data_dir)).withColumns(
        parse_event_key(F.col("event_key"))
    )
    return events.select("event", "label", "word", "n")


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each word per label."""
    return model.count_words(_load_train_docs(spark, data_dir))


def label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's prior and token count, along with the vocabulary size."""
    return model.train(_load_train_docs(spark, data_dir)).labels


def label_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each label's assignment count and smoothed log prior."""
    return model.priors(_load_train_docs(spark, data_dir))


def label_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count token occurrences per label."""
    return model.token_totals(_load_train_docs(spark, data_dir))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of distinct words in labelled documents."""
    labelled_tokens = model.label_tokens(_load_train_docs(spark, data_dir))
    return labelled_tokens.agg(F.count_distinct("word").alias("vocab_size"))


def label_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log score for every test document and label."""
    return _scorer(spark, data_dir).scores(_load_test_docs(spark, data_dir), ["doc_id"])


def page_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the most likely label for each test document."""
    return _scorer(spark, data_dir).predict(
        _load_test_docs(spark, data_dir), ["doc_id"]
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every fifth prose document using a model trained on the rest."""
    documents = load_table(spark, data_dir, "documents").filter(F.isnotnull("text"))
    is_held_out = F.col("doc_id") % N_FOLDS == 0
    train_docs = documents.filter(~is_held_out & F.isnotnull("lang"))
    scorer = BayesScorer(model.train(train_docs.withColumn("labels", F.array("lang"))))
    return scorer.predict(documents.filter(is_held_out), ["doc_id"])


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraction of test documents whose prediction matches one of their true labels."""
    return evaluation.accuracy(
        _load_test_docs(spark, data_dir), page_predictions(spark, data_dir)
    )


def confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix for the test documents."""
    return evaluation.confusion_matrix(
        _load_test_docs(spark, data_dir), page_predictions(spark, data_dir)
    )


def most_informative_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most discriminative words for each label."""
    return model.top_discriminative_words(
        word_counts(spark, data_dir), N_INFORMATIVE_WORDS
    )


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-fold accuracy from five-fold cross-validation on the training documents."""
    return evaluation.cross_validate(_load_train_docs(spark, data_dir), N_FOLDS)


def pruning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how pruning rare words affects model size and accuracy."""
    return evaluation.pruning_report(
        _load_train_docs(spark, data_dir), _load_test_docs(spark, data_dir), MIN_COUNTS
    )


def _load_train_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_documents(spark, data_dir, "train_docs")


def _load_test_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_documents(spark, data_dir, "test_docs")


def _scorer(spark: SparkSession, data_dir: str) -> BayesScorer:
    return BayesScorer(model.train(_load_train_docs(spark, data_dir)))
