"""Tokens, hashed features and vocabulary sizes of the training documents."""

from pyspark.sql import DataFrame, SparkSession

from lexweave.functions.hashing import hashed_features
from lexweave.functions.text import tokens
from lexweave.operators import vocabulary
from lexweave.operators.bayes.model import label_tokens
from lexweave.operators.logistic.training import Hyperparameters
from lexweave.sources.tables import load_documents

BUCKET_COUNTS = (1_000, 10_000, 100_000, 1_000_000)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document into words."""
    documents = load_documents(spark, data_dir, "train_docs")
    return documents.select("line_id", tokens("text").alias("tokens"))


def labelled_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each document into one row per label and token occurrence."""
    return label_tokens(load_documents(spark, data_dir, "train_docs"), ["line_id"])


def document_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct hashed word features of each document."""
    features = hashed_features("text", Hyperparameters.n_buckets).alias("features")
    return load_documents(spark, data_dir, "train_docs").select("line_id", features)


def feature_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute feature hash collision statistics for each size in ``BUCKET_COUNTS``."""
    return vocabulary.hash_collisions(
        load_documents(spark, data_dir, "train_docs"), BUCKET_COUNTS
    )


def vocabulary_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size per label and overall."""
    return vocabulary.estimate_vocabulary_sizes(
        load_documents(spark, data_dir, "train_docs")
    )
