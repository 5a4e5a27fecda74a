"""Load Parquet tables from a data folder and clean them for use by operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexweave.functions.hints import evaluate_once
from lexweave.functions.text import split_labels
from lexweave.operators.labels import dictionary_labels

_DOCUMENTS_SCHEMA = (
    "line_id long, doc_id string, label_list string, text string, delivery int"
)
_COUNTS_SCHEMA = "ngram string, pub_year int, n long, delivery int"

SCHEMAS = {
    "train_docs": _DOCUMENTS_SCHEMA,
    "test_docs": _DOCUMENTS_SCHEMA,
    "documents": "doc_id long, text string, lang string",
    "label_dictionary": "label_id long, label string",
    "unigram_counts": _COUNTS_SCHEMA,
    "bigram_counts": _COUNTS_SCHEMA,
    "stop_words": "word string",
    "topic_words": "word string",
    "adjacency": "src string, targets array<string>, delivery int",
    "community_requests": "request_id long, start_node string, max_volume long",
    "raw_lines": "line_id long, feed string, line string",
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the raw table ``name`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def clean_documents(df: DataFrame) -> DataFrame:
    """Drop documents with null fields and parse ``label_list`` into a ``labels`` array."""
    labels = split_labels("label_list").alias("labels")
    return df.dropna().select("line_id", "doc_id", labels, "text", "delivery")


def load_documents(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load labelled documents: ``line_id``, ``doc_id``, ``labels``, ``text`` and ``delivery``."""
    return clean_documents(load_table(spark, data_dir, name))


def load_labels(spark: SparkSession, data_dir: str) -> tuple[str, ...]:
    """Load the labels in the order defined by the label dictionary."""
    return dictionary_labels(load_table(spark, data_dir, "label_dictionary"))


def filter_valid_counts(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null ``ngram`` and ``pub_year`` and a non-negative count."""
    return df.filter(F.isnotnull("ngram") & F.isnotnull("pub_year") & (F.col("n") >= 0))


def load_counts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load valid n-gram counts: ``ngram``, ``pub_year``, ``n`` and ``delivery``."""
    return filter_valid_counts(load_table(spark, data_dir, name))


def load_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load adjacency lists (``src``, ``targets``, ``delivery``), dropping null or empty names."""
    df = load_table(spark, data_dir, "adjacency")
    # array_contains returns null instead of false when the array contains a null, so only
    # arrays with no nulls or empty strings skip the slow filter.
    valid_targets = F.when(
        ~F.array_contains("targets", ""), F.col("targets")
    ).otherwise(F.filter("targets", lambda target: target != ""))
    valid_df = df.filter((F.col("src") != "") & F.isnotnull("targets"))
    return valid_df.withColumn("targets", evaluate_once(valid_targets))
