"""The label dictionary, which lists the labels that each get a classifier, phrase list or PageRank."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dictionary_labels(dictionary: DataFrame) -> tuple[str, ...]:
    """Collect the labels in ``label_id`` order. They are configuration, so they fit on the driver."""
    return tuple(
        label for _, label in sorted(dictionary.select("label_id", "label").collect())
    )


def label_array(labels: Sequence[str]) -> Column:
    """Return the labels as an array literal."""
    return F.lit(list(labels)).cast("array<string>")


def targets(labels: Sequence[str]) -> Column:
    """Return a boolean array marking which labels appear in a document's ``labels`` column."""
    return F.transform(
        label_array(labels), lambda label: F.array_contains("labels", label)
    )


def label_targets(
    documents: DataFrame, labels: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return one row per document and ``label``; ``y`` is 1 if the document has it, else 0."""
    has_label = F.array_contains("labels", F.col("label")).cast("int")
    exploded = documents.withColumn("label", F.explode(label_array(labels)))
    return exploded.select(*keys, "label", has_label.alias("y"))
