"""Scoring for models that are too large to broadcast.

Documents are processed in groups, and each group looks up a feature's weights only once. Joining
every feature of every document instead would shuffle a weight vector for each word in the corpus.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexweave.lineage import checkpoint_frame

# Consecutive documents per group within a partition. A partition's last group may be smaller.
DOCS_PER_GROUP = 2**17


def sum_feature_weights(
    documents: DataFrame, weights: DataFrame, n_labels: int
) -> DataFrame:
    """Replace each document's ``features`` with the element-wise sum of their ``weights``."""
    group_id = F.call_function(
        "div", F.monotonically_increasing_id(), F.lit(DOCS_PER_GROUP)
    )
    grouped = checkpoint_frame(documents.withColumn("_group", group_id))
    group_features = grouped.select(
        F.col("_group").alias("reader"), F.explode("features").alias("feature")
    )
    group_weights = group_features.distinct().join(
        weights.dropna(subset="weights").hint("merge"), "feature"
    )

    def sum_group_weights(doc_table: pa.Table, weight_table: pa.Table) -> pa.Table:
        encoded_features = (
            pc.list_flatten(doc_table["features"]).combine_chunks().dictionary_encode()
        )
        feature_indices = encoded_features.indices.to_numpy().astype(np.intp)
        doc_indices = np.arange(len(doc_table)).repeat(
            pc.list_value_length(doc_table["features"]).to_numpy()
        )
        weight_indices = pc.index_in(
            weight_table["feature"], encoded_features.dictionary
        ).to_numpy()
        weight_matrix = (
            pc.list_flatten(weight_table["weights"])
            .to_numpy()
            .reshape(len(weight_table), n_labels)
        )
        sums = np.zeros((len(doc_table), n_labels))
        for label_index in range(n_labels):
            label_weights = np.bincount(
                weight_indices,
                weight_matrix[:, label_index],
                len(encoded_features.dictionary),
            )
            sums[:, label_index] = np.bincount(
                doc_indices, label_weights[feature_indices], len(doc_table)
            )
        vectors = pa.ListArray.from_arrays(
            np.arange(len(doc_table) + 1) * n_labels, sums.ravel()
        )
        return doc_table.drop_columns(["features", "_group"]).append_column(
            "weights", vectors
        )

    null_weights = F.lit(None).cast("array<double>")
    schema = (
        grouped.drop("features", "_group").withColumn("weights", null_weights).schema
    )
    return (
        grouped.groupBy("_group")
        .cogroup(group_weights.groupBy("reader"))
        .applyInArrow(sum_group_weights, schema)
    )
