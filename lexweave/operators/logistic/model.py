"""A logistic regression model stored as a DataFrame of weights, and document scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexweave.functions.hashing import hashed_features, token_feature
from lexweave.functions.hints import evaluate_once
from lexweave.functions.numeric import sigmoid, sum_vectors
from lexweave.lineage import checkpoint_with_size
from lexweave.operators.joins import lookup_join
from lexweave.operators.labels import label_array
from lexweave.operators.logistic.scoring import sum_feature_weights
from lexweave.operators.ranking import top_rows
from lexweave.operators.vocabulary import count_tokens
from lexweave.session import get_broadcast_threshold

WEIGHTS_SCHEMA = "feature int, weights array<double>"

# Decimal places used to compare weights and margins, coarse enough to ignore summation error.
COMPARED_DECIMALS = 9

# Maximum size of a broadcast model, as a fraction of the session's broadcast threshold.
BROADCAST_FRACTION = 1 / 16


@dataclass(frozen=True)
class LogisticModel:
    """A one-vs-rest logistic regression model.

    ``weights`` has one row per ``feature``, with an array of ``weights`` in label order.
    Missing features have a weight of 0, and there is no intercept.
    """

    labels: Sequence[str]
    n_buckets: int
    weights: DataFrame

    def weight_rows(self) -> DataFrame:
        """Return one row per ``label`` and ``feature`` with its ``weight``."""
        return self._per_label(self.weights, "weights", "weight").select(
            "label", "feature", "weight"
        )

    def margins(self, documents: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Sum each document's feature weights into a ``margins`` array in label order.

        ``keys`` are the columns to keep, and together they must uniquely identify a document.
        Only very small models are broadcast, because streaming applies the model per micro-batch.
        """
        weights = checkpoint_with_size(self.weights)
        n_labels = len(self.labels)
        hashed = documents.select(
            *keys, hashed_features("text", self.n_buckets).alias("features")
        )
        if weights.n_bytes <= BROADCAST_FRACTION * get_broadcast_threshold(
            weights.frame.sparkSession
        ):
            doc_features = hashed.select(
                *keys, F.explode_outer("features").alias("feature")
            )
            doc_weights = lookup_join(doc_features, weights, ["feature"], "left")
        else:
            doc_weights = sum_feature_weights(hashed, weights.frame, n_labels)
        return doc_weights.groupBy(*keys).agg(
            sum_vectors("weights", n_labels).alias("margins")
        )

    def scores(self, documents: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return ``margin``, ``p`` and the label index ``place`` for each document and ``label``."""
        margins = self._per_label(self.margins(documents, keys), "margins", "margin")
        return margins.withColumn("p", sigmoid(F.col("margin")))

    def predict(self, documents: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each document's ``predictions``: all labels with ``p`` > 0.5, in label order."""
        label_scores = F.zip_with(
            label_array(self.labels),
            "margins",
            lambda label, margin: F.struct(
                label.alias("label"), sigmoid(margin).alias("p")
            ),
        )
        predictions = F.filter(label_scores, lambda score: score["p"] > 0.5)
        return self.margins(documents, keys).select(
            *keys, predictions.alias("predictions")
        )

    def predict_one(self, documents: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each document's highest-margin ``label``, breaking ties by label order."""
        rounded = F.transform(
            "margins", lambda margin: F.round(margin, COMPARED_DECIMALS)
        )
        label_index = (
            F.array_position("rounded", F.array_max("rounded")).cast("int") - 1
        )
        return (
            self.margins(documents, keys)
            .withColumn("rounded", rounded)
            .select(*keys, F.get(label_array(self.labels), label_index).alias("label"))
        )

    def heaviest_features(self, documents: DataFrame, k: int) -> DataFrame:
        """Return each label's top ``k`` features by weight, with the ``words`` that hash to them."""
        order = [F.desc(F.round("weight", COMPARED_DECIMALS)), "feature"]
        top_features = checkpoint_with_size(
            top_rows(self.weight_rows(), order, k, ["label"])
        )
        feature = evaluate_once(token_feature("word", self.n_buckets)).alias("feature")
        return (
            lookup_join(
                count_tokens(documents).select("word", feature),
                top_features,
                ["feature"],
            )
            .groupBy("label", "rank", "feature", "weight")
            .agg(F.sort_array(F.collect_list("word")).alias("words"))
        )

    def _per_label(self, df: DataFrame, array_col: str, output_col: str) -> DataFrame:
        exploded = df.select(
            "*", F.posexplode(array_col).alias("place", output_col)
        ).drop(array_col)
        return exploded.withColumn("label", label_array(self.labels)[F.col("place")])
