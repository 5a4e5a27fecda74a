"""Streaming Naive Bayes: incremental counts, document upserts and predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexweave.lineage import checkpoint_frame
from lexweave.operators.bayes.events import count_events
from lexweave.operators.bayes.model import BayesModel, label_tokens
from lexweave.operators.bayes.scoring import BayesScorer
from lexweave.operators.joins import lookup_join
from lexweave.sources.versions import MergedTable, VersionedTable
from lexweave.streaming.deliveries import Consumer, DocumentConsumer


class EventCounter(Consumer):
    """Maintains cumulative training event counts in the ``counts`` table."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.counts = MergedTable(
            spark,
            f"{folder}/counts",
            "event_key string, n long",
            lambda df: df.groupBy("event_key").agg(F.sum("n").alias("n")),
        )

    def apply(self, documents: DataFrame, tag: str) -> None:
        self.counts.merge(tag, count_events(documents))


class BayesLabeller(DocumentConsumer):
    """Appends each incoming document's top-scoring label to ``predictions`` exactly once.

    Documents are scored independently. Label and score are null if no token is in the vocabulary.
    """

    def __init__(self, spark: SparkSession, folder: str, model: BayesModel):
        super().__init__(spark, folder)
        self._scorer = BayesScorer(model)
        schema = "line_id long, doc_id string, label string, log_score double"
        self.predictions = VersionedTable(spark, f"{folder}/predictions", schema)

    def apply(self, documents: DataFrame, tag: str) -> None:
        top_labels = self._scorer.predict(documents, ["line_id"])
        labelled = documents.select("line_id", "doc_id").join(
            top_labels, "line_id", "left"
        )
        self.predictions.append(tag, labelled)


class IncrementalWordCounts(Consumer):
    """Maintains word counts by label over the latest version of each document.

    The latest version is the row with the highest ``line_id`` for a ``doc_id``. ``documents``
    stores these rows, and ``counts`` always matches a full recomputation over them.
    """

    _VERSION = ("line_id", "labels", "text")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(folder)
        self.documents = MergedTable(
            spark,
            f"{folder}/documents",
            "doc_id string, line_id long, labels array<string>, text string",
            lambda df: self._newest(df, "version").select("doc_id", "version.*"),
        )
        self.counts = MergedTable(
            spark,
            f"{folder}/counts",
            "word string, label string, n long",
            self._net_counts,
        )

    def apply(self, documents: DataFrame, tag: str) -> None:
        """Upsert documents, tokenizing only the new versions and the versions they replace."""
        if self.documents.has(tag):
            return
        doc_ids = documents.select("doc_id").distinct()
        existing = lookup_join(self.documents.read(), doc_ids, ["doc_id"], "left_semi")
        upserts = checkpoint_frame(
            self._newest(documents, "new")
            .join(self._newest(existing, "old"), "doc_id", "left")
            .filter("old IS NULL OR new.line_id > old.line_id")
        )
        deltas = upserts.select(
            F.explode(F.create_map(F.lit(1), "new", F.lit(-1), "old"))
        )
        token_deltas = label_tokens(
            deltas.select(F.col("key").alias("n"), "value.*"), ["n"]
        )
        # Commit counts first so a retry after a crash in between still sees the replaced versions.
        self.counts.merge(tag, self._net_counts(token_deltas))
        self.documents.merge(tag, upserts.select("doc_id", "new.*"))

    @classmethod
    def _newest(cls, documents: DataFrame, alias: str) -> DataFrame:
        return documents.groupBy("doc_id").agg(
            F.max(F.struct(*cls._VERSION)).alias(alias)
        )

    @staticmethod
    def _net_counts(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("word", "label")
            .agg(F.sum("n").alias("n"))
            .filter(F.col("n") != 0)
        )
