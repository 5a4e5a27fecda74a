"""Streaming n-gram totals and key phrases. Late rows count toward their publication year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexweave.lineage import checkpoint_with_size
from lexweave.operators.phrases.lists import YearlyCounts, top_phrases_for_year
from lexweave.operators.phrases.ngrams import (
    BIGRAM_COLUMNS,
    parse_bigrams,
    parse_unigrams,
    drop_stop_words,
)
from lexweave.operators.phrases.scoring import Weights
from lexweave.sources.versions import MergedTable, VersionedTable
from lexweave.streaming.deliveries import Consumer, iter_new_deliveries


class YearlyTotals(MergedTable):
    """Total ``n`` per n-gram and ``pub_year``, with the ``last_delivery`` that updated it."""

    def __init__(self, spark: SparkSession, folder: str, words: Sequence[str]):
        def aggregate(df: DataFrame) -> DataFrame:
            return df.groupBy(*words, "pub_year").agg(
                F.sum("n").alias("n"), F.max("last_delivery").alias("last_delivery")
            )

        key_ddl = "".join(f"{column} string, " for column in words)
        super().__init__(
            spark,
            folder,
            key_ddl + "pub_year int, n long, last_delivery int",
            aggregate,
        )
        self._words = words

    def apply(self, counts: DataFrame, tag: str) -> None:
        """Merge a batch of counts as a single update."""
        self.merge(
            tag, self.combine(counts.withColumnRenamed("delivery", "last_delivery"))
        )

    def apply_deliveries(self, counts: DataFrame) -> None:
        """Merge each unprocessed delivery as a separate update, in delivery order."""
        totals = counts.groupBy(*self._words, "pub_year", "delivery").agg(
            F.sum("n").alias("n")
        )
        for tag, delivery_df in iter_new_deliveries(totals, self):
            self.merge(tag, delivery_df.withColumnRenamed("delivery", "last_delivery"))


def union_ngram_streams(unigrams: DataFrame, bigrams: DataFrame) -> DataFrame:
    """Union the unigram and bigram streams, tagged by ``n_words``, so they share a checkpoint."""
    tagged_unigrams = unigrams.withColumn("n_words", F.lit(1))
    return tagged_unigrams.unionByName(bigrams.withColumn("n_words", F.lit(2)))


class PhraseTracker(Consumer):
    """Maintains one year's top phrases in the ``phrases`` table, based on cumulative counts.

    Consumes the output of ``union_ngram_streams``. The stored totals include stop words and all
    years, so the ranking settings can change on restart.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        stop_words: DataFrame,
        year: int,
        weights: Weights = Weights(),
        n_phrases: int = 50,
    ):
        super().__init__(folder)
        self._stop_words = checkpoint_with_size(stop_words)
        self._year = year
        self._weights = weights
        self._n_phrases = n_phrases
        self.unigrams = YearlyTotals(spark, f"{folder}/unigrams", ["word"])
        self.bigrams = YearlyTotals(spark, f"{folder}/bigrams", BIGRAM_COLUMNS)
        schema = "rank int, phrase string, score double"
        self.phrases = VersionedTable(spark, f"{folder}/phrases", schema)

    def apply(self, counts: DataFrame, tag: str) -> None:
        self.unigrams.apply(parse_unigrams(counts.filter(F.col("n_words") == 1)), tag)
        self.bigrams.apply(parse_bigrams(counts.filter(F.col("n_words") == 2)), tag)
        if not self.phrases.has(tag):
            # New counts change the corpus totals, so every phrase must be rescored.
            snapshots = (table.read() for table in (self.unigrams, self.bigrams))
            totals = YearlyCounts(
                *(drop_stop_words(df, self._stop_words) for df in snapshots)
            )
            top_phrases = top_phrases_for_year(
                totals, self._year, self._weights, self._n_phrases
            )
            self.phrases.replace(tag, top_phrases)
