"""Incremental personalized PageRank over a growing graph, with persisted state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexweave.operators.graph import pagerank
from lexweave.operators.graph.push import RandomWalk
from lexweave.sources.versions import VersionedTable


class IncrementalPageRank:
    """Stores one start node's scores and residuals in ``state``, tagged with the last delivery."""

    def __init__(self, spark: SparkSession, folder: str, walk: RandomWalk):
        self._walk = walk
        self.state = VersionedTable(spark, folder, "node string, p double, r double")

    def advance(
        self, adjacency: DataFrame, start_df: DataFrame, max_delivery: int
    ) -> None:
        """Update the state with the adjacency rows up to and including ``max_delivery``.

        The first call computes PageRank from the single ``start_node`` in ``start_df``. Later
        calls resume from the stored state and skip deliveries that are already applied.
        """
        delivery = F.col("delivery")
        versions = self.state.live_versions()
        graph = adjacency.filter(delivery <= max_delivery)
        if not versions:
            scores = pagerank.personalized_pagerank(graph, start_df, self._walk)
            self.state.replace(str(max_delivery), scores.drop("start_node"))
        elif (watermark := int(versions[-1].tag)) < max_delivery:
            old_df = graph.filter(delivery <= watermark)
            new_df = graph.filter(delivery > watermark)
            updated = pagerank.update_pagerank(
                self.state.read(versions), old_df, new_df, self._walk
            )
            self.state.replace(str(max_delivery), updated)
