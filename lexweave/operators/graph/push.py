"""The push step that all PageRank variants share.

Each node holds a score ``p`` and a residual ``r`` of mass that is not yet settled. In one step,
all nodes whose residual per edge is large enough push at once. A step is one join with the links
and one shuffle, and it refers to the state only once, so that many steps chain into a short plan
between two checkpoints.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexweave.operators.graph.links import PartitionedAdjacency

# Keeps a residual that equals the threshold, but for rounding, from pushing.
THRESHOLD_TOLERANCE = 1e-15

# Scores are compared at this many decimals, so that symmetric nodes tie despite rounding.
SCORE_DECIMALS = 12

MIN_STEPS_PER_CHECKPOINT = 3
MAX_STEPS_PER_CHECKPOINT = 8


class ConvergenceError(RuntimeError):
    """The step limit was reached while the result was still outside its error bound."""


@dataclass(frozen=True)
class RandomWalk:
    """A random walk that restarts with chance ``alpha``, and else stays put with ``laziness``.

    A node pushes while its residual per edge exceeds ``epsilon``.
    """

    alpha: float = 0.3
    epsilon: float = 1e-4
    max_steps: int = 500
    laziness: float = 0.5

    def __post_init__(self):
        if not 0 < self.alpha <= 1:
            raise ValueError("alpha must lie above 0 and at most at 1")
        if self.epsilon < 0:
            raise ValueError("epsilon must not be negative")

    @property
    def stays(self) -> float:
        """The share of a pushed residual that remains on its node."""
        return (1 - self.alpha) * self.laziness

    @property
    def leaves(self) -> float:
        """The share of a pushed residual that is divided among the node's edges."""
        return (1 - self.alpha) * (1 - self.laziness)

    @property
    def threshold(self) -> float:
        return self.epsilon + THRESHOLD_TOLERANCE if self.epsilon else 0.0

    @property
    def max_edges(self) -> float:
        """A bound on the edges of all nodes that push in a walk from one start."""
        return 1 / (self.alpha * self.epsilon) if self.epsilon else math.inf

    @property
    def pressure(self) -> Column:
        """The residual per edge of a row with ``r`` and ``degree``; null without edges."""
        return F.try_divide(F.abs("r"), "degree")

    @property
    def pushes(self) -> Column:
        return self.pressure > self.threshold

    def amounts(self, is_own: Column) -> list[Column]:
        """``p`` and ``r`` after a step: a node's own, or else what one of its edges carries."""
        p, r = F.col("p"), F.col("r")
        score = F.when(self.pushes, p + self.alpha * r).otherwise(p)
        kept = F.when(self.pushes, self.stays * r).otherwise(r)
        return [
            F.when(is_own, score).otherwise(0.0).alias("p"),
            F.when(is_own, kept)
            .otherwise(self.leaves * r / F.col("degree"))
            .alias("r"),
        ]


def estimate_steps_per_checkpoint(excess: float) -> int:
    """How many steps to chain when the worst node misses its goal by the factor ``excess``.

    Residuals fall by about half in a step. Steps beyond the last push change nothing.
    """
    return min(
        MIN_STEPS_PER_CHECKPOINT + math.floor(math.log2(excess)),
        MAX_STEPS_PER_CHECKPOINT,
    )


class PushSolver:
    """Advances tables of ``node``, ``p`` and ``r`` over a whole graph, in the links' session."""

    def __init__(self, links: PartitionedAdjacency, walk: RandomWalk):
        self._links = links
        # A node's own new amounts travel as a message to the null target.
        itself = F.when(links.is_original, F.array(F.lit(None))).otherwise(F.array())
        others = F.coalesce(F.when(walk.pushes, F.col("targets")), F.array())
        self._recipients = F.explode(F.concat(itself, others)).alias("target")
        self._message = [F.coalesce("target", "node").alias("node")]
        self._message += walk.amounts(is_own=F.isnull("target"))
        self._sums = [F.sum(name).alias(name) for name in ("p", "r")]

    def step(self, state: DataFrame) -> DataFrame:
        """The state after one step."""
        messages = (
            self._links.attach(state)
            .select("*", self._recipients)
            .select(self._message)
        )
        return messages.groupBy("node").agg(*self._sums)
