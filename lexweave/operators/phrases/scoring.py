"""Score bigrams against multiple foreground corpora at once.

Counts are aggregated into arrays with one element per foreground, so the inputs are scanned,
shuffled and joined once for any number of foregrounds. All probabilities use add-one smoothing::

    phraseness      = KL(p_fg(word1 word2), p_fg(word1) * p_fg(word2))
    informativeness = KL(p_fg(word1 word2), p_bg(word1 word2))
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexweave.functions.numeric import (
    laplace_smooth,
    pointwise_kl,
    round_significant,
    sum_or_zero,
    sum_vectors,
)
from lexweave.lineage import checkpoint_frame, checkpoint_with_size
from lexweave.operators.joins import attach_scalars, attach_totals, lookup_join
from lexweave.operators.phrases.ngrams import BIGRAM_COLUMNS
from lexweave.operators.ranking import top_rows


@dataclass(frozen=True)
class Weights:
    """Weights of the two metrics in a phrase's score."""

    phraseness: float = 1.0
    informativeness: float = 100.0


def count_foregrounds(
    ngrams: DataFrame, keys: Sequence[str], foregrounds: Sequence[Column]
) -> DataFrame:
    """Sum ``n`` per key, overall (``total``) and for each foreground condition (array ``fg``)."""
    fg_sums = [
        F.sum(F.when(condition, F.col("n")).otherwise(0)) for condition in foregrounds
    ]
    return ngrams.groupBy(*keys).agg(
        F.array(*fg_sums).alias("fg"), F.sum("n").alias("total")
    )


def corpus_totals(
    counts: DataFrame, ngram_type: str, width: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the keys and sum the counts from ``count_foregrounds``; name columns by ``ngram_type``."""
    return counts.groupBy(*group_cols).agg(
        F.count("*").alias(f"n_{ngram_type}s"),
        sum_vectors("fg", width).alias(f"{ngram_type}_fg"),
        sum_or_zero("total").alias(f"{ngram_type}_total"),
    )


def compute_phrase_metrics(
    unigram_counts: DataFrame,
    bigram_counts: DataFrame,
    width: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute counts, phraseness and informativeness for every bigram and foreground.

    The inputs come from ``count_foregrounds`` with the same ``width`` conditions, keyed by ``word``
    and by ``word1`` and ``word2``. The output ``foreground`` is a condition's index; rows that fail
    the condition form its background. Each ``group_cols`` group is a separate bigram corpus, and
    all groups share the unigram counts. Phraseness is null if there are no unigrams.
    """
    unigrams = checkpoint_with_size(unigram_counts)
    bigrams = checkpoint_frame(bigram_counts)
    joined = bigrams
    for word_col, count_col in zip(BIGRAM_COLUMNS, ("u1", "u2")):
        lookup = unigrams.view(lambda df: df.drop("total")).renamed(
            word=word_col, fg=count_col
        )
        joined = lookup_join(
            joined, lookup, [word_col], "left", sample=partial(bigrams.sample, seed=0)
        )
    joined = attach_totals(
        joined, corpus_totals(bigrams, "bigram", width, group_cols), group_cols
    )
    joined = attach_scalars(joined, corpus_totals(unigrams.frame, "unigram", width))

    def unigram_probability(col_name: str) -> Column:
        return laplace_smooth(
            _foreground_count(col_name),
            F.col("n_unigrams"),
            _foreground_count("unigram_fg"),
        )

    p_fg, p_bg = _pair_probabilities()
    p_independent = unigram_probability("u1") * unigram_probability("u2")
    return _explode_foregrounds(joined).select(
        *group_cols,
        "foreground",
        *BIGRAM_COLUMNS,
        F.col("own_fg").alias("fg"),
        (F.col("total") - F.col("own_fg")).alias("bg"),
        _foreground_count("u1").alias("u1"),
        _foreground_count("u2").alias("u2"),
        pointwise_kl(p_fg, p_independent).alias("phraseness"),
        pointwise_kl(p_fg, p_bg).alias("informativeness"),
    )


def compute_informativeness(bigram_counts: DataFrame, width: int) -> DataFrame:
    """Compute ``informativeness`` as in ``compute_phrase_metrics``, without unigram counts."""
    bigrams = checkpoint_frame(bigram_counts)
    exploded = _explode_foregrounds(
        attach_scalars(bigrams, corpus_totals(bigrams, "bigram", width))
    )
    informativeness = pointwise_kl(*_pair_probabilities())
    return exploded.select(
        "foreground", *BIGRAM_COLUMNS, informativeness.alias("informativeness")
    )


def score_phrases(metrics: DataFrame, weights: Sequence[Weights]) -> DataFrame:
    """Add ``phrase`` and ``score`` using per-foreground weights; drop rows with null phraseness."""
    score = sum(
        lookup_by_foreground([float(getattr(w, metric)) for w in weights])
        * F.col(metric)
        for metric in ("phraseness", "informativeness")
    )
    scorable = metrics.filter(F.isnotnull("phraseness"))
    return scorable.withColumns(
        {"phrase": F.concat_ws("-", *BIGRAM_COLUMNS), "score": score}
    )


def lookup_by_foreground(values: Sequence) -> Column:
    """Return the element of ``values`` at each row's ``foreground`` index."""
    return F.lit(list(values))[F.col("foreground")]


def phrase_sort_order() -> list[Column | str]:
    """Return the sort keys for phrases: rounded score descending, with ties broken by words."""
    return [F.desc(round_significant(F.col("score"))), *BIGRAM_COLUMNS]


def top_phrases(scored: DataFrame, k: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """Return ``rank``, ``phrase`` and ``score`` for the top ``k`` phrases, overall or per group."""
    return top_rows(scored, phrase_sort_order(), k, group_cols).select(
        *group_cols, "rank", "phrase", "score"
    )


def _explode_foregrounds(bigrams: DataFrame) -> DataFrame:
    return bigrams.select("*", F.posexplode("fg").alias("foreground", "own_fg"))


def _foreground_count(col_name: str) -> Column:
    return F.coalesce(F.col(col_name)[F.col("foreground")], F.lit(0))


def _pair_probabilities() -> tuple[Column, Column]:
    """Return a bigram's smoothed foreground and background probabilities."""
    fg = F.col("own_fg")
    fg_total = _foreground_count("bigram_fg")
    n_bigrams = F.col("n_bigrams")
    p_bg = laplace_smooth(
        F.col("total") - fg, n_bigrams, F.col("bigram_total") - fg_total
    )
    return laplace_smooth(fg, n_bigrams, fg_total), p_bg
