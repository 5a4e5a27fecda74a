"""Event counts for Naive Bayes training, identified by the string keys used for data exchange.

=============  ================  ==========================================
key            event             what is counted
=============  ================  ==========================================
``Y=y``        ``label``         assignments of label y
``Y=y,W=w``    ``label_word``    occurrences of token w under y
``Y=y,W=*``    ``label_tokens``  occurrences of all tokens under y
``Y=*``        ``all_labels``    assignments of all labels
=============  ================  ==========================================
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexweave.functions.text import tokens

LABEL_PREFIX, WORD_PREFIX, ANY = "Y=", ",W=", "*"

# Sentinels appended to each document's tokens. They cannot collide with a real token.
_ASSIGNMENT, _ANY_ASSIGNMENT = "#label", "#any-label"


def count_events(documents: DataFrame) -> DataFrame:
    """Return ``event_key`` and ``n`` for all four event types, using one scan and one shuffle."""
    sentinels = F.lit([ANY, _ASSIGNMENT, _ANY_ASSIGNMENT])
    occurrences = (
        documents.select("labels", tokens("text").alias("tokens"))
        .select(
            "labels",
            F.size("tokens").alias("n_tokens"),
            F.explode(F.concat("tokens", sentinels)).alias("word"),
        )
        .select(F.explode_outer("labels").alias("label"), "word", "n_tokens")
    )
    label, word = F.col("label"), F.col("word")
    # Unlabelled documents add 0 to the grand total, so its row exists even if there are no labels.
    increment = (
        F.when(label.isNull(), 0).when(word == ANY, F.col("n_tokens")).otherwise(1)
    )
    counts = (
        occurrences.filter(label.isNotNull() | (word == _ANY_ASSIGNMENT))
        .groupBy(
            F.when(word == _ANY_ASSIGNMENT, ANY).otherwise(label).alias("label"),
            F.when(~word.isin(_ASSIGNMENT, _ANY_ASSIGNMENT), word).alias("word"),
        )
        .agg(F.sum(increment).alias("n"))
    )
    key = F.concat(F.lit(LABEL_PREFIX), F.concat_ws(WORD_PREFIX, "label", "word"))
    return counts.select(key.alias("event_key"), "n")


def parse_event_key(key: Column) -> dict[str, Column]:
    """Parse a key into ``event``, ``label`` and ``word`` columns. Wildcards become null."""
    parts = F.split(F.substr(key, F.lit(len(LABEL_PREFIX) + 1)), WORD_PREFIX, 2)
    label, word = F.get(parts, 0), F.get(parts, 1)
    is_grand_total = key == LABEL_PREFIX + ANY
    event = (
        F.when(is_grand_total, "all_labels")
        .when(word.isNull(), "label")
        .when(word == ANY, "label_tokens")
        .otherwise("label_word")
    )
    return {
        "event": event,
        "label": F.when(~is_grand_total, label),
        "word": F.when(word != ANY, word),
    }
