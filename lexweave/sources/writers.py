"""Writers for line-based output formats."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexweave.functions.numeric import format_significant
from lexweave.sources.lines import tab_separated, write_lines

# Escaping can triple a partition value's length, and file systems limit names to 255 bytes.
MAX_FOLDER_NAME_BYTES = 75


def write_event_counts(events: DataFrame, folder: str, replace: bool = False) -> None:
    """Write ``key TAB count`` for each Naive Bayes event."""
    write_lines(events, tab_separated("event_key", "n"), folder, replace=replace)


def write_label_predictions(
    predictions: DataFrame, folder: str, replace: bool = False
) -> None:
    """Write ``doc_id TAB label TAB p,label TAB p`` for each document, even if it has no labels."""
    pairs = F.transform(
        "predictions", lambda pair: tab_separated(pair["label"], pair["p"])
    )
    line = tab_separated("doc_id", F.array_join(pairs, ","))
    write_lines(predictions, line, folder, replace=replace)


def write_ngram_counts(
    counts: DataFrame, period: str, folder: str, replace: bool = False
) -> None:
    """Write ``ngram TAB period TAB count`` to the ``unigrams`` and ``bigrams`` subfolders."""
    line = tab_separated("ngram", period, "n")
    for n_words, subfolder in enumerate(("unigrams", "bigrams"), start=1):
        ngram_counts = counts.filter(F.col("n_words") == n_words)
        write_lines(ngram_counts, line, f"{folder}/{subfolder}", replace=replace)


def write_phrase_scores(
    scores: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    replace: bool = False,
) -> None:
    """Write ``phrase:score`` for each row, preserving row order."""
    line = F.concat_ws(":", "phrase", format_significant("score"))
    write_lines(scores, line, folder, partition_by, replace)


def write_phrase_lists(
    ranked: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    replace: bool = False,
) -> None:
    """Write each top-N list as a single file of ``phrase:score`` lines, ordered by rank."""
    ranked = ranked.withColumns(
        {name: _safe_partition_value(name) for name in partition_by}
    )
    df = ranked.repartition(*partition_by) if partition_by else ranked.repartition(1)
    write_phrase_scores(
        df.sortWithinPartitions(*partition_by, "rank"), folder, partition_by, replace
    )


def _safe_partition_value(column: str) -> Column:
    """Cast to string, shortening values too long for a folder name to a prefix and MD5 hash."""
    value = F.col(column).cast("string")
    shortened = F.concat_ws("~", F.substring(value, 1, 16), F.md5(value))
    return F.when(F.octet_length(value) > MAX_FOLDER_NAME_BYTES, shortened).otherwise(
        value
    )


def write_node_scores(scores: DataFrame, folder: str, replace: bool = False) -> None:
    """Write ``node TAB score`` for each node, in no particular order."""
    write_lines(scores, tab_separated("node", "p"), folder, replace=replace)


def write_adjacency(adjacency: DataFrame, folder: str, replace: bool = False) -> None:
    """Write ``src TAB target TAB target ...`` for each adjacency row."""
    line = tab_separated("src", F.array_join("targets", "\t"))
    write_lines(adjacency, line, folder, replace=replace)
