"""Parse n-gram count tables, extract n-grams from documents and remove stop words."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexweave.functions.hints import evaluate_once
from lexweave.functions.text import tokens, adjacent_pairs, words
from lexweave.lineage import SizedFrame
from lexweave.operators.joins import lookup_join

BIGRAM_COLUMNS = ("word1", "word2")


def parse_unigrams(unigram_counts: DataFrame) -> DataFrame:
    """Copy ``ngram`` unchanged into a ``word`` column."""
    return unigram_counts.withColumn("word", F.col("ngram"))


def parse_bigrams(bigram_counts: DataFrame) -> DataFrame:
    """Split ``ngram`` into ``word1`` and ``word2``, keeping only rows with exactly two words."""
    ngram_words = F.col("_words")
    return (
        bigram_counts.withColumn("_words", evaluate_once(words("ngram")))
        .filter(F.size(ngram_words) == 2)
        .withColumns({"word1": F.get(ngram_words, 0), "word2": F.get(ngram_words, 1)})
        .drop("_words")
    )


def drop_stop_words(ngrams: DataFrame, stop_words: SizedFrame) -> DataFrame:
    """Drop rows where ``word``, ``word1`` or ``word2`` exactly matches a stop ``word``."""
    filtered = ngrams
    for col_name in ("word", *BIGRAM_COLUMNS):
        if col_name in ngrams.columns:
            filtered = lookup_join(
                filtered, stop_words.renamed(word=col_name), [col_name], "left_anti"
            )
    return filtered.select(*ngrams.columns)


def count_listed_words(unigram_counts: DataFrame, word_list: DataFrame) -> DataFrame:
    """Count occurrences (``n``) of each listed ``word`` to show what a stop list would remove."""
    matches = lookup_join(
        parse_unigrams(unigram_counts), word_list, ["word"], "left_semi"
    )
    zero_filled = matches.select("word", "n").union(word_list.select("word", F.lit(0)))
    return zero_filled.groupBy("word").agg(F.sum("n").alias("n"))


def token_pairs(documents: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Pair each lowercased token (``word1``) with the next in its document, if any (``word2``)."""
    pairs = adjacent_pairs(F.col("_tokens"))
    tokenized = documents.select(*keep, tokens("text", lower=True).alias("_tokens"))
    return tokenized.select(*keep, F.inline(pairs))


def count_ngrams(documents: DataFrame, period_col: str) -> DataFrame:
    """Count occurrences (``n``) of each unigram and bigram, grouped by ``period_col``."""
    ngrams = F.array("word1", F.concat("word1", F.lit(" "), "word2"))
    return (
        token_pairs(documents, [period_col])
        .select(F.posexplode(ngrams).alias("place", "ngram"), period_col)
        .filter(F.isnotnull("ngram"))
        .groupBy("ngram", period_col, (F.col("place") + 1).alias("n_words"))
        .agg(F.count("*").alias("n"))
    )
