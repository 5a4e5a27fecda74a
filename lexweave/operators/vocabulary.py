"""Vocabulary statistics for sizing models before training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexweave.functions.hashing import token_hash
from lexweave.functions.hints import evaluate_once
from lexweave.functions.numeric import sum_or_zero
from lexweave.functions.text import tokens

# 2^14 registers give HyperLogLog a standard error of 0.8%.
SKETCH_BITS = 14


def count_tokens(documents: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count occurrences (``n``) of each ``word``, across the corpus or per group."""
    occurrences = documents.select(*by, F.explode(tokens("text")).alias("word"))
    return occurrences.groupBy(*by, "word").agg(F.count("*").alias("n"))


def term_frequencies(documents: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Compute the term frequency (``tf``) of each ``word`` per row without a shuffle."""
    sorted_tokens = F.col("_tokens")

    def mark_run_end(token: Column, index: Column) -> Column:
        return F.when(
            ~token.eqNullSafe(F.get(sorted_tokens, index + 1)), index + 1
        ).otherwise(0)

    run_end = F.col("_end")
    run_start = F.coalesce(F.get("_ends", F.col("_run") - 1), F.lit(0))
    return (
        documents.select(
            *keep, evaluate_once(F.sort_array(tokens("text"))).alias("_tokens")
        )
        .withColumn(
            "_ends",
            evaluate_once(F.array_remove(F.transform(sorted_tokens, mark_run_end), 0)),
        )
        .select("*", F.posexplode("_ends").alias("_run", "_end"))
        .select(
            *keep,
            sorted_tokens[run_end - 1].alias("word"),
            (run_end - run_start).cast("long").alias("tf")
        )
    )


def estimate_vocabulary_sizes(documents: DataFrame) -> DataFrame:
    """Estimate distinct words per ``label``, plus an overall row with a null label.

    Only HyperLogLog sketches are shuffled. The overall estimate merges the per-label sketches.
    """
    sketches = (
        documents.select("labels", F.explode_outer(tokens("text")).alias("word"))
        .select(F.explode("labels").alias("label"), "word")
        .groupBy("label")
        .agg(F.hll_sketch_agg("word", SKETCH_BITS).alias("sketch"))
    )
    null_label = F.lit(None).cast("string").alias("label")
    return (
        sketches.select(
            F.explode(F.array("label", null_label)).alias("label"), "sketch"
        )
        .unionByName(
            documents.sparkSession.range(1).select(null_label), allowMissingColumns=True
        )
        .groupBy("label")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("n_words"))
    )


def hash_collisions(documents: DataFrame, bucket_counts: Sequence[int]) -> DataFrame:
    """Compute feature hashing collision statistics over the vocabulary for each ``n_buckets``."""
    n_buckets = F.explode(F.lit(sorted(set(bucket_counts)))).alias("n_buckets")
    bucket_loads = (
        count_tokens(documents)
        .select(evaluate_once(token_hash("word")).alias("hash"))
        .select("hash", n_buckets)
        .groupBy("n_buckets", F.pmod("hash", "n_buckets"))
        .agg(F.count("*").alias("load"))
        .select("n_buckets", "load")
    )
    load = F.col("load")
    empty_buckets = documents.sparkSession.range(1).select(
        n_buckets, F.lit(0).alias("load")
    )
    return (
        bucket_loads.unionByName(empty_buckets)
        .groupBy("n_buckets")
        .agg(
            F.sum(load).alias("n_words"),
            F.count_if(load > 0).alias("used_buckets"),
            sum_or_zero(F.when(load > 1, load)).alias("colliding_words"),
            F.max(load).alias("max_load"),
        )
    )
