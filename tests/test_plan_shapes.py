"""Tests for physical plan properties that affect performance at scale."""

import pytest

from lexweave.plans import bayes, graph, phrases, relational, text
from lexweave.session import settings_changed
from tests.compare import get_executed_plan, capture_checkpoint_plans


@pytest.mark.parametrize(
    "plan, n_shuffles",
    [
        (relational.document_sizes, 0),
        (relational.bigrams_with_first_word_count, 0),
        (text.document_features, 0),
        (phrases.counts_without_stop_words, 0),
        (bayes.event_counts, 1),
        (bayes.word_counts, 1),
        (bayes.page_predictions, 1),
        (phrases.bigram_counts, 1),
        (graph.out_degrees, 1),
        (relational.known_titles, 1),
        (relational.vocabulary_overlap, 2),
    ],
)
def test_shuffle_count_after_last_checkpoint(spark, small_tables, plan, n_shuffles):
    assert (
        get_executed_plan(plan(spark, small_tables)).count("- Exchange") == n_shuffles
    )


@pytest.mark.parametrize(
    "plan",
    [
        bayes.label_scores,
        phrases.best_by_label,
        relational.documents_with_dictionary,
        relational.word_probabilities,
        relational.recency_weighted_counts,
        relational.count_summaries,
        relational.record_years,
    ],
)
def test_side_inputs_avoid_cross_joins_and_python_udfs(spark, small_tables, plan):
    physical_plan = get_executed_plan(plan(spark, small_tables))
    assert not any(
        node in physical_plan
        for node in ("Cartesian", "NestedLoop", "Python", "InArrow")
    )


def test_predicate_pushdown_and_column_pruning(spark, small_tables):
    assert "EqualTo(pub_year,1960)" in get_executed_plan(
        relational.foreground_rows(spark, small_tables)
    )
    count_plan = get_executed_plan(relational.records_per_bigram(spark, small_tables))
    assert "ReadSchema: struct<ngram:string>" in count_plan


def test_text_is_split_on_whitespace_once(spark, small_tables):
    for plan in (bayes.event_counts, bayes.word_counts, phrases.bigram_counts):
        assert get_executed_plan(plan(spark, small_tables)).count(r", [ \t\n") == 1


@pytest.fixture
def all_plans(spark, odd_tables, monkeypatch):
    """Yield a function that runs a query and returns its final and checkpoint physical plans."""
    checkpoint_plans = capture_checkpoint_plans(monkeypatch, spark.range(0))
    with settings_changed(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda plan: [
            get_executed_plan(plan(spark, odd_tables)),
            *checkpoint_plans,
        ]


@pytest.mark.parametrize(
    "plan, table",
    [
        (bayes.label_scores, "test_docs"),
        (relational.words_with_label_counts, "test_docs"),
        (relational.bigrams_with_first_word_count, "bigram_counts"),
    ],
)
def test_large_table_join_performs_one_full_scan(all_plans, as_if_large, plan, table):
    scan_plans = [
        physical_plan for physical_plan in all_plans(plan) if table in physical_plan
    ]
    (full_scan_plan,), (sample_plan,) = (
        [scan_plan for scan_plan in scan_plans if ("Sample" in scan_plan) == is_sampled]
        for is_sampled in (0, 1)
    )
    assert full_scan_plan.count(table) == 1
    assert "split(text" not in sample_plan.split("Sample")[1]


def test_simple_queries_skip_unneeded_computation(all_plans):
    assert "split(regexp_replace" not in "".join(all_plans(bayes.label_priors))
    assert "word#" not in "".join(all_plans(bayes.label_totals))
    assert "unigram_counts" not in "".join(all_plans(phrases.informativeness))
