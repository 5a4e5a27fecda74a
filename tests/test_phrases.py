import math

import pytest

from lexweave.plans import phrases, phrases_sql
from tests.compare import assert_matches_sql, assert_rows, to_sorted_rows, run_sql
from tests.samples import read_text, write_tables

NGRAM_TABLES = {
    "unigram_counts": [
        ("apple", 1960, 10, 1),
        ("apple", 1970, 7, 1),
        ("pie", 1960, 4, 1),
        ("tree", 1970, 6, 1),
        ("the", 1960, 50, 1),
    ],
    "bigram_counts": [
        ("apple pie", 1960, 4, 1),
        ("apple pie", 1970, 1, 1),
        ("apple tree", 1960, 2, 1),
        ("apple tree", 1970, 6, 1),
        ("big apple", 1970, 3, 1),
        ("the apple", 1960, 9, 1),
    ],
    "stop_words": [("the",)],
}


def test_best_by_label_matches_worked_example(spark, tmp_path):
    documents = [(1, "One", "A", "Apple pie", 1), (2, "Two", "B", "the apple tree", 1)]
    tables = {"train_docs": documents, "label_dictionary": [(1, "A"), (2, "B")]}
    top_phrases = phrases.best_by_label(
        spark, write_tables(tmp_path, NGRAM_TABLES | tables)
    )
    # After smoothing, each bigram has probability 2/3 under its own label and 1/3 under the other.
    # Each of its words has unigram probability 2/5.
    score = 2 / 3 * (math.log((2 / 3) / (2 / 5) ** 2) + 100 * math.log(2))
    assert_rows(
        top_phrases, [("A", 1, "apple-pie", score), ("B", 1, "apple-tree", score)]
    )


def test_totals_and_measures_match_worked_example(spark, tmp_path):
    data_dir = write_tables(tmp_path, NGRAM_TABLES)
    expected = [
        ("apple", "pie", 4, 1, 10, 4, 0.595170, 0.713342),
        ("big", "apple", 0, 3, 0, 10, 0.119034, -0.113174),
        ("apple", "tree", 2, 6, 10, 0, 0.723306, -0.159858),
    ]
    assert_rows(phrases.totals(spark, data_dir), [(3, 3, 6, 10, 14)])
    assert_rows(phrases.measures(spark, data_dir), expected, tolerance=1e-5)


def test_empty_unigrams_produce_null_phraseness_and_empty_ranking(spark, tmp_path):
    data_dir = write_tables(tmp_path, NGRAM_TABLES | {"unigram_counts": []})
    assert_rows(phrases.phraseness(spark, data_dir).select("phraseness"), [(None,)] * 3)
    assert phrases.best_of_year(spark, data_dir).isEmpty()


def test_path_unsafe_topics_are_written_to_separate_partitions(spark, tmp_path):
    topics = ["fête", "fète", "a/b:c", "..", "w" * 300, "w" * 301]
    topic_tables = {
        "topic_words": [(topic,) for topic in topics],
        "bigram_counts": [(f"{topic} pie", 1960, 1, 1) for topic in topics],
    }
    data_dir = write_tables(tmp_path, NGRAM_TABLES | topic_tables)
    output_dir = tmp_path / "lists"
    top_phrases = phrases.best_by_topic(spark, data_dir, str(output_dir))
    assert_matches_sql(top_phrases, phrases_sql.TOP_PHRASES_BY_TOPIC, data_dir)
    phrase_lists = [
        read_text(partition_dir) for partition_dir in output_dir.glob("*/fg_year=1960")
    ]
    assert sorted(line.rpartition("-pie:")[0] for (line,) in phrase_lists) == sorted(
        topics
    )


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables", "empty_tables"])
def test_frequent_bigrams_are_found_within_error_bound(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    count_rows = to_sorted_rows(run_sql(phrases_sql.BIGRAM_COUNTS, data_dir))
    exact_counts = {(word1, word2): fg + bg for word1, word2, fg, bg in count_rows}
    min_count = 0.001 * sum(exact_counts.values())

    estimates = {
        row[:2]: row.n_estimate
        for row in phrases.frequent_bigrams(spark, data_dir).collect()
    }
    assert {
        bigram for bigram, n in exact_counts.items() if n >= min_count
    } <= estimates.keys()
    assert all(
        abs(exact_counts[bigram] - n) <= min_count / 2 <= exact_counts[bigram]
        for bigram, n in estimates.items()
    )
