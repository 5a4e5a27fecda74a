"""Tests for line formats and writers. Malformed input lines are synthetic."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lexweave.sources import formats, writers
from lexweave.sources.lines import read_feeds, read_lines, tab_separated, write_lines
from tests.compare import assert_rows
from tests.samples import read_text, write_text

VALID_LINES = [
    (formats.document, 'A\t,x, y,x\t"so\\\tmore', ("A", ["x", " y", "x"], '"so\\')),
    (formats.document, "\t\t", ("", [], "")),
    (formats.numbered_document, "A\tx\tso\t-4", (-4, "A", ["x"], "so")),
    (formats.unigram, "\t0007\t999999999999999999", ("", 7, 10**18 - 1)),
    (formats.bigram, " a\x0b b\t1960\t0\tmore", (" a\x0b b", 1960, 0)),
    (formats.adjacency, "A\tB\t\tB\tA", ("A", ["B", "B", "A"])),
    (formats.adjacency, "A\t", ("A", [])),
    (formats.event_count, "Y=*\t3", ("Y=*", "all_labels", None, None, 3)),
    (formats.event_count, "Y= W=é\t3", ("Y= W=é", "label", " W=é", None, 3)),
    (formats.event_count, "Y=*,W=*\t0", ("Y=*,W=*", "label_tokens", "*", None, 0)),
    (formats.event_count, "Y=a,W=b\t1", ("Y=a,W=b", "label_word", "a", "b", 1)),
    (
        formats.phrase_score,
        "a:b-\x85\U0001f600:-1.5e-07",
        ("a:b-\x85\U0001f600", -1.5e-7),
    ),
    (formats.node_score, "A, b\t1.0E-4", ("A, b", 1e-4)),
]
MALFORMED_LINES = [
    (formats.document, "A\tx", "short"),
    (formats.numbered_document, "A\tx\tso\tfour", "bad_line_id"),
    (formats.unigram, "w 1960 1", "short"),
    (formats.unigram, "w\t+1960\tx", "bad_year"),
    (formats.unigram, "w\t1960\t1\x85", "bad_count"),
    (formats.unigram, "w\t1960\t" + "9" * 19, "bad_count"),
    (formats.bigram, "a\xa0b\t1960\t1", "not_two_words"),
    (formats.adjacency, "A", "short"),
    (formats.adjacency, "\tB", "no_source"),
    (formats.event_count, "W=a\t1", "bad_key"),
    (formats.phrase_score, "1.5", "no_colon"),
    (formats.phrase_score, "a-b:NaN", "bad_score"),
]


def test_read_lines_handles_all_line_endings(spark, tmp_path):
    path = write_text(tmp_path / "in", " a\tb \r", "", "c\rd", "é \\")
    assert_rows(
        read_lines(spark, path), [(" a\tb ",), ("",), ("c",), ("d",), ("é \\",)]
    )


def test_feed_names_round_trip_through_partition_paths(spark, tmp_path):
    rows = [("007", "a"), ("a/b=c", ""), ("", "c")]
    df = spark.createDataFrame(rows, ["feed", "line"])
    write_lines(df, F.col("line"), str(tmp_path), ["feed"])
    assert_rows(read_feeds(spark, str(tmp_path)), rows)


@pytest.mark.parametrize("line_format, line, record", VALID_LINES)
def test_valid_lines_are_parsed(spark, tmp_path, line_format, line, record):
    path = write_text(tmp_path / "in", line, "", line)
    assert_rows(formats.read_records(spark, path, line_format), [record, record])


@pytest.mark.parametrize("line_format, line, reason", MALFORMED_LINES)
def test_malformed_lines_fail_unless_dropped(
    spark, tmp_path, line_format, line, reason
):
    path = write_text(tmp_path / "in", line)
    with pytest.raises(PySparkException, match=rf"malformed line \({reason}\)"):
        formats.read_records(spark, path, line_format).count()
    assert formats.read_records(spark, path, line_format, drop_malformed=True).isEmpty()


def test_unnumbered_documents_get_unique_line_ids(spark, tmp_path):
    for name in "ab":
        write_text(tmp_path / name, *["A\tx\tsame"] * 3)
    assert (
        formats.read_documents(spark, str(tmp_path))
        .select("line_id")
        .distinct()
        .count()
        == 6
    )


def test_read_word_list_deduplicates_without_normalizing(spark, tmp_path):
    path = write_text(tmp_path / "in", "the", "the", "", "a ")
    assert_rows(formats.read_word_list(spark, path), [("the",), ("",), ("a ",)])


def test_read_phrase_weights_uses_minimum_score_per_phrase(spark, tmp_path):
    path = write_text(tmp_path / "in", "a-b-c:2", "x-y:1", "a-b-c:-3")
    assert_rows(
        formats.read_phrase_weights(spark, path), [("a-b-c", -3.0), ("x-y", 1.0)]
    )


def test_null_fields_are_written_as_empty_strings(spark, tmp_path):
    df = spark.createDataFrame([(None, -1, None)], "a string, b int, c long")
    write_lines(df, tab_separated("a", "b", "c"), str(tmp_path))
    assert read_text(tmp_path) == ["\t-1\t"]


def test_prediction_lines_have_no_trailing_comma(spark, tmp_path):
    rows = [("A", [("x", 0.75), ("y", 0.625)]), ("B", [])]
    schema = "doc_id string, predictions array<struct<label: string, p: double>>"
    writers.write_label_predictions(spark.createDataFrame(rows, schema), str(tmp_path))
    assert read_text(tmp_path) == ["A\tx\t0.75,y\t0.625", "B\t"]


def test_each_phrase_list_is_one_file_sorted_by_rank(spark, tmp_path):
    rows = [
        (year, rank, f"w-{rank}", 1 / rank)
        for rank in (3, 1, 2)
        for year in (1960, 1970)
    ]
    ranked_df = spark.createDataFrame(rows, ["year", "rank", "phrase", "score"])
    writers.write_phrase_lists(ranked_df, str(tmp_path), ["year"])
    assert len(list((tmp_path / "year=1970").glob("part-*"))) == 1
    assert read_text(tmp_path / "year=1970") == [
        "w-1:1",
        "w-2:0.5",
        "w-3:0.333333333333",
    ]


def test_graphs_scores_and_counts_round_trip(spark, tmp_path):
    def read_output(name, line_format):
        return formats.read_records(spark, f"{tmp_path}/{name}", line_format)

    graph = [("A, b", ["C", "C"]), ("C", [])]
    scores = [("A", 1 / 3), ("B", 1e-9)]
    writers.write_adjacency(
        spark.createDataFrame(graph, ["src", "targets"]), f"{tmp_path}/graph"
    )
    writers.write_node_scores(
        spark.createDataFrame(scores, ["node", "p"]), f"{tmp_path}/scores"
    )
    ngrams = [("a", 3, 1, 9), ("a b", 3, 2, 8)]
    counts = spark.createDataFrame(ngrams, ["ngram", "day", "n_words", "n"])
    writers.write_ngram_counts(counts, "day", str(tmp_path))

    assert_rows(read_output("graph", formats.adjacency), graph)
    assert_rows(read_output("scores", formats.node_score), scores, tolerance=0)
    assert_rows(read_output("unigrams", formats.unigram), [("a", 3, 9)])
    assert_rows(read_output("bigrams", formats.bigram), [("a b", 3, 8)])
