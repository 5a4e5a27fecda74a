"""End-to-end CLI tests for the file-based jobs. Malformed input lines are synthetic."""

import pytest
from pyspark.errors import PySparkException

from lexweave.__main__ import main
from lexweave.jobs import bayes, logistic
from lexweave.jobs.bayes import load_model
from lexweave.session import settings_changed
from lexweave.sources.formats import read_documents
from lexweave.sources.store import store_table
from lexweave.streaming.logistic import SequentialTrainer
from tests.compare import assert_rows, to_sorted_rows
from tests.samples import read_text, write_text

pytestmark = pytest.mark.usefixtures("spark")

TRAIN_LINES = [
    "1\tA\tapple apple pie",
    "2\tA\tapple tree",
    "3\tB\tapple tree",
    "4\tB\twar war",
    "5\tB\ttree war",
]
TEST_LINES = ["x\t\tapple", "x\tB\tpie", "y\t\twar war", "z\tA\tunseen"]
UNIGRAM_LINES = [
    "apple\t1960\t10",
    "apple\t1970\t7",
    "pie\t1960\t4",
    "tree\t1970\t6",
    "the\t1960\t50",
]
BIGRAM_LINES = [
    "apple pie\t1960\t4",
    "apple pie\t1970\t1",
    "apple tree\t1960\t2",
    "apple tree\t1970\t6",
    "big apple\t1970\t3",
    "the apple\t1960\t9",
]
GRAPH_LINES = [
    "0\t1\t2",
    "1\t0\t2",
    "2\t0",
    "2\t1\t3",
    "3\t2\t4\t5",
    "4\t3\t5",
    "5\t3\t4",
]


@pytest.fixture
def run(tmp_path):
    """Write the sample inputs and return a CLI runner that expands ``@name`` to ``tmp_path/name``."""
    inputs = {
        "train": TRAIN_LINES,
        "test": TEST_LINES,
        "unigrams": UNIGRAM_LINES,
        "bigrams": BIGRAM_LINES,
    }
    inputs |= {
        "graph": GRAPH_LINES,
        "stop": ["the"],
        "topics": ["tree"],
        "dirty": [*TRAIN_LINES, "", "broken"],
    }
    for name, lines in inputs.items():
        write_text(tmp_path / name, *lines)
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_event_counts_round_trip(spark, run, tmp_path):
    with pytest.raises(PySparkException, match="malformed line"):
        run("bayes-count @dirty @failed")
    run("bayes-count @dirty @counts --n-files 2 --drop-malformed")
    assert len(list(tmp_path.glob("counts/part-*"))) == 2
    lines = set(read_text(tmp_path / "counts"))
    assert {"Y=*\t5", "Y=B\t3", "Y=A,W=*\t5", "Y=A,W=apple\t3"} < lines

    run("bayes-load-counts @counts @table")
    totals = spark.read.parquet(f"{tmp_path}/table").groupBy("event").sum("n")
    assert_rows(
        totals,
        [("all_labels", 5), ("label", 5), ("label_tokens", 11), ("label_word", 11)],
    )


def test_bayes_aggregates_by_page_and_reuses_saved_model(spark, run, tmp_path):
    expected = [("x", "A", -3.162305), ("y", "B", -2.392197)]
    for command in ("bayes @train @test @out", "bayes @missing @test @out --reuse"):
        run(command)
        assert_rows(
            spark.read.parquet(f"{tmp_path}/out/predictions"), expected, tolerance=1e-6
        )

    (tmp_path / "out/model/labels/_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError):
        load_model(spark, f"{tmp_path}/out/model")
    run("bayes @train @test @out --reuse")
    assert load_model(spark, f"{tmp_path}/out/model").labels.count() == 2


def test_interrupted_retraining_does_not_mix_old_and_new_model_tables(
    spark, run, tmp_path
):
    def store_then_fail(df, path):
        store_table(df, path)
        raise RuntimeError("stopped by the test")

    write_text(tmp_path / "other", "1\tC\tapple", "2\tD\twar")
    run("bayes @train @test @out")
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped"
    ):
        patch.setattr(bayes, "store_table", store_then_fail)
        run("bayes @other @test @out")
    with pytest.raises(FileNotFoundError):
        load_model(spark, f"{tmp_path}/out/model")
    run("bayes @other @test @out --reuse")
    predictions = spark.read.parquet(f"{tmp_path}/out/predictions")
    assert_rows(predictions.drop("log_score"), [("x", "C"), ("y", "D")])


@pytest.mark.parametrize("split_bytes", ["20", "1m"])
def test_generated_line_ids_are_independent_of_split_size(spark, tmp_path, split_bytes):
    write_text(tmp_path / "a", *TRAIN_LINES[:2], "broken")
    write_text(tmp_path / "b", *TRAIN_LINES[2:])
    with settings_changed(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        documents = read_documents(spark, str(tmp_path), drop_malformed=True)
    assert_rows(documents.select("line_id", "doc_id"), enumerate("12345"))


def test_saved_batch_model_matches_streaming_model(spark, run, tmp_path):
    run("logistic-train @train @out --labels B A --epochs 2 --buckets 1000")
    model = logistic.load_model(spark, f"{tmp_path}/out")
    assert (model.labels, model.n_buckets) == (["B", "A"], 1000)
    epochs, likelihoods = zip(*map(str.split, read_text(tmp_path / "out/trace")))
    assert epochs == ("1", "2") and float(likelihoods[0]) < float(likelihoods[1]) < 0

    write_text(tmp_path / "landing/delivery=1/lines", *TRAIN_LINES, *TRAIN_LINES)
    run(
        "logistic-stream @landing @state --labels B A --buckets 1000 --documents-per-epoch 5"
    )
    _, streaming_model = SequentialTrainer(
        spark, f"{tmp_path}/state", model.labels
    ).newest_model()
    assert_rows(streaming_model.weights, to_sorted_rows(model.weights))


def test_logistic_writes_one_line_per_test_document(run, tmp_path):
    run("logistic @train @test @out --labels A B --epochs 3 --buckets 1000")
    lines = [line.split("\t")[:2] for line in read_text(tmp_path / "out")]
    assert (
        len(lines) == 4
        and ["x", "A"] in lines
        and ["y", "B"] in lines
        and ["z", ""] in lines
    )
    with pytest.raises(ValueError, match="shrink factor"):
        run("logistic @train @test @other --labels A --l2 2")


@pytest.mark.parametrize(
    "command",
    [
        "logistic @missing @missing @train --labels A",
        "phrases @missing @missing @missing @train --year 1960 --replace",
        "pagerank @missing @train",
    ],
)
def test_output_path_is_validated_before_reading_input(run, command):
    with pytest.raises(FileExistsError):
        run(command)


def test_phrases_are_written_in_descending_score_order(run, tmp_path):
    run("phrases @unigrams @bigrams @stop @one --year 1960")
    phrases, scores = zip(*(line.split(":") for line in read_text(tmp_path / "one")))
    assert phrases == ("apple-pie", "big-apple", "apple-tree")
    assert list(map(float, scores)) == pytest.approx(
        [71.929366, -11.198406, -15.262463]
    )

    run(
        "phrases-by-year @unigrams @bigrams @stop @each --years 1970:50:100 1960:1:100 1999:1:1"
    )
    assert read_text(tmp_path / "each/fg_year=1960") == read_text(tmp_path / "one")
    assert len(read_text(tmp_path / "each/fg_year=1999")) == 3

    run(
        "phrases-by-year @unigrams @bigrams @stop @topic --years 1960:1:100 --topic-words @topics"
    )
    (line,) = read_text(tmp_path / "topic/topic=tree/fg_year=1960")
    assert line.startswith("apple-tree:")


def test_community_and_pagerank_write_node_scores(run, tmp_path):
    def read_scores(output_dir):
        return {
            node: float(p)
            for node, p in map(str.split, read_text(tmp_path / output_dir))
        }

    run("community @graph 0 @near --epsilon 0.01")
    assert read_scores("near") == pytest.approx(
        {"0": 0.529729, "1": 0.166094, "2": 0.18068}, abs=1e-6
    )
    run("pagerank @graph @all")
    assert sum(read_scores("all").values()) == pytest.approx(1, rel=1e-3)


def test_sample_graph_writes_untruncated_scores_and_induced_subgraph(run, tmp_path):
    run("sample-graph @graph @sample --start-nodes 0 0 unknown --epsilon 0.01")
    scores = {
        node: float(p)
        for node, p in map(str.split, read_text(tmp_path / "sample/scores"))
    }
    assert scores == pytest.approx(
        {"0": 0.52973, "1": 0.16609, "2": 0.18068, "3": 0.02205}, abs=1e-5
    )
    lines = sorted(read_text(tmp_path / "sample/graph"))
    assert lines == ["0\t1\t2", "1\t0\t2", "2\t0\t1\t3", "3\t2"]


def test_every_line_is_either_accepted_or_quarantined(spark, run, tmp_path):
    write_text(tmp_path / "landing/feed=graph/a", "A\tB\r", "", "\tB", "\tB")
    write_text(tmp_path / "landing/feed=bigrams/a", "a b\t1960\t1", "a\t1960\tmany")
    write_text(tmp_path / "landing/feed=mail/a", "hello")
    run("quarantine @landing @accepted @quarantine")

    assert read_text(tmp_path / "accepted/feed=graph") == ["A\tB"]
    assert read_text(tmp_path / "accepted/feed=bigrams") == ["a b\t1960\t1"]
    expected = [("graph", "\tB", "no_source")] * 2
    expected += [
        ("bigrams", "a\t1960\tmany", "bad_count"),
        ("mail", "hello", "unknown_feed"),
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/quarantine"), expected)
