"""Streams that fail mid-batch must produce the same results after a restart as a clean run."""

import math
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from lexweave.operators.bayes import model as bayes
from lexweave.operators.bayes.events import count_events
from lexweave.operators.logistic.training import OrderedSgd
from lexweave.operators.phrases import lists
from lexweave.operators.phrases.scoring import Weights
from lexweave.plans import incremental
from lexweave.sources import formats
from lexweave.sources.versions import VersionedTable
from lexweave.streaming import deliveries
from lexweave.streaming.bayes import BayesLabeller, EventCounter, IncrementalWordCounts
from lexweave.streaming.deliveries import END_MARKER, read_deliveries
from lexweave.streaming.logistic import (
    SequentialTrainer,
    LogisticLabeller,
    OnlineLearner,
    StreamTrainer,
)
from lexweave.streaming.phrases import PhraseTracker, union_ngram_streams
from tests import brute_force
from tests.brute_force import DOCUMENT_SCHEMA, Document
from tests.compare import assert_rows, to_sorted_rows
from tests.samples import write_text

DOCUMENTS = [
    Document(5, "Pie", ["A"], "apple apple pie", 1),
    Document(6, "War", ["B"], "war war", 1),
    Document(7, "Pie", ["A", "B"], "apple tart", 3),
    Document(8, "Mute", ["A"], "!!!", 3),
    Document(2, "War", ["B"], "stale war", 10),
    Document(9, "Tree", ["A"], "apple tree", 10),
]


class LandingZone:
    """A landing directory for the deliveries in ``DOCUMENTS``."""

    def __init__(self, spark, folder, line_format=formats.numbered_document):
        self._folder = folder
        self._n_fields = 3 if line_format is formats.document else 4
        self.stream = read_deliveries(spark, str(folder), line_format, True)

    def send(self, *documents):
        for doc in documents:
            fields = [doc.doc_id, ",".join(doc.labels), doc.text, str(doc.line_id)]
            path = self._folder / f"delivery={doc.delivery}/{doc.line_id}"
            write_text(path, "\t".join(fields[: self._n_fields]))
        return self.stream

    def deliver(self, *delivery_ids):
        for delivery_id in delivery_ids:
            # Write a malformed record so that every delivery has at least one data file.
            write_text(self._folder / f"delivery={delivery_id}/broken", "no tabs here")
            self.send(*(doc for doc in DOCUMENTS if doc.delivery == delivery_id))
            write_text(self._folder / f"delivery={delivery_id}/{END_MARKER}", "done")
        return self.stream


@pytest.fixture
def landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing")


@pytest.fixture
def plain_landing(spark, tmp_path):
    return LandingZone(spark, tmp_path / "landing", formats.document)


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def documents(spark):
    return spark.createDataFrame(DOCUMENTS, DOCUMENT_SCHEMA)


@contextmanager
def stopping_after_a_write_to(table: VersionedTable):
    original_write = table._write

    def write_and_fail(*args):
        original_write(*args)
        raise RuntimeError("stopped by the test")

    table._write = write_and_fail
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        yield


def run_with_restart(create_job, table: str, landing: LandingZone):
    """Process one delivery, fail partway through the next batch, and resume with a new instance."""
    create_job().start(landing.deliver(1)).awaitTermination()
    failing_job = create_job()
    resumed_job = create_job()
    with stopping_after_a_write_to(getattr(failing_job, table)):
        failing_job.start(landing.deliver(2, 3, 10)).awaitTermination()
    resumed_job.start(landing.stream).awaitTermination()
    return resumed_job


def test_event_counts_match_batch_counts(spark, landing, state, documents):
    counter = run_with_restart(lambda: EventCounter(spark, state), "counts", landing)
    assert_rows(counter.counts.current(), to_sorted_rows(count_events(documents)))


def test_stream_starts_with_no_input_files(spark, landing, state):
    counter = EventCounter(spark, state)
    counter.start(landing.stream).awaitTermination()
    assert counter.counts.current().isEmpty()


def test_each_document_is_labelled_exactly_once(spark, landing, state, documents):
    model = bayes.train(documents.filter("delivery = 1"))
    labeller = run_with_restart(
        lambda: BayesLabeller(spark, state, model), "predictions", landing
    )
    expected = {5: "A", 6: "B", 7: "A", 8: None, 2: "B", 9: "A"}
    assert_rows(
        labeller.predictions.read().select("line_id", "label"), expected.items()
    )


@pytest.mark.parametrize("table", ["counts", "documents"])
def test_revisions_retract_counts_and_stale_rows_are_ignored(
    spark, landing, state, table
):
    counter = run_with_restart(
        lambda: IncrementalWordCounts(spark, state), table, landing
    )
    expected = [
        ("apple", "A", 2),
        ("apple", "B", 1),
        ("tart", "A", 1),
        ("tart", "B", 1),
    ]
    assert_rows(
        counter.counts.current(), [*expected, ("tree", "A", 1), ("war", "B", 2)]
    )
    assert_rows(counter.documents.current().select("line_id"), [(6,), (7,), (8,), (9,)])


def test_takes_one_gradient_step_per_non_empty_delivery(spark, plain_landing, state):
    trainer = run_with_restart(
        lambda: StreamTrainer(spark, state, ["A"]), "weights", plain_landing
    )
    weights = {}
    for step, delivery in enumerate([1, 3, 10], start=1):
        rate, batch = 0.5 / step**2, [
            doc for doc in DOCUMENTS if doc.delivery == delivery
        ]
        prev_weights, weights = weights, {
            key: w * (1 - 2e-4 * rate) for key, w in weights.items()
        }
        for doc in batch:
            error = ("A" in doc.labels) - brute_force.probability(
                prev_weights, doc.text
            )
            for feature in brute_force.features(doc.text):
                weights[feature] = weights.get(feature, 0) + rate * error / len(batch)
    version, model = trainer.newest_model()
    assert version == 3
    assert_rows(model.weight_rows().drop("label"), weights.items())


def test_online_learner_evaluates_each_delivery_before_training(spark, landing, state):
    def create_learner():
        return OnlineLearner(spark, state, ["A", "B"], documents_per_epoch=3)

    learner = run_with_restart(create_learner, "measures", landing)
    first, second, third = learner.measures.read().orderBy("delivery").collect()
    assert tuple(first) == (1, 2, pytest.approx(math.log(0.5)), 0.0)
    # After the first delivery, the weight of "apple" is 0.25 for A and -0.25 for B.
    probabilities = [brute_force.sigmoid(margin) for margin in (0.25, -0.25, 0, 0)]
    assert tuple(second) == (
        3,
        2,
        pytest.approx(sum(map(math.log, probabilities)) / 4),
        0.5,
    )
    assert (
        third.delivery == 10 and third.mean_log_likelihood > first.mean_log_likelihood
    )
    assert len(learner.weights.versions()) == 3


def test_split_delivery_takes_one_step_and_rejects_late_files(
    spark, plain_landing, state
):
    learner = OnlineLearner(spark, state, ["A"])
    plain_landing.send(DOCUMENTS[0])
    learner.start(plain_landing.deliver(3)).awaitTermination()
    assert learner.weights.versions() == []
    learner.start(plain_landing.deliver(1)).awaitTermination()
    assert [version.tag for version in learner.weights.versions()] == [
        "delivery1",
        "delivery3",
    ]
    assert_rows(learner.measures.read().select("delivery", "n_docs"), [(1, 2), (3, 2)])
    with pytest.raises(StreamingQueryException, match="new files came for delivery 1"):
        learner.start(
            plain_landing.send(DOCUMENTS[0]._replace(line_id=50))
        ).awaitTermination()


@pytest.mark.parametrize("table", ["_epochs", "weights"])
def test_unnumbered_input_epochs_span_deliveries_and_restarts(
    spark, plain_landing, state, table
):
    def create_trainer():
        return SequentialTrainer(
            spark, state, ["A"], documents_per_epoch=5, method=OrderedSgd(3)
        )

    examples = [
        (brute_force.features(doc.text), "A" in doc.labels) for doc in DOCUMENTS
    ]
    weights = {feature: 0.0 for features, _ in examples for feature in features}
    for rate, blocks in ((0.5, [examples[:3], examples[3:5]]), (0.125, [examples[5:]])):
        results = [
            brute_force.sgd_pass(weights, block, rate, 1 - 2e-4 * rate)
            for block in blocks
        ]
        weights = {
            feature: sum(w[feature] for w in results) / len(results)
            for feature in weights
        }
    _, model = run_with_restart(create_trainer, table, plain_landing).newest_model()
    assert_rows(model.weight_rows().drop("label"), weights.items())


def test_backlog_persists_only_last_complete_epoch(spark, tmp_path):
    numbered_docs = [doc._replace(line_id=index) for index, doc in enumerate(DOCUMENTS)]
    lines_df = spark.createDataFrame(numbered_docs, DOCUMENT_SCHEMA)
    one_batch_trainer, two_batch_trainer = (
        SequentialTrainer(spark, f"{tmp_path}/{name}", ["A"], documents_per_epoch=2)
        for name in "ab"
    )
    one_batch_trainer.apply(lines_df, "all")
    two_batch_trainer.apply(lines_df.filter("line_id < 5"), "most")
    two_batch_trainer.apply(lines_df.filter("line_id = 5"), "rest")
    assert [version.tag for version in two_batch_trainer._epochs.versions()] == [
        "epoch2",
        "epoch3",
    ]
    assert_rows(
        two_batch_trainer.weights.read(),
        to_sorted_rows(one_batch_trainer.weights.read()),
    )


def test_generated_line_ids_are_stable_on_replay(
    spark, plain_landing, state, documents
):
    model = bayes.train(documents)
    labeller = run_with_restart(
        lambda: BayesLabeller(spark, state, model), "_n_lines", plain_landing
    )
    line_ids_df = labeller.predictions.read().select("line_id", "doc_id")
    assert_rows(line_ids_df, enumerate(doc.doc_id for doc in DOCUMENTS))


def test_serving_uses_latest_model_from_running_trainer(
    spark, landing, state, tmp_path
):
    requests = LandingZone(spark, tmp_path / "requests")
    trainer = StreamTrainer(spark, state, ["A"])
    labeller = LogisticLabeller(
        spark, f"{tmp_path}/served", StreamTrainer(spark, state, ["A"])
    )
    training_query = trainer.start(landing.stream, "100 milliseconds")
    try:
        labeller.start(requests.deliver(3)).awaitTermination()
        LandingZone(spark, tmp_path / "prepared").deliver(1)
        (tmp_path / "prepared").rename(tmp_path / "landing")
        training_query.processAllAvailable()
        labeller.start(requests.deliver(10)).awaitTermination()
    finally:
        training_query.stop()
    served_df = labeller.predictions.read().select(
        "line_id", "model_version", "predictions.label"
    )
    assert_rows(served_df, [(7, 0, []), (8, 0, []), (2, 1, []), (9, 1, ["A"])])


def test_phrase_list_includes_late_arriving_counts(spark, state, tmp_path):
    stop_words_df = spark.createDataFrame([("the",)], ["word"])
    sources = {
        f"{tmp_path}/unigrams": formats.unigram,
        f"{tmp_path}/bigrams": formats.bigram,
    }
    stream = union_ngram_streams(
        *(read_deliveries(spark, *source) for source in sources.items())
    )
    tracker, failing_tracker = (
        PhraseTracker(spark, state, stop_words_df, 1960) for _ in range(2)
    )

    write_text(
        tmp_path / "bigrams/delivery=1/a", "apple pie\t1960\t4", "the pie\t1960\t9"
    )
    tracker.start(stream).awaitTermination()
    assert tracker.phrases.read().isEmpty()

    write_text(
        tmp_path / "bigrams/delivery=2/a", "apple tree\t1970\t6", "apple  pie\t1960\t4"
    )
    write_text(tmp_path / "unigrams/delivery=2/a", "apple\t1960\t10", "tree\t1970\t6")
    with stopping_after_a_write_to(failing_tracker.unigrams):
        failing_tracker.start(stream).awaitTermination()
    tracker.start(stream).awaitTermination()

    batch_dfs = [formats.read_records(spark, *source) for source in sources.items()]
    counts = lists.filter_ngram_counts(*batch_dfs, stop_words_df)
    expected_df = lists.top_phrases_for_year(counts, 1960, Weights(), 50)
    assert expected_df.count() == 2
    assert_rows(tracker.phrases.read(), to_sorted_rows(expected_df))


@pytest.mark.parametrize(
    "plan",
    [
        incremental.current_word_counts,
        incremental.merged_bigram_totals,
        incremental.refreshed_ranking,
    ],
)
def test_reprocessing_deliveries_is_idempotent(spark, odd_tables, tmp_path, plan):
    initial_rows = to_sorted_rows(plan(spark, odd_tables, str(tmp_path)))
    initial_files = set(tmp_path.rglob("*"))
    assert_rows(plan(spark, odd_tables, str(tmp_path)), initial_rows)
    assert set(tmp_path.rglob("*")) == initial_files


@pytest.mark.parametrize(
    "plan", [incremental.current_word_counts, incremental.merged_bigram_totals]
)
def test_processed_deliveries_are_not_rewritten(
    spark, odd_tables, tmp_path, plan, monkeypatch
):
    plan(spark, odd_tables, str(tmp_path))
    captured_dfs = []
    monkeypatch.setattr(
        deliveries, "each_part", lambda df, _: captured_dfs.append(df) or []
    )
    plan(spark, odd_tables, str(tmp_path))
    assert captured_dfs[0].isEmpty()
