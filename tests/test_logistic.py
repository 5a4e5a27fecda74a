import math
import re

import pytest

from lexweave.operators.labels import dictionary_labels
from lexweave.operators.logistic.model import WEIGHTS_SCHEMA, LogisticModel
from lexweave.operators.logistic.training import (
    BatchGradient,
    OrderedSgd,
    Hyperparameters,
    ShuffledSgd,
    Trainer,
)
from lexweave.plans import storage
from tests import brute_force
from tests.brute_force import DOCUMENT_SCHEMA, Document
from tests.compare import assert_rows, to_sorted_rows

LABELS = ("Bird", "Unused", " misc", "Folk")


@pytest.fixture(scope="module")
def corpus(odd_tables):
    return brute_force.documents(odd_tables, "train_docs")


@pytest.fixture(scope="module")
def held_out(odd_tables):
    return brute_force.documents(odd_tables, "test_docs")


@pytest.fixture(scope="module")
def weights(corpus):
    return {label: brute_force.averaged_sgd(corpus, label) for label in LABELS}


@pytest.fixture
def model(spark, weights):
    rows = [
        (feature, [weights[label][feature] for label in LABELS])
        for feature in weights["Bird"]
    ]
    return LogisticModel(LABELS, 10**6, spark.createDataFrame(rows, WEIGHTS_SCHEMA))


def compute_rounded_margin(weights, document):
    return round(brute_force.margin(weights, document.text), 9)


def weight_rows(weights):
    return [
        (label, *pair)
        for label, label_weights in weights.items()
        for pair in label_weights.items()
    ]


@pytest.mark.parametrize(
    "line_ids, expected",
    [
        ((1, 2, 3), (0.421412, -0.050479, -0.252979)),
        ((1, 1000, 3), (0.221956, -0.0125, -0.125)),
    ],
    ids=["one block", "two blocks"],
)
def test_sgd_predicts_before_applying_lazy_weight_decay(spark, line_ids, expected):
    rows = map(Document, line_ids, "ABC", (["y"], [], ["y"]), ("a b", "b c", "a"))
    documents = spark.createDataFrame(list(rows), DOCUMENT_SCHEMA)
    trained_model = Trainer(
        documents, ["y"], OrderedSgd(), Hyperparameters(l2=0.1, epochs=1)
    ).train()
    assert_rows(
        trained_model.weight_rows(), zip("yyy", b"abc", expected), tolerance=1e-5
    )


def test_train_traced_returns_model_and_trace_from_same_run(spark):
    rows = map(Document, (1, 2, 3), "ABC", (["y"], [], ["y"]), ("a b", "b", ""))
    documents = spark.createDataFrame(list(rows), DOCUMENT_SCHEMA)
    model, trace = Trainer(
        documents, ["y"], OrderedSgd(), Hyperparameters(l2=0, epochs=1)
    ).train_traced()
    p = brute_force.sigmoid(0.25)
    assert_rows(model.weights, [(97, [0.25]), (98, [0.25 - p / 2])])
    assert_rows(
        trace, [(1, math.log(0.5 * (1 - p) * 0.5), math.hypot(0.25, 0.25 - p / 2))]
    )


def test_batch_gradient_matches_sgd_with_one_document_per_block(spark, corpus):
    documents = spark.createDataFrame(corpus, DOCUMENT_SCHEMA)
    trained_model = Trainer(
        documents, ["Folk"], BatchGradient(), Hyperparameters(epochs=3)
    ).train()
    expected = brute_force.averaged_sgd(corpus, "Folk", epochs=3, block_size=1)
    assert_rows(trained_model.weight_rows(), weight_rows({"Folk": expected}))


def test_shuffled_sgd_depends_on_seed_but_not_partitioning(spark, corpus):
    def train(seed, n_partitions):
        documents = spark.createDataFrame(corpus, DOCUMENT_SCHEMA).repartition(
            n_partitions
        )
        trainer = Trainer(
            documents, ["Folk"], ShuffledSgd(seed=seed), Hyperparameters(epochs=2)
        )
        return to_sorted_rows(trainer.train().weights)

    assert train(0, 1) == train(0, 5) != train(1, 5)


def test_corpus_without_tokens_produces_no_weights(spark):
    documents = spark.createDataFrame([Document(1, "A", ["y"], "!")], DOCUMENT_SCHEMA)
    trainer = Trainer(documents, ["y"], OrderedSgd(), Hyperparameters(epochs=1))
    assert trainer.train().weights.isEmpty()
    assert_rows(trainer.trace(), [(0, math.log(0.5)), (1, math.log(0.5))])


@pytest.mark.parametrize(
    "wrong", [{"l2": 1.01}, {"l2": -0.1}, {"n_buckets": 0}, {"epochs": 0}]
)
def test_invalid_hyperparameters_are_rejected(wrong):
    with pytest.raises(ValueError):
        Hyperparameters(**wrong)


def test_large_label_dictionary_is_trained_in_chunks(spark):
    labels = dictionary_labels(
        spark.range(2001).selectExpr("id label_id", "string(id) label")
    )
    documents = spark.createDataFrame(
        [Document(1, "A", ["7", "2000"], "a")], DOCUMENT_SCHEMA
    )
    model = Trainer(
        documents.coalesce(1).cache(), labels, OrderedSgd(), Hyperparameters(epochs=1)
    ).train()
    assert_rows(
        model.predict(documents, ["line_id"]).select("predictions.label"),
        [(["7", "2000"],)],
    )


def test_exported_lines_contain_labels_above_probability_threshold(
    spark, odd_tables, weights, held_out
):
    def round_probabilities(line):
        return re.sub(r"0\.\d+", lambda match: f"{float(match[0]):.9f}", line)

    expected = []
    for document in held_out:
        probabilities = [
            brute_force.probability(weights[label], document.text) for label in LABELS
        ]
        pairs = [
            f"{label}\t{p:.9f}" for label, p in zip(LABELS, probabilities) if p > 0.5
        ]
        expected.append(f"{document.doc_id}\t{','.join(pairs)}")
    lines = storage.exported_labels(spark, odd_tables).collect()
    assert sorted(round_probabilities(row.line) for row in lines) == sorted(expected)
