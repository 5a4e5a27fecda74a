"""Check that logistic model weights are never broadcast and training plans stay constant in size."""

import os
import re

import numpy as np
import pytest

from lexweave.operators.logistic import training
from lexweave.operators.logistic.model import LogisticModel
from lexweave.session import BROADCAST_BYTES, settings_changed
from tests.brute_force import DOCUMENT_SCHEMA, Document
from tests.compare import assert_rows, get_executed_plan, capture_checkpoint_plans


@pytest.fixture
def documents(spark):
    rows = map(Document, (1, 2, 3), "ABC", (["y"], [], ["y"]), ("a b", "b c", ""))
    return spark.createDataFrame(list(rows), DOCUMENT_SCHEMA)


@pytest.fixture
def plans(documents, monkeypatch):
    return capture_checkpoint_plans(monkeypatch, documents)


def make_trainer(documents, method):
    return training.Trainer(
        documents, ["y"], method, training.Hyperparameters(epochs=2)
    )


def assert_no_broadcast(plans):
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_ordered_sgd_does_not_broadcast_model(documents, plans):
    make_trainer(documents, training.OrderedSgd()).train()
    assert_no_broadcast(plans)


def test_shuffled_sgd_does_not_broadcast_model(documents, plans):
    make_trainer(documents, training.ShuffledSgd()).train()
    assert_no_broadcast(plans)


def test_likelihood_trace_does_not_broadcast_model(documents, plans):
    make_trainer(documents, training.BatchGradient()).trace()
    assert_no_broadcast(plans)


def test_train_traced_does_not_broadcast_model(documents, plans):
    make_trainer(documents, training.OrderedSgd()).train_traced()
    assert_no_broadcast(plans)


def test_incremental_sgd_update_does_not_broadcast_model(documents, plans):
    trainer = make_trainer(documents, training.OrderedSgd())
    trainer.update(trainer.train().weights, epoch=3)
    assert_no_broadcast(plans)


def test_regularization_sweep_does_not_broadcast_models(documents, plans):
    make_trainer(documents, training.ShuffledSgd()).train_each([0.01, 1.0])
    assert_no_broadcast(plans)


def test_batch_gradient_does_not_broadcast_model(documents, plans):
    make_trainer(documents, training.BatchGradient()).train()
    assert_no_broadcast(plans)


def test_scoring_does_not_broadcast_model_near_broadcast_threshold(spark, documents):
    weights = spark.range(99).selectExpr(
        "int(id) AS feature", "array(double(id), 1D) AS weights"
    )
    with settings_changed(spark, {BROADCAST_BYTES: "10000"}):
        margins = LogisticModel("yz", 10**6, weights).margins(documents, ["line_id"])
    assert_no_broadcast([get_executed_plan(margins)])
    assert_rows(margins, [(1, [195.0, 2.0]), (2, [98.0, 1.0]), (3, [0.0, 0.0])])


def test_prequential_evaluation_does_not_broadcast_model(documents, plans):
    trainer = make_trainer(documents, training.ShuffledSgd())
    trainer.update(trainer.train().weights, epoch=3, test_first=True)
    assert_no_broadcast(plans)


def test_incremental_batch_gradient_update_does_not_broadcast_model(documents, plans):
    trainer = make_trainer(documents, training.BatchGradient())
    trainer.update(trainer.train().weights, epoch=3)
    assert_no_broadcast(plans)


def get_normalized_epoch_plans(plans, train_fn):
    """Call ``train_fn`` and return its per-epoch plans with UUIDs and numbers stripped."""
    plans.clear()
    train_fn()
    return [
        re.sub(r"[0-9a-f-]{36}|\d+", "", plan)
        for plan in plans
        if "log_likelihood" in plan
    ]


def test_plans_are_independent_of_regularization_sweep_size(documents, plans):
    trainer = make_trainer(documents, training.ShuffledSgd())
    baseline_plans = get_normalized_epoch_plans(
        plans, lambda: trainer.train_each([0.01])
    )
    assert baseline_plans and baseline_plans == get_normalized_epoch_plans(
        plans, lambda: trainer.train_each([0.01, 0.1, 1.0])
    )


def assert_plans_independent_of_label_count(plans, documents, method, train_fn):
    def get_plans_for_labels(labels):
        trainer = training.Trainer(
            documents, labels, method, training.Hyperparameters(epochs=2)
        )
        return get_normalized_epoch_plans(plans, lambda: train_fn(trainer))

    baseline_plans = get_plans_for_labels("y")
    assert baseline_plans and baseline_plans == get_plans_for_labels("uvwxyz")


def test_train_traced_plans_are_independent_of_label_count(documents, plans):
    method = training.OrderedSgd()
    train_fn = training.Trainer.train_traced
    assert_plans_independent_of_label_count(plans, documents, method, train_fn)


def test_ordered_sgd_plans_are_independent_of_label_count(documents, plans):
    assert_plans_independent_of_label_count(
        plans, documents, training.OrderedSgd(), training.Trainer.train
    )


def test_shuffled_sgd_plans_are_independent_of_label_count(documents, plans):
    assert_plans_independent_of_label_count(
        plans, documents, training.ShuffledSgd(), training.Trainer.train
    )


def test_likelihood_trace_plans_are_independent_of_label_count(documents, plans):
    assert_plans_independent_of_label_count(
        plans, documents, training.BatchGradient(), training.Trainer.trace
    )


def test_batch_gradient_plans_are_independent_of_label_count(documents, plans):
    assert_plans_independent_of_label_count(
        plans, documents, training.BatchGradient(), training.Trainer.train
    )
