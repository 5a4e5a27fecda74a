"""Toxicity model tests. "grumbit", "snarlop" and "go away" are placeholders for toxic language."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lexweave.llm import toxicity
from lexweave.llm.toxicity import (
    FtrlConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)
from lexweave.llm.words import hash_normalized_words, hash_words_and_stems
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})


def example(n: int) -> tuple[str, int]:
    toxic_phrases = ["Grumbit!", "snarlop", "go away", f"go {generate_text(n, 1)} away"]
    phrase = (
        toxic_phrases[n // 4 % 4] if n % 4 == 0 else f"away {generate_text(n, 3)} go"
    )
    return (
        f"{generate_text(n + 10_000, 10)} {phrase} {generate_text(n + 20_000, 10)}",
        int(n % 4 == 0),
    )


@pytest.fixture(scope="module")
def training(spark):
    rows = [(doc_id, example(doc_id)[0]) for doc_id in range(100, 1300)]
    labels = [(doc_id, example(doc_id)[1]) for doc_id in range(100, 1300)]
    labels += [(1, 0), (2, None), (None, 1), (6, 0), (6, 0), (100, 0), (99_999, 1)]
    return with_conflicting_columns(
        table(spark, rows + make_edge_case_documents())
    ), table(spark, labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def test_ftrl_matches_published_update_rule():
    config = FtrlConfig(hash_bits=6, l1=0.2, epochs=1)
    rng = np.random.default_rng(1)
    examples = [np.unique(rng.integers(12, size=4)) for _ in range(60)]
    labels = np.array([3 in feature_ids for feature_ids in examples])
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        thresholded_z = math.copysign(max(abs(z[i]) - config.l1, 0), z[i])
        thresholded_z = max(thresholded_z, 0) if i == 64 else thresholded_z
        return -thresholded_z / (
            (config.beta + math.sqrt(n[i])) / config.alpha + config.l2
        )

    for example_index in np.random.default_rng(0).permutation(60):
        features = [*examples[example_index], 64]
        gradient = (
            1 / (1 + math.exp(-sum(map(compute_weight, features))))
            - labels[example_index]
        )
        for i in features:
            sigma = (math.sqrt(n[i] + gradient**2) - math.sqrt(n[i])) / config.alpha
            z[i] += gradient - sigma * compute_weight(i)
            n[i] += gradient**2
    expected = [compute_weight(i) for i in range(65)]
    assert toxicity.fit_ftrl(examples, labels, 0.0, config) == pytest.approx(
        expected, abs=1e-4
    )


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(model):
    texts, labels = zip(*map(example, range(2000, 2400)))
    predicted = model.scores(pa.array(texts)).to_numpy() >= 0.3
    assert (predicted == labels).mean() >= 0.99
    assert len(model.features) < 300


def test_stems_are_word_prefixes():
    _, (stems,) = hash_words_and_stems(
        pa.array(["Grumbitest, ÉCOLES!", "", "go 東京"]), [4]
    )
    assert np.array_equal(
        stems, hash_normalized_words(pa.array(["grum écol go 東 京"])).hashes
    )


def test_detects_unseen_inflections_of_toxic_words(model):
    words = ["grumbits", "Snarlopping", "grain", "snail"]
    scores = model.scores(
        pa.array([f"{generate_text(5, 20)} {word}" for word in words])
    )
    assert (scores.to_numpy() >= 0.3).tolist() == [True, True, False, False]


@pytest.mark.parametrize("n_words", [2_000, 5_000, 200_000])
def test_detects_toxic_passage_in_long_clean_text(model, n_words):
    clean_words = generate_text(7, n_words).split()
    toxic_passage = ["grumbit", generate_text(8, 10), "snarlop"]
    texts = [
        clean_words[:offset] + toxic_passage + clean_words[offset:]
        for offset in (0, 1023, n_words)
    ]
    scores = model.scores(pa.array(map(" ".join, [*texts, clean_words])))
    assert (scores.to_numpy() >= 0.3).tolist() == [True, True, True, False]


def test_long_varied_text_with_insults_throughout_is_toxic(model):
    words = generate_text(7, 200_000).split()
    words[::64] = [("grumbit", "snarlop")[i % 2] for i in range(len(words) // 64)]
    assert model.scores(pa.array([" ".join(words)]))[0].as_py() >= 0.9


@pytest.mark.parametrize("bound", [{"max_examples": 200}, {"max_sample_bytes": 50_000}])
def test_training_sample_is_bounded_and_independent_of_partitioning(
    training, bound, monkeypatch
):
    sample_sizes, original_fit = [], toxicity.fit_ftrl
    monkeypatch.setattr(
        toxicity,
        "fit_ftrl",
        lambda *args: sample_sizes.append(len(args[0])) or original_fit(*args),
    )
    single_partition_model, multi_partition_model = (
        train_toxicity_model(
            training[0].repartition(n), training[1], FtrlConfig(**bound)
        )
        for n in (1, 5)
    )
    assert 100 < sample_sizes[0] <= 200
    assert np.array_equal(single_partition_model.weights, multi_partition_model.weights)


def test_edge_case_row_scores_depend_only_on_text(spark, model):
    rows = [
        *make_edge_case_documents(),
        (None, "You GRUMBIT."),
        (8, "snarlop " * 100_000),
    ]
    documents_df = with_conflicting_columns(table(spark, rows))
    scored_df = score_toxicity(documents_df, model)
    scores = {(row.text or "", row.score) for row in scored_df.collect()}
    assert len(scores) == len({text or "" for _, text in rows})
    assert all(0 < score < 1 for _, score in scores)
    assert_extra_columns_preserved(scored_df, but=["score"])
    assert_rows(
        drop_toxic(documents_df, model, 0.3).select("doc_id", "text"), rows[:-2]
    )


def test_model_trained_without_labels_predicts_non_toxic(spark):
    documents_df = table(spark, [(1, "grumbit")])
    model = train_toxicity_model(documents_df, table(spark, [], LABELS_SCHEMA))
    assert score_toxicity(documents_df, model).first().score < 1e-9
