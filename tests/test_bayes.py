import math
import random
from collections import defaultdict

import pytest
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import Vectors

from lexweave.operators import vocabulary
from lexweave.operators.bayes import evaluation, model
from lexweave.operators.bayes.events import count_events
from lexweave.operators.bayes.scoring import BayesScorer
from lexweave.plans import bayes, bayes_sql, text
from tests import brute_force
from tests.compare import assert_matches_sql, assert_rows
from tests.samples import write_tables

TRAIN_DOCS = [
    ("A", "apple apple pie"),
    ("A", "apple tree"),
    ("B", "apple tree"),
    ("B", "war war"),
    ("B", "tree war"),
]
TEST_DOCS = [
    ("A", "apple pie"),
    ("AB", "war war"),
    ("A", "tree unseen"),
    ("B", "unseen"),
]


def corpus(spark, rows):
    documents = [(list(labels), doc_text) for labels, doc_text in rows]
    return spark.createDataFrame(documents, "labels array<string>, text string")


def test_scores_and_predictions_match_known_values(spark):
    scorer = BayesScorer(model.train(corpus(spark, TRAIN_DOCS)))
    texts = ("apple pie", "war war", "tree unseen")
    test_docs = corpus(spark, [("", doc_text) for doc_text in (*texts, "unseen")])
    top_scores = list(zip(texts, "ABB", (-3.162305, -2.392197, -1.763589)))
    other_scores = list(zip(texts, "BAA", (-4.471639, -5.241747, -2.351375)))
    assert_rows(
        scorer.scores(test_docs, ["text"]), top_scores + other_scores, tolerance=1e-6
    )
    assert_rows(scorer.predict(test_docs, ["text"]), top_scores, tolerance=1e-6)


def pages(spark, rows):
    documents = [
        (n, str(n), list(labels), doc_text, 1)
        for n, (labels, doc_text) in enumerate(rows)
    ]
    return spark.createDataFrame(documents, brute_force.DOCUMENT_SCHEMA)


def test_accuracy_and_confusion_matrix_match_known_values(spark):
    test_docs = pages(spark, TEST_DOCS)
    predictions = BayesScorer(model.train(corpus(spark, TRAIN_DOCS))).predict(
        test_docs, ["doc_id"]
    )
    assert_rows(evaluation.accuracy(test_docs, predictions), [(4, 3, 2, 0.5)])
    expected = [
        ("A", "A", 1, 1 / 3),
        ("A", "B", 2, 2 / 3),
        ("B", "B", 1, 0.5),
        ("B", None, 1, 0.5),
    ]
    assert_rows(evaluation.confusion_matrix(test_docs, predictions), expected)


def test_top_discriminative_words_match_known_values(spark):
    # After smoothing over 4 words, A has 9 tokens and B has 10. "apple" ties with "pie" and sorts first.
    top_words = model.top_discriminative_words(
        model.count_words(corpus(spark, TRAIN_DOCS)), 1
    )
    apple_score = math.log((4 / 9) / (2 / 10))
    war_score = math.log((4 / 10) / (1 / 9))
    assert_rows(
        top_words, [("A", 1, "apple", 3, apple_score), ("B", 1, "war", 3, war_score)]
    )


def test_cross_validation_matches_known_values(spark):
    # Both folds classify "apple" correctly and misclassify "tree". "war" is out of vocabulary.
    rows = [("A", "apple"), ("A", "apple"), ("A", "tree"), ("B", "tree"), ("B", "war")]
    assert_rows(
        evaluation.cross_validate(pages(spark, rows), 2),
        [(0, 3, 1, 1 / 3), (1, 2, 1, 0.5)],
    )


def test_pruning_report_matches_known_values(spark):
    report = evaluation.pruning_report(
        pages(spark, TRAIN_DOCS), pages(spark, TEST_DOCS), [1, 2, 4, 5]
    )
    expected = [
        (1, 4, 6, 2, 0.5),
        (2, 3, 5, 2, 0.5),
        (4, 1, 2, 0, 0.0),
        (5, 0, 0, 0, 0.0),
    ]
    assert_rows(report, expected)


def test_single_label_scores_match_mllib(spark):
    def vectorize(doc_text):
        return Vectors.dense(
            [doc_text.split().count(word) for word in "apple pie tree war".split()]
        )

    examples = [
        (float(label == "B"), vectorize(doc_text)) for label, doc_text in TRAIN_DOCS
    ]
    mllib_model = NaiveBayes(smoothing=1).fit(
        spark.createDataFrame(examples, ["label", "features"])
    )
    expected = mllib_model.predictRaw(vectorize("pie war war")).toArray().tolist()

    scorer = BayesScorer(model.train(corpus(spark, TRAIN_DOCS)))
    assert_rows(
        scorer.scores(corpus(spark, [("", "pie war war")]), []), zip("AB", expected)
    )


def test_predict_breaks_ties_by_smallest_label(spark):
    documents = corpus(spark, [("b", "x"), ("B", "x"), ("a", "x")])
    assert (
        BayesScorer(model.train(documents)).predict(documents, ["text"]).first().label
        == "B"
    )


def test_scoring_many_labels_in_chunks_matches_sql(spark, tmp_path, at_both_sizes):
    rng = random.Random(3)

    def make_documents(n_docs):
        return [
            (
                n,
                f"page{n % 40}",
                f"L{n % 150}",
                f"w{rng.randrange(60)} w{rng.randrange(300)}",
                1,
            )
            for n in range(n_docs)
        ]

    data_dir = write_tables(
        tmp_path, {"train_docs": make_documents(220), "test_docs": make_documents(50)}
    )
    assert_matches_sql(
        bayes.label_scores(spark, data_dir), bayes_sql.LABEL_SCORES, data_dir
    )
    assert_matches_sql(
        bayes.page_predictions(spark, data_dir), bayes_sql.PAGE_PREDICTIONS, data_dir
    )


def test_words_are_counted_for_each_document_label(spark):
    expected = {"Y=A": 1, "Y=B": 1, "Y=*": 2}
    expected |= {f"Y={label},W={word}": 2 for label in "AB" for word in "x*"}
    assert_rows(count_events(corpus(spark, [("AB", "x x")])), expected.items())


def test_totals_exist_without_labels_or_tokens(spark):
    assert_rows(count_events(corpus(spark, [("", "x")])), [("Y=*", 0)])
    assert_rows(count_events(corpus(spark, [("*", "!")])), [("Y=*", 2), ("Y=*,W=*", 0)])


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables", "empty_tables"])
def test_vocabulary_estimates_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    vocab_by_label = defaultdict(set, {None: set()})
    for document in brute_force.documents(data_dir, "train_docs"):
        for label in document.labels and [*document.labels, None]:
            vocab_by_label[label].update(brute_force.tokens(document.text))
    exact_sizes = {label: len(words) for label, words in vocab_by_label.items()}
    estimates = dict(text.vocabulary_estimates(spark, data_dir).collect())
    assert estimates == pytest.approx(exact_sizes, rel=0.05)


def test_hash_collisions_count_distinct_words(spark):
    report = vocabulary.hash_collisions(
        corpus(spark, [("", "Aa BB Aa hello")]), [1, 10**6]
    )
    assert_rows(report, [(1, 3, 1, 3, 3), (10**6, 3, 2, 2, 2)])
