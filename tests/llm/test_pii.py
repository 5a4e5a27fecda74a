"""PII detection tests. All addresses and numbers are synthetic."""

import re
from dataclasses import replace
from itertools import pairwise, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lexweave.llm import pii
from lexweave.llm.pii_examples import bootstrap_spans, synthesize_example, train_tagger
from lexweave.llm.spans import masked_text, match_patterns
from lexweave.llm.tagger import STRIDE, Tagger, viterbi
from lexweave.llm.tagger_training import TrainingConfig, loss_and_gradients, init_tagger
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    "a",
    "_",
    "@",
    "b.c",
    ".",
    "1",
    "25.",
    "256.",
    "007.",
    "+",
    " ",
    "-",
    "(",
    "é",
    "4111",
    "1111",
]


@pytest.fixture(scope="module")
def tagger(spark):
    rows = [
        *make_edge_case_documents(),
        *((doc_id, generate_text(doc_id, 60)) for doc_id in range(10, 400)),
    ]
    return train_tagger(bootstrap_spans(with_conflicting_columns(table(spark, rows))))


def is_luhn_valid(digits):
    doubled = "".join(
        str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_patterns_match_reference_regexes(text):
    text += " 4111 1111-1111 1111 +1 (202) 555-0100 1.2.3.4.5 a@b.c_d@e.f"
    reference_patterns = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda *_: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, _: max(map(int, value.split("."))) < 256,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda _, digits: 13 < len(digits) < 20 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda _, digits: 9 < len(digits) < 16,
        ),
    }
    expected = [
        (kind, *match.span(), True)
        for kind, (regex, is_valid) in reference_patterns.items()
        for match in re.finditer(regex, text)
        if is_valid(match[0], re.sub(r"\D", "", match[0]))
    ]
    assert match_patterns(pa.array([text]), pii.PATTERNS) == [expected]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = init_tagger(["one"], TrainingConfig(n_embedding=3, n_hidden=2), rng)
    model = Tagger(
        model.kinds, *(param.astype(np.float64) for param in model.parameters)
    )
    windows = rng.integers(4, size=(5, 2))
    tags = np.array([[0, 1, 2, 2, 0], [2, 0, 0, 1, 1]]).T
    for parameter, gradient in zip(
        model.parameters, loss_and_gradients(model, windows, tags)[1]
    ):
        for index in list(np.ndindex(parameter.shape))[:100]:
            losses = []
            for delta in (1e-5, -2e-5, 1e-5):
                parameter[index] += delta
                losses.append(loss_and_gradients(model, windows, tags)[0])
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-5, abs=1e-6
            )


def test_viterbi_matches_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 5, 1, 4])
    scores = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))

    def find_best_path(emissions):
        def score_path(tags):
            return emissions[range(len(tags)), tags].sum() + sum(
                transitions[tag_pair] for tag_pair in pairwise([0, *tags, 0])
            )

        return max(product(range(3), repeat=len(emissions)), key=score_path)

    expected = [
        tag
        for emissions in np.split(scores, lengths.cumsum()[:-1])
        for tag in find_best_path(emissions)
    ]
    assert viterbi(scores, lengths, transitions).tolist() == expected


def test_held_out_spans_are_tagged_with_high_precision_and_recall(tagger):
    texts, spans = zip(
        *(
            synthesize_example(generate_text(seed, 80), Random(seed))
            for seed in range(5000, 5400)
        )
    )
    actual, expected = (
        {
            (row_index, *span[:3])
            for row_index, row_spans in enumerate(spans_by_row)
            for span in row_spans
        }
        for spans_by_row in (tagger.find_spans(texts), spans)
    )
    assert len(actual & expected) >= 0.95 * max(len(actual), len(expected))


def test_skipping_non_entity_text_does_not_change_spans(tagger, monkeypatch):
    texts = [
        synthesize_example(generate_text(seed, 80), Random(seed))[0]
        for seed in range(50)
    ]
    low_confidence_tagger = replace(tagger, readout=tagger.readout / 3)
    spans_with_skipping = [
        model.find_spans(texts) for model in (tagger, low_confidence_tagger)
    ]
    monkeypatch.setattr(Tagger, "_may_be_inside", lambda _, margins: margins > -np.inf)
    assert spans_with_skipping == [
        model.find_spans(texts) for model in (tagger, low_confidence_tagger)
    ]


def test_spans_are_not_split_at_window_boundaries(tagger):
    email = "mira.lund [at] example [dot] org"
    starts = range(STRIDE - 40, STRIDE + 5)
    texts = [
        f"{generate_text(1, 60)[: start - 1]} {email} {generate_text(2, 9)}"
        for start in starts
    ]
    assert tagger.find_spans(texts) == [
        [("email", start, start + len(email), False)] for start in starts
    ]


def test_edge_case_rows_are_scanned_without_truncation(spark, tagger):
    filler = f"{'a' * 300_000} {'7' * 5_000}.1.1.1"
    rows = [
        (8, f"{filler} to a.b@example.com or (202) 555-0143 here"),
        (
            None,
            "🙂 from 192[.]0[.]2[.]44 by 4111 1111 1111 1111 not 4111 1111 1111 1112 on 2021-03-04",
        ),
    ]
    result_df = pii.find_personal_data(
        with_conflicting_columns(table(spark, make_edge_case_documents() + rows)),
        tagger,
    )
    assert_rows(
        result_df.select("doc_id", masked_text("spans")),
        [
            *((doc_id, text or "") for doc_id, text in make_edge_case_documents()),
            (8, f"{filler} to [EMAIL] or [PHONE] here"),
            (None, "🙂 from [IP] by [CARD] not 4111 1111 1111 1112 on 2021-03-04"),
        ],
    )
    assert_extra_columns_preserved(result_df, but=["spans"])


def test_tagger_learns_new_entity_type_from_labelled_spans(spark):
    rows = [
        (
            f"{generate_text(i, 5)} ID-{i:03}X {generate_text(-i, 5)}",
            len(generate_text(i, 5)) + 1,
        )
        for i in range(200)
    ]
    labelled_df = spark.createDataFrame(
        [(text, [("badge", start, start + 7)]) for text, start in rows]
        + [(None, None)],
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )
    badge_tagger = train_tagger(labelled_df, ["badge"], TrainingConfig(steps=80))
    assert badge_tagger.find_spans(["anbe ID-987X cido", ""]) == [
        [("badge", 5, 12, False)],
        [],
    ]
