"""Secret scanning tests. All credentials are synthetic."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lexweave.llm.secret_scan import (
    CLASSES,
    AllowList,
    find_secrets,
    scan_texts,
    sliding_entropy,
)
from lexweave.llm.spans import masked_text
from tests.compare import assert_rows
from tests.llm.corpus import (
    assert_extra_columns_preserved,
    make_edge_case_documents,
    table,
    with_conflicting_columns,
)

FAKE_SECRET = "q7Zr2LmX9vKc4TnB8wYd3HsP"
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)({SECRET_NAME_PATTERN})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
FRAGMENTS = [
    "Token",
    "api_KEY",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "é",
    "AKIA",
    "B7C2",
    "0a1b2c3d" * 2,
]


def find_secret_spans(text: str, allowed: AllowList = AllowList()) -> list[tuple]:
    (spans,) = scan_texts(pa.array([text]), CLASSES, allowed).to_pylist()
    return [(span["kind"], span["start"], span["end"]) for span in spans]


@given(
    st.binary(max_size=80) | st.text("ab", max_size=80).map(str.encode),
    st.integers(2, 24),
)
def test_sliding_entropy_matches_brute_force(data, window_size):
    window_counts = [
        Counter(data[start : start + window_size])
        for start in range(len(data) - window_size + 1)
    ]
    expected = [
        -sum(n / window_size * math.log2(n / window_size) for n in counts.values())
        for counts in window_counts
    ]
    assert sliding_entropy(np.frombuffer(data, np.uint8), window_size) == pytest.approx(
        expected, abs=1e-6
    )


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join))
def test_known_patterns_match_reference_regexes(text):
    reference_patterns = [
        ("assign", ASSIGNMENT_PATTERN, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    expected = [
        (kind, *match.span())
        for kind, regex, group, min_length in reference_patterns
        for match in re.finditer(regex, text)
        if len(match[group]) >= min_length
    ]
    actual = [span for span in find_secret_spans(text) if span[0] != "entropy"]
    assert actual == sorted(expected, key=lambda span: span[1])


@pytest.mark.parametrize(
    "alphabet",
    [
        "0123456789ABCDEF",
        string.ascii_lowercase + string.digits,
        string.ascii_letters + "0123456789+/",
    ],
)
def test_detects_random_keys_of_each_character_class(alphabet):
    keys = ["".join(random.Random(seed).choices(alphabet, k=40)) for seed in range(200)]
    assert (
        sum(find_secret_spans(f"🙂 see {key}.") == [("entropy", 6, 46)] for key in keys)
        >= 198
    )


@pytest.mark.parametrize("marks", ["+/", "-_"])
@pytest.mark.parametrize("length", range(20, 32))
def test_detects_short_base64_keys(marks, length):
    alphabet = string.ascii_letters + string.digits + marks
    keys = [
        "".join(random.Random(seed).choices(alphabet, k=length)) for seed in range(2000)
    ]
    spans_by_row = scan_texts(
        pa.array([f"see {key}." for key in keys]), CLASSES, AllowList()
    ).to_pylist()
    offsets = [
        [(span["start"], span["end"]) for span in spans] for spans in spans_by_row
    ]
    assert offsets.count([(4, 4 + length)]) >= 0.98 * len(keys)


@pytest.mark.parametrize(
    "harmless",
    [
        "thequickbrownfoxjumpsoverthelazydog",
        "AbstractSingletonProxyFactoryBean2",
        "/usr/local/share/doc/python3-numpy/changelog_2024",
        "is_saved_by_python_writer",
        "BINARY_OP_MULTIPLY_FLOAT",
        "3f2b8c1e-9d4a-4e7b-a6c5-0f1d2e3c4b5a",
        f"sha384-{FAKE_SECRET}",
        f"data:image/png;base64,{FAKE_SECRET}",
        "commit 9233A8ECF7C5B09FE5949719B6B82BC439E9329B",
        string.ascii_letters,
        "a1" * 15,
    ],
)
def test_harmless_strings_are_not_flagged(harmless):
    assert find_secret_spans(f"see {harmless} here") == []


def test_allow_list_suppresses_entropy_matches_but_not_known_patterns():
    allowed = AllowList(values=frozenset([FAKE_SECRET]))
    assert (
        find_secret_spans(FAKE_SECRET) == [("entropy", 0, 24)]
        and find_secret_spans(FAKE_SECRET, allowed) == []
    )
    assert (
        find_secret_spans(f"token={FAKE_SECRET}")
        == find_secret_spans(f"token={FAKE_SECRET}", allowed)
        == [("assign", 0, 30)]
    )


def test_edge_case_rows_are_scanned_without_truncation(spark):
    filler = "x" * 2_000_000
    rows = [
        *make_edge_case_documents(),
        (8, f"{filler} {FAKE_SECRET}"),
        (None, f'secret = "{"0a1b2c3d" * 4}" é'),
    ]
    result_df = find_secrets(with_conflicting_columns(table(spark, rows)))
    assert_rows(
        result_df.select("doc_id", masked_text("spans")),
        [
            *((doc_id, text or "") for doc_id, text in rows[:-2]),
            (8, f"{filler} [ENTROPY]"),
            (None, '[ASSIGN]" é'),
        ],
    )
    assert_extra_columns_preserved(result_df, but=["spans"])
