import os
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lexweave.llm import tokens
from lexweave.llm.packing import assemble_sequences, pack_pieces, pack_with_ids
from lexweave.llm.packing_plan import (
    exact_fit_combinations,
    nonnegative_least_squares,
    plan_slots,
)
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
)


def get_tokenizer_path(name: str = "word_bpe_49k") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path())


@given(st.lists(st.text() | st.text("aJ \n.'sΣİ̌́\x01\x1c\x85 <|>1"), min_size=1))
def test_encoding_by_word_equals_encoding_whole_texts(tokenizer, texts):
    encoder = tokens.WordEncoder(tokenizer)
    encoder.encode(pa.array(texts[:1]))
    token_ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        encoded.tolist() for encoded in np.split(token_ids, offsets[1:-1])
    ] == expected


def test_encoding_is_correct_after_full_cache_resets(tokenizer, monkeypatch):
    monkeypatch.setattr(tokens, "MEMO_BYTES", 100)
    encoder = tokens.WordEncoder(tokenizer)
    for text in (generate_text(1, 50), generate_text(1, 80), generate_text(2, 50)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


def test_word_encoder_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        tokens.WordEncoder(Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k")))


def test_exact_fit_combinations_match_brute_force():
    is_present = np.arange(13) % 5 != 0
    lengths = [*np.flatnonzero(is_present)[::-1], 0]
    expected = [
        combo for combo in combinations_with_replacement(lengths, 3) if sum(combo) == 12
    ]
    assert sorted(map(tuple, exact_fit_combinations(is_present, 3))) == sorted(expected)


@pytest.mark.parametrize("seed", range(5))
def test_least_squares_converges_to_optimum(seed):
    demand = np.random.default_rng(seed).integers(0, 500, 33)
    weights = np.linspace(0, 1, 33)
    combinations = exact_fit_combinations(demand > 0, 3)
    counts = nonnegative_least_squares(combinations, demand, weights)
    matrix = (
        np.array([np.bincount(combo, minlength=33) for combo in combinations]) * weights
    )
    neg_gradient = matrix @ (demand * weights - counts @ matrix)
    assert counts.min() >= 0 and np.count_nonzero(counts) <= 32
    assert neg_gradient.max() < 1e-3 and np.abs(neg_gradient[counts > 0]).max() < 1e-3


def test_least_squares_outperforms_greedy_packing():
    histogram = np.bincount([4] * 600 + [3] * 1200, minlength=11)
    slots = plan_slots(histogram, n_classes=10, depth=3)
    assert max(slot.first_sequence + slot.n_sequences for slot in slots) == 600


@given(
    st.lists(st.integers(0, 12), min_size=1, max_size=40),
    st.integers(1, 40),
    st.integers(1, 4),
)
def test_slots_hold_every_piece_without_gaps(counts, n_classes, depth):
    assigned_counts = Counter()
    sequence_lengths = defaultdict(int)
    for slot in plan_slots(np.array([0, *counts]), n_classes, depth):
        assigned_counts[slot.length] += slot.n_sequences * slot.repeats
        for sequence_id in range(
            slot.first_sequence, slot.first_sequence + slot.n_sequences
        ):
            assert sequence_lengths[sequence_id] == slot.offset
            sequence_lengths[sequence_id] += slot.length * slot.repeats
    assert assigned_counts == Counter(dict(enumerate(counts, 1)))
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert all(length <= len(counts) for length in sequence_lengths.values())


@pytest.mark.parametrize(
    ("name", "by_word", "pack"),
    [("word_bpe_49k", True, pack_with_ids), ("byte_bpe_50k", False, pack_pieces)],
)
def test_packs_every_token_of_edge_case_rows_exactly_once(spark, name, by_word, pack):
    rows = make_edge_case_documents() + [
        (i, generate_text(i % 150, 5 + i % 150)) for i in range(100, 500)
    ]
    documents_df = with_conflicting_columns(table(spark, rows))
    pieces_df = tokens.tokenize_into_pieces(
        documents_df, get_tokenizer_path(name), 256, 2, by_word
    )
    sequences = assemble_sequences(pack(pieces_df, 256, n_classes=128), 256).collect()

    actual = Counter()
    expected = Counter()
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for sequence in sequences:
        *pieces, padding = np.split(
            np.frombuffer(sequence.ids, "<u4"), [*accumulate(sequence.lengths)]
        )
        actual.update(zip(sequence.doc_ids, map(tuple, pieces)))
        assert sum(sequence.lengths) + len(padding) == 256 and not padding.any()
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.update(
            (doc_id, tuple(token_ids[start : start + 256]))
            for start in range(0, len(token_ids), 256)
        )
    assert actual == expected
    assert sum(sum(seq.lengths) for seq in sequences) > 0.99 * 256 * len(sequences)


def test_rejects_piece_longer_than_context_window(spark):
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(spark.sql("SELECT 1L AS doc_id, 0L AS start, 9L AS length"), 8)
