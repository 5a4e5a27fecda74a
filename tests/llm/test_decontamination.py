import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lexweave.llm.cgk import PassageIndex, CgkEmbeddings, closest_substring
from lexweave.llm.decontamination import LeakageConfig, drop_contaminated, find_leaks
from lexweave.llm.words import hash_normalized_words
from tests.compare import assert_rows, get_executed_plan
from tests.llm import corpus
from tests.llm.corpus import (
    make_edge_case_documents,
    generate_text,
    replace_random_words,
    table,
    with_conflicting_columns,
)

BENCHMARK_ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def compute_edit_distances(pattern, text) -> list[int]:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = rng.choice(["", f"x{pos}", f"x{pos} {words[pos]}"])
    return " ".join(words)


@given(st.text("abc", min_size=1, max_size=80), st.text("abcd", max_size=90))
def test_bit_vector_edit_distance_matches_reference(pattern, text):
    distances = compute_edit_distances(pattern, text)
    assert closest_substring(pattern, text) == (
        min(distances),
        distances.index(min(distances)),
    )


def test_word_hashing_ignores_case_and_punctuation():
    words = hash_normalized_words(
        pa.array(["Große  “École”—42!", "GROSSE école\n42", "", "東京へ"])
    )
    assert words.counts.tolist() == [3, 3, 0, 3]
    assert np.array_equal(words.of(0), words.of(1))


def test_embedding_maps_small_edit_distance_to_small_hamming_distance():
    tokens = generate_text(0, 65).split()
    words = hash_normalized_words(
        pa.array(
            [
                " ".join(variant)
                for variant in (tokens, tokens[:5] + tokens[6:], tokens[::-1])
            ]
        )
    )
    embeddings = CgkEmbeddings.draw(64, 200).embed(
        words.hashes, words.offsets[:-1], words.offsets[1:]
    )
    assert (embeddings[..., 0] != embeddings[..., 1]).mean() < 0.25
    assert (embeddings[..., 0] != embeddings[..., 2]).mean() > 0.9


def test_finds_edited_items_with_exact_edit_distance():
    rng = random.Random(0)
    items = [
        generate_text(seed, n_words)
        for seed, n_words in enumerate([*range(5, 75), 130, 300])
    ]
    index = PassageIndex(
        hash_normalized_words(pa.array(items)), min_words=5, edit_share=0.2, recall=0.99
    )
    texts, expected = [], {}
    for edit_ratio in (0, 0.1, 0.2, 0.2, 0.3):
        for item_idx, item in enumerate(items):
            n_words = len(item.split())
            passage = apply_random_edits(item, int(edit_ratio * n_words), rng)
            text = f"{generate_text(900, item_idx % 9)} {passage} {generate_text(901, item_idx % 7)}"
            if (
                distance := min(compute_edit_distances(item.split(), text.split()))
            ) <= n_words // 5:
                expected[len(texts), item_idx] = distance
            texts.append(text)
    matches = {
        (text, item): n
        for text, item, n, _ in index.search(hash_normalized_words(pa.array(texts)))
    }
    assert matches.items() <= expected.items()
    assert len(matches) >= 0.98 * len(expected)
    assert all(pair in matches for pair, distance in expected.items() if distance == 0)


@pytest.mark.parametrize("block_bytes", [2**20, 400])
def test_handles_edge_case_documents_and_items(spark, block_bytes):
    items = [
        (1, generate_text(2999, 60)),
        (2, generate_text(6, 20)),
        (2, generate_text(6, 20)),
        (None, generate_text(9, 40)),
    ]
    items += [(3, None), (4, ""), (5, "word"), (6, generate_text(50, 30))]
    rows = [
        *make_edge_case_documents(),
        (
            8,
            f"It says: «{replace_random_words(generate_text(50, 29), 2, 0).upper()}», {generate_text(6, 20)}",
        ),
    ]
    documents = with_conflicting_columns(table(spark, rows))
    config = LeakageConfig(block_bytes=block_bytes)
    result_df = find_leaks(
        documents, table(spark, items, BENCHMARK_ITEMS_SCHEMA), config
    )
    assert result_df.count() == len(rows)
    assert_rows(
        result_df.selectExpr("doc_id", "inline(leaks)"),
        [
            (4, 1, 0, 120_000),
            (6, 2, 0, 20),
            (6, 2, 0, 20),
            (None, None, 0, 40),
            (8, 2, 0, 51),
            (8, 6, 3, 31),
        ],
    )
    corpus.assert_extra_columns_preserved(result_df, but=["leaks"])


def test_keeps_clean_documents_without_shuffle(spark):
    rows = [
        (1, generate_text(1, 50)),
        (2, generate_text(2, 50)),
        (3, None),
        (4, generate_text(1, 12)),
    ]
    clean_df = drop_contaminated(
        table(spark, rows),
        table(spark, [(1, generate_text(1, 30))], BENCHMARK_ITEMS_SCHEMA),
    )
    assert_rows(clean_df, rows[1:])
    assert "Exchange" not in get_executed_plan(clean_df)
    assert_rows(
        drop_contaminated(table(spark, rows), table(spark, [], BENCHMARK_ITEMS_SCHEMA)),
        rows,
    )


@pytest.mark.parametrize("edit_share", [0, 0.2])
def test_detects_any_13_gram_overlap(spark, edit_share):
    item = generate_text(73, 54).split()
    rows = [
        (
            100 * n + start,
            f"{generate_text(1, 9)} {' '.join(item[start : start + n])} {generate_text(2, 9)}",
        )
        for n in (12, 13, 33)
        for start in range(len(item) - n + 1)
    ]
    benchmark = table(spark, [(73, " ".join(item))], BENCHMARK_ITEMS_SCHEMA)
    result_df = find_leaks(table(spark, rows), benchmark, LeakageConfig(edit_share))
    assert_rows(
        result_df.selectExpr("doc_id", "inline(leaks)").drop("end_word"),
        [
            (doc_id, 73, min(compute_edit_distances(item, text.split())))
            for doc_id, text in rows
            if doc_id >= 1300
        ],
    )


def test_detects_edited_excerpt_of_item(spark):
    excerpt = generate_text(73, 90).split()[20:55]
    excerpt[7::8] = ["changed"] * 4
    rows = [
        (1, f"{generate_text(1, 20)} {' '.join(excerpt)} {generate_text(2, 20)}"),
        (2, generate_text(2, 50)),
    ]
    clean_df = drop_contaminated(
        table(spark, rows),
        table(spark, [(73, generate_text(73, 90))], BENCHMARK_ITEMS_SCHEMA),
    )
    assert_rows(clean_df, rows[1:])
