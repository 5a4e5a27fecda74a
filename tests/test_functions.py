import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lexweave.functions.hashing import hashed_features, token_feature, token_hash
from lexweave.functions.numeric import (
    format_significant,
    sigmoid,
    round_significant,
    sum_vectors,
)
from lexweave.functions.text import split_labels, tokens, words
from tests import brute_force

EDGE_CASE_TEXT_STRATEGY = st.text(
    st.sampled_from("aZ_9 \t\n\x0b\x0c\r\x00\x1c\x85\xa0-'é \U0001f600")
)


def evaluate_expression(spark, expression, values, dtype="string"):
    df = spark.createDataFrame([(value,) for value in values], f"x {dtype}")
    return [row[0] for row in df.select(expression).collect()]


def test_tokenizer_strips_punctuation_and_splits_only_on_ascii_whitespace(spark):
    texts = ["Don't stop-me, café a_b 42 !!!", "a\xa0b\x0bc", "", None]
    expected = [["Dont", "stopme", "caf", "a_b", "42"], ["ab", "c"], [], None]
    assert evaluate_expression(spark, tokens("x"), texts) == expected


def test_lowercasing_does_not_convert_non_ascii_letters_to_ascii(spark):
    kelvin_sign_and_dotted_i = ["\u212aelvin \u0130S OK"]
    actual = evaluate_expression(
        spark, tokens("x", lower=True), kelvin_sign_and_dotted_i
    )
    assert actual == [["elvin", "s", "ok"]]


def test_words_and_labels_are_not_normalized(spark):
    assert evaluate_expression(spark, words("x"), [" a-b  é\xa0c "]) == [
        ["a-b", "é\xa0c"]
    ]
    assert evaluate_expression(spark, split_labels("x"), [",a, b,,a,", ""]) == [
        ["a", " b", "a"],
        [],
    ]


def test_hashes_match_known_values(spark):
    inputs = ["hello", "Aa", "BB", "polygenelubricants"]
    assert evaluate_expression(spark, token_hash("x"), inputs) == [
        99162322,
        2112,
        2112,
        -(2**31),
    ]
    assert evaluate_expression(spark, token_feature("x", 10**6), inputs) == [
        162322,
        2112,
        2112,
        516352,
    ]


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=30, max_size=60),
    st.sampled_from([1, 7, 2**31 - 1]),
)
def test_tokens_and_features_match_reference(spark, texts, n_buckets):
    actual = evaluate_expression(
        spark, F.struct(tokens("x"), hashed_features("x", n_buckets)), texts
    )
    assert actual == [
        (brute_force.tokens(t), brute_force.features(t, n_buckets)) for t in texts
    ]


def test_hashed_features_handle_null_empty_and_very_long_texts(spark):
    texts = [
        None,
        "",
        "!!!",
        "z" * 70_000 + " end",
        "Aa BB " * 200_000 + "last",
        "next",
    ] * 3
    expected = [brute_force.features(text or "") for text in texts]
    assert evaluate_expression(spark, hashed_features("x", 10**6), texts) == expected


def test_sigmoid_is_clamped(spark):
    actual = evaluate_expression(
        spark, sigmoid(F.col("x")), [0.0, 20.0, 900.0, -900.0], "double"
    )
    assert actual == pytest.approx([brute_force.sigmoid(x) for x in (0, 20, 20, -20)])


def test_numbers_are_formatted_with_twelve_significant_digits(spark):
    values = [
        70.58838845071,
        -15.5,
        100.0,
        0.0,
        1.25e-7,
        1e11,
        1e12,
        1e20,
        1 / 3,
        -1.02e-10,
    ]
    actual = evaluate_expression(spark, format_significant("x"), values, "double")
    assert actual == [f"{value:.12g}" for value in values]


def test_sort_key_rounds_to_twelve_significant_digits(spark):
    values = [0.3, 0.1 + 0.2, 0.300000000001, 0.0, -3e-30, 1.0, 0.99999999999999]
    keys = evaluate_expression(spark, round_significant(F.col("x")), values, "double")
    assert keys[4] < keys[3] < keys[0] == keys[1] < keys[2] < keys[5] == keys[6]


def test_vector_sums_skip_null_vectors(spark):
    assert evaluate_expression(
        spark, sum_vectors("x", 2), [[1, 2], None, [3, 4]], "array<long>"
    ) == [[4, 6]]
