"""Feature hashing (Weinberger et al., 2009) using Java's ``String.hashCode``."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from lexweave.functions.text import WHITE_SPACE, WORD_CHARACTERS

# The hash is h = 31 * h + character code, wrapping as a signed 32-bit integer.
MULTIPLIER = 31

# Sentinel that terminates each text in a batch. This byte never occurs in UTF-8.
_END_OF_TEXT = 0xFF


def token_hash(token: Column | str) -> Column:
    """Compute the signed 32-bit hash of an ASCII token."""
    return F.aggregate(
        F.split(token, ""),
        F.lit(0).cast("long"),
        lambda acc, char: (acc * MULTIPLIER + F.ascii(char)) % 2**32,
        lambda acc: F.when(acc >= 2**31, acc - 2**32).otherwise(acc).cast("int"),
    )


def token_feature(token: Column | str, n_buckets: int) -> Column:
    """Map a token to a hash bucket from 0 to ``n_buckets - 1``."""
    return F.pmod(token_hash(token), F.lit(n_buckets))


def hashed_features(text: Column | str, n_buckets: int) -> Column:
    """Return the sorted, distinct hash buckets of a text's tokens, or an empty array for null.

    Equivalent to applying ``token_feature`` over ``tokens(text)``. Spark interprets that expression
    one character at a time, which is about nine times slower than hashing a whole Arrow batch.
    """

    @F.arrow_udf(ArrayType(IntegerType()))
    def hash_batch(texts: pa.Array) -> pa.Array:
        row_indices, features = hash_texts(texts, n_buckets)
        offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), features.astype(np.int32)
        )

    return hash_batch(F.coalesce(text, F.lit("")))


def hash_texts(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, bucket) pairs for a batch of texts, in ascending order."""
    # Hashing uses many times the input size in memory, so process about 1 MB at a time.
    chunk_ids = np.cumsum(pc.binary_length(texts).to_numpy()) >> 20
    chunk_offsets = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(texts)]
    encoded_chunks = [np.empty(0, np.int64)]
    for start, end in pairwise(chunk_offsets):
        row_indices, hashes = _hash_tokens(texts[start:end])
        encoded_chunks.append(
            np.sort((start + row_indices) * n_buckets + hashes % n_buckets)
        )
    encoded_pairs = np.concatenate(encoded_chunks)
    return np.divmod(encoded_pairs[np.diff(encoded_pairs, prepend=-1) != 0], n_buckets)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every token in a batch of UTF-8 texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    raw_bytes = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]

    byte_lookup = np.zeros(256, np.uint8)
    word_bytes = list(WORD_CHARACTERS.encode())
    byte_lookup[word_bytes] = word_bytes
    byte_lookup[list(WHITE_SPACE.encode())] = ord(" ")
    codes = np.insert(byte_lookup[raw_bytes], offsets[1:] - offsets[0], _END_OF_TEXT)
    codes = codes[codes != 0]

    delimiter_indices = np.flatnonzero((codes == ord(" ")) | (codes == _END_OF_TEXT))
    spans = np.diff(delimiter_indices, prepend=-1)
    is_text_end = codes[delimiter_indices] == _END_OF_TEXT
    row_indices = np.cumsum(is_text_end) - is_text_end

    # A character k positions before its delimiter has weight 31^(k - 1); delimiters have weight 0.
    weights = np.full(spans.max(initial=0) + 2, MULTIPLIER, np.uint32)
    weights[:2] = 1
    weights = np.cumprod(weights, dtype=np.uint32)
    weights[0] = 0
    distances = np.repeat(delimiter_indices.astype(np.int32), spans) - np.arange(
        len(codes), dtype=np.int32
    )
    hashes = np.add.reduceat(
        weights[distances] * codes, delimiter_indices - spans + 1, dtype=np.uint32
    )
    return row_indices[spans > 1], hashes.view(np.int32)[spans > 1]
