"""Tokenize documents and split the token ids into pieces that fit a training window."""

import string
from collections.abc import Iterator, Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexweave.llm.arrays import (
    to_binary_array,
    to_byte_buffers,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
)
from lexweave.llm.documents import release_memory, text_chunks, sanitized_text

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
ID_TYPE = np.dtype("<u4")
CHUNK_BYTES = 2**20
MEMO_BYTES = 32 * 2**20

# Batch words into lines, since the overhead of a tokenizer call is as high as encoding a word.
WORDS_PER_LINE = 100


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    window: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of at most ``window`` tokens.

    Each output row has ``doc_id``, the piece's ``start`` offset and ``length``, the document's
    token count ``doc_tokens``, and the ``ids`` as little-endian 32-bit integers. Null or empty
    text yields only ``eos_id``. Rows with null or duplicate ids are processed like any other.
    Other columns are ignored.

    ``tokenizer_path`` is a local JSON file in the ``tokenizers`` format. If that tokenizer
    discards whitespace and never merges a letter with the punctuation after it, ``by_word``
    produces the same ids several times faster.
    """
    broadcast_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_bytes()
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = (WordEncoder if by_word else TextEncoder)(
            Tokenizer.from_buffer(broadcast_json.value)
        )
        for batch in batches:
            for chunk in text_chunks(batch["text"], CHUNK_BYTES):
                ids, offsets = encoder.encode(batch["text"][chunk])
                ids = np.insert(ids, offsets[1:], eos_id)
                yield _build_piece_batch(
                    batch["doc_id"][chunk], ids, np.diff(offsets) + 1, window
                )
                release_memory()
        del encoder
        release_memory()

    text_df = documents.select(
        F.col("doc_id").cast("long"), sanitized_text().alias("text")
    )
    return text_df.mapInArrow(tokenize_partition, PIECES)


class TextEncoder:
    """Encodes texts into a flat array of token ids with per-text offsets."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_arrays = [
            np.array(self._ids_of(text), ID_TYPE) for text in texts.to_pylist()
        ]
        return np.concatenate(id_arrays), lengths_to_offsets(
            [len(ids) for ids in id_arrays]
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


class WordEncoder(TextEncoder):
    """Caches token ids per distinct word. The cache is cleared when it exceeds ``MEMO_BYTES``."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        if self._ids_of(" a,\n\n\tb") != sum(map(self._ids_of, "a,b"), []):
            raise ValueError(
                "this tokenizer keeps white space, so it cannot work word by word"
            )
        added_chars = "".join(
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        punctuation = {*string.punctuation} - {*added_chars}
        self._is_mark = np.array([chr(byte) in punctuation for byte in range(256)])
        self._is_letter = np.array(
            [chr(byte) in string.ascii_letters for byte in range(256)]
        )
        self._ends_word = _word_ending_ids(tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(self._with_marks_apart(texts))
        words = word_lists.flatten().dictionary_encode()
        cache_indices = self._learn(words.dictionary)
        word_indices = words.indices.to_numpy()
        starts = self._offsets[cache_indices]
        ends = self._offsets[cache_indices + 1]
        lengths = (ends - starts)[word_indices]
        ids = self._ids[concat_ranges(starts[word_indices], lengths)]
        return ids, lengths_to_offsets(lengths)[word_lists.offsets.to_numpy()]

    def _with_marks_apart(self, texts: pa.Array) -> pa.Array:
        """Insert a space between a letter and trailing punctuation to avoid caching each variant."""
        data, offsets = to_byte_buffers(texts)
        punct_positions = np.flatnonzero(self._is_mark.take(data))
        split_points = punct_positions[self._is_letter[data[punct_positions - 1]]]
        spaced = np.insert(data, split_points, ord(" "))
        return to_binary_array(
            spaced, offsets + np.searchsorted(split_points, offsets)
        ).view(pa.string())

    def _learn(self, distinct_words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any that are missing."""
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        cache_indices = np.full(len(distinct_words), -1)
        input_indices = pc.index_in(self._words, distinct_words)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid()
        )
        is_alpha = pc.utf8_is_alpha(distinct_words).to_numpy(zero_copy_only=False)
        for mask, encode in (
            (is_alpha, self._encode_together),
            (~is_alpha, self._encode_each),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            if len(misses):
                cache_indices[misses], words = len(self._words) + np.arange(
                    len(misses)
                ), distinct_words.take(misses)
                batches = batched(words.to_numpy(zero_copy_only=False), WORDS_PER_LINE)
                ids, lengths = map(np.concatenate, zip(*map(encode, batches)))
                self._words = pa.concat_arrays([self._words, words])
                self._offsets = np.concatenate(
                    [self._offsets, len(self._ids) + lengths.cumsum()]
                )
                self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _encode_together(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode alphabetic words as one string and return the ids and per-word token counts.

        Counts come from end-of-word tokens. On a mismatch, the words are encoded individually.
        """
        ids = np.array(self._ids_of(" ".join(words)), ID_TYPE)
        ends = np.flatnonzero(self._ends_word[ids])
        if len(ends) != len(words):
            return self._encode_each(words)
        return ids, np.diff(ends, prepend=-1)

    def _encode_each(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            list(words), add_special_tokens=False
        )
        id_lists = [encoding.ids for encoding in encodings]
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), np.fromiter(
            map(len, id_lists), int
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids, self._offsets = np.empty(0, ID_TYPE), np.zeros(1, np.int64)


def _word_ending_ids(tokenizer: Tokenizer) -> np.ndarray:
    """Return a mask, indexed by token id, of the tokens that have the end-of-word suffix."""
    vocabulary = tokenizer.get_vocab()
    is_word_end = np.zeros(max(vocabulary.values()) + 1, bool)
    if suffix := getattr(tokenizer.model, "end_of_word_suffix", None):
        is_word_end[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
    return is_word_end


def _build_piece_batch(
    doc_ids: pa.Array, ids: np.ndarray, n_tokens: np.ndarray, window: int
) -> pa.RecordBatch:
    n_pieces = -(-n_tokens // window)
    doc_indices = list_parent_indices(n_pieces)
    starts = concat_ranges(0, n_pieces) * window
    lengths = np.minimum(n_tokens[doc_indices] - starts, window)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": n_tokens[doc_indices],
            "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
        }
    )
