"""Helpers for tasks that hold a graph partition as arrays."""

import numpy as np
import pyarrow as pa


def dictionary_encode(*columns: pa.ChunkedArray) -> tuple[pa.Array, list[np.ndarray]]:
    """Return a shared dictionary of the values in ``columns`` and each column's indices into it."""
    chunks = [chunk for column in columns for chunk in column.chunks]
    encoded = (
        pa.chunked_array(chunks, columns[0].type)
        .combine_chunks()
        .dictionary_encode("encode")
    )
    ends = np.cumsum([len(column) for column in columns])
    return encoded.dictionary, np.split(encoded.indices.to_numpy(), ends[:-1])


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges with these lengths, plus the end offset."""
    return np.r_[0, np.cumsum(lengths)]


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    return np.arange(lengths.sum()) + (starts - offsets(lengths)[:-1]).repeat(lengths)
