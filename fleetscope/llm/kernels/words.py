"""Vectorized hashing of words and word shingles."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetscope.llm.kernels.arrays import (
    GOLDEN_GAMMA,
    expand_run_lengths,
    distinct,
    lengths_to_offsets,
    mix64,
    slices_by_size,
)

# Small enough for the working arrays to fit in the CPU cache.
_BYTES_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, split on ASCII whitespace.

    Attributes:
        data: The texts' UTF-8 bytes, with a space before each text.
        byte_offsets: Start offset of each text in ``data``, followed by the final end offset.
        word_offsets: Index of each text's first word, followed by the total word count.
        lengths: Each word's length in bytes.
        hashes: Each word's 64-bit hash, computed after ASCII lowercasing.
    """

    data: np.ndarray
    byte_offsets: np.ndarray
    word_offsets: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray


def split_words(texts: pa.Array) -> Iterator[Words]:
    """Split texts into words, yielding chunks of whole texts. A null text has no words."""
    for chunk in slices_by_size(texts, _BYTES_PER_CHUNK):
        text_bytes = texts[chunk].cast(pa.large_binary()).fill_null(b"")
        joined = b" ".join([b"", *text_bytes.to_pylist(), b" " * 8])
        data = np.frombuffer(joined, np.uint8)
        is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
        boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2]
        byte_offsets = lengths_to_offsets(pc.binary_length(text_bytes).to_numpy() + 1)
        word_offsets = np.searchsorted(starts, byte_offsets)
        hashes = _hash_spans(joined.lower(), starts, lengths)
        yield Words(
            data[: byte_offsets[-1]], byte_offsets, word_offsets, lengths, hashes
        )


def shingle_sets(words: Words, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's ``width``-word shingles.

    A text shorter than ``width`` words forms a single shingle. A text without words has none.
    """
    shingles = _hash_windows(words.hashes, width)
    for start, end in pairwise(words.word_offsets.tolist()):
        if end - start >= width:
            yield distinct(shingles[start : end - width + 1])
        else:
            yield _hash_windows(words.hashes[start:end], max(end - start, 1))


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    combined = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        combined = combined * GOLDEN_GAMMA + hashes[offset : offset + len(combined)]
    return mix64(combined)


def _hash_spans(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash spans in 8-byte blocks. ``data`` needs seven bytes of padding after the last span."""
    uint64_view = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    n_blocks = (lengths + 7) // 8
    span_idx, block_idx = expand_run_lengths(n_blocks)
    bytes_left = (lengths[span_idx] - 8 * block_idx).astype(np.uint64)
    blocks = uint64_view[starts[span_idx] + 8 * block_idx] << (
        8 * (8 - np.minimum(bytes_left, 8))
    )
    return np.add.reduceat(
        mix64(blocks + bytes_left * GOLDEN_GAMMA), lengths_to_offsets(n_blocks)[:-1]
    )
