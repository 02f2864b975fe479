"""Document-level statistics for text quality filtering in any space-delimited language."""

import string
from itertools import pairwise

import numpy as np
import pyarrow as pa

from fleetscope.llm.kernels.arrays import lengths_to_offsets, is_run_start
from fleetscope.llm.kernels.words import Words, shingle_sets, split_words

STATISTIC_NAMES = [
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "capitals",
    "digits",
    "stops",
    "symbols",
    "short_words",
    "doubled_words",
    "repeated_words",
    "repeated_trigrams",
]

_SENTENCE_PUNCTUATION = ".,;:?"
_BYTE_CLASSES = [
    string.ascii_uppercase,
    string.digits,
    _SENTENCE_PUNCTUATION,
    set(string.punctuation) - set(_SENTENCE_PUNCTUATION),
    "\n",
]
_IS_IN_CLASS = np.array(
    [[chr(byte) in chars for chars in _BYTE_CLASSES] for byte in range(256)], float
)
_SHORT_WORD_BYTES = 3


def statistics(texts: pa.Array) -> pa.Array:
    """Compute a feature vector for each text, in ``STATISTIC_NAMES`` order.

    The first three values are log-scaled and the rest are square roots of ratios. All values are 0
    for a text with no words.
    """
    values = np.concatenate(
        [[], *[_compute_statistics(words).ravel() for words in split_words(texts)]]
    )
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(STATISTIC_NAMES)
    return pa.ListArray.from_arrays(offsets, values.astype(np.float32))


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert the output of ``statistics`` to a matrix with one row per text."""
    return vectors.flatten().to_numpy().reshape(-1, len(STATISTIC_NAMES)).astype(float)


def _compute_statistics(words: Words) -> np.ndarray:
    def sum_by_text(word_values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(word_values)[words.word_offsets])

    def count_repeats(width: int) -> np.ndarray:
        n_distinct = [len(shingles) for shingles in shingle_sets(words, width)]
        return np.maximum(n_words - width + 1 - n_distinct, 0)

    n_words = np.diff(words.word_offsets)
    n_word_bytes = sum_by_text(words.lengths)
    word_denom = np.maximum(n_words, 1)
    byte_denom = np.maximum(n_word_bytes, 1)
    spans = pairwise(words.byte_offsets.tolist())
    histograms = [
        np.bincount(words.data[start:end], minlength=256) for start, end in spans
    ]
    *class_counts, n_line_feeds = (np.array(histograms) @ _IS_IN_CLASS).T
    text_indices = np.repeat(np.arange(len(n_words)), n_words)
    is_doubled = ~is_run_start(words.hashes) & ~is_run_start(text_indices)

    sizes = [n_words, n_word_bytes / word_denom, n_words / (n_line_feeds + 1)]
    word_counts = [
        sum_by_text(words.lengths <= _SHORT_WORD_BYTES),
        sum_by_text(is_doubled),
    ]
    ratios = [
        *[count / byte_denom for count in class_counts],
        *[
            count / word_denom
            for count in [*word_counts, count_repeats(1), count_repeats(3)]
        ],
    ]
    return np.vstack([np.log1p(sizes), np.sqrt(ratios)]).T
