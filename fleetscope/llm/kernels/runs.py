"""Detect runs (maximal periodic word sequences) in texts using internal pattern matching.

A run with three repetitions of period p contains a dyadic block of b words, b <= p < 2b, that
recurs p words later. Each block is therefore searched for in the window that follows it.
Occurrences in such a short window form an arithmetic progression, leaving at most four candidate
periods, each of which is extended in both directions. See Kociumaka et al., "Internal Pattern
Matching Queries in a Text and Applications" (SODA 2015).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetscope.llm.kernels.arrays import (
    lengths_to_offsets,
    slices_by_size,
    is_run_start,
)
from fleetscope.llm.kernels.suffixes import SuffixIndex

_BYTES_PER_CHUNK = 1 << 20


def detect_runs_in_batches(
    docs: Iterator[pa.RecordBatch], min_repeats: int, min_words: int
) -> Iterator[pa.RecordBatch]:
    """Compute ``n_words``, ``runs`` and the ``collapsed`` text for each document."""
    for batch in docs:
        for chunk in slices_by_size(batch["text"], _BYTES_PER_CHUNK):
            columns = _analyze_texts(batch["text"][chunk], min_repeats, min_words)
            yield pa.record_batch({"doc_id": batch["doc_id"][chunk], **columns})


def find_runs(symbols: np.ndarray, min_repeats: int, min_length: int) -> np.ndarray:
    """Return a (3, n) array of run starts, ends and minimal periods, sorted by start, then period.

    The first and last symbols must be unique sentinels.
    """
    index = SuffixIndex(symbols)
    matches = [np.empty((3, 0), np.int64)]
    for level in index.levels:
        blocks = index.frequent_blocks(level, min_repeats - 1)
        # Two-symbol blocks also cover period 1.
        for min_period in (1, 2) if level == 1 else (1 << level,):
            anchors, periods = _find_candidate_periods(index, level, blocks, min_period)
            starts = anchors - index.agreement_before(anchors, anchors + periods)
            ends = anchors + periods + index.agreement_from(anchors, anchors + periods)
            is_long_enough = ends - starts >= np.maximum(
                min_repeats * periods, min_length
            )
            matches.append(np.stack([starts, ends, periods])[:, is_long_enough])

    # Deduplicate: a run is found from each of its blocks, possibly with multiples of its period.
    runs = np.concatenate(matches, axis=1)
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, is_run_start(runs[0]) | is_run_start(runs[1])]
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _find_candidate_periods(
    index: SuffixIndex, level: int, blocks: np.ndarray, min_period: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return block starts and their candidate periods in ``[min_period, 2 * min_period)``."""
    first = index.next_occurrence(level, blocks, blocks + min_period)
    recurs = first < blocks + 2 * min_period
    blocks, first = blocks[recurs], first[recurs]
    anchors, periods = [blocks], [first - blocks]

    second = index.next_occurrence(level, blocks, first + 1)
    recurs = second < blocks + 2 * min_period
    blocks = blocks[recurs]
    first = first[recurs]
    second = second[recurs]
    # With multiple occurrences, the progression and the block each lie in a region with period
    # ``step``. Only a shift that aligns the regions' starts or ends can be a minimal period.
    step, distance = second - first, first - blocks
    to_end = index.agreement_from(first, second) - index.agreement_from(
        blocks, blocks + step
    )
    to_start = index.agreement_before(first, second) - index.agreement_before(
        blocks, blocks + step
    )
    anchors = np.concatenate(anchors + [blocks] * 3)
    periods = np.concatenate(
        periods + [distance + step, distance + to_end, distance - to_start]
    )
    in_window = (
        (periods >= min_period)
        & (periods < 2 * min_period)
        & (anchors + periods < index.size)
    )
    return anchors[in_window], periods[in_window]


def _analyze_texts(
    texts: pa.Array, min_repeats: int, min_words: int
) -> dict[str, pa.Array]:
    tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    text_indices = (
        pc.list_parent_indices(tokens).filter(is_word).to_numpy().astype(np.int64)
    )
    n_words = np.bincount(text_indices, minlength=len(texts))

    # Index all texts together, giving each its own word IDs and surrounding it with unique sentinels.
    positions = np.arange(len(words)) + text_indices + 1
    encoded = words.dictionary_encode()
    symbols = -1 - np.arange(len(words) + len(texts) + 1)
    symbols[positions] = (
        text_indices * len(encoded.dictionary) + encoded.indices.to_numpy()
    )
    starts, ends, periods = find_runs(symbols, min_repeats, min_words)

    text_starts = lengths_to_offsets(n_words + 1) + 1
    local_starts = (
        starts - text_starts[np.searchsorted(text_starts, starts, "right") - 1]
    )
    runs = pa.record_batch(
        {"start": local_starts, "length": ends - starts, "period": periods}
    )
    n_opened, n_closed = (
        np.bincount(pos, minlength=len(symbols)) for pos in (starts + periods, ends)
    )
    keep_mask = np.cumsum(n_opened - n_closed)[positions] == 0
    kept_words = _to_list_array(
        lengths_to_offsets(keep_mask)[lengths_to_offsets(n_words)],
        words.filter(keep_mask),
    )
    return {
        "n_words": n_words,
        "runs": _to_list_array(
            np.searchsorted(starts, text_starts), runs.to_struct_array()
        ),
        "collapsed": pc.binary_join(kept_words, pa.scalar(" ", words.type)),
    }


def _to_list_array(offsets: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
