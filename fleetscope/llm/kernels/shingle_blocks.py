"""Corpus-wide shingle frequencies and prefix signatures for blocks of documents.

Each block sends its distinct shingles with their local counts and receives totals for those that
occur more than once (see ``count_exchange``). This pre-aggregation emits a shingle once per block,
regardless of how many of the block's documents contain it.

Shingles are counted by hash prefix. A prefix collision inflates frequencies consistently across
all blocks, which can add candidates but never causes a false negative.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from operator import itemgetter

import numpy as np
import pyarrow as pa

from fleetscope.llm.kernels.arrays import is_run_start
from fleetscope.llm.kernels.count_exchange import KEY_BITS, Hop, KeyCounts
from fleetscope.llm.kernels.prefixes import (
    max_missing_tokens,
    compute_prefix_signatures,
)
from fleetscope.llm.kernels.words import shingle_sets, split_words

SHINGLE_SET_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "copy_of": pa.int64(),
        "commonness": pa.float32(),
        "shared": pa.list_(pa.int64()),
        "signature": pa.list_(pa.int64()),
        "reach": pa.list_(pa.int64()),
    }
)


def count_block_shingles(
    docs: pa.Table, width: int, range_bits: int, hop: Hop
) -> pa.Table:
    """Count the block's distinct texts containing each shingle and pack the counts for ``hop``."""
    keys = np.sort(
        _keys(
            np.concatenate([*_iter_shingle_sets(docs["text"].unique(), width)]),
            range_bits,
        )
    )
    starts = np.flatnonzero(is_run_start(keys))
    local_counts = KeyCounts(keys[starts], np.diff(starts, append=len(keys)))
    return hop.send(docs["block"][0].as_py(), local_counts)


def compute_block_signatures(
    docs: pa.Table,
    shared_counts: KeyCounts,
    width: int,
    range_bits: int,
    threshold: Fraction,
    class_borders: Sequence[int],
) -> pa.Table:
    """Return one row per document. Among identical texts, only the lowest ID gets signatures, and
    only if it could match another text; the rest are marked as its exact duplicates."""
    rows = []
    by_text = docs.group_by("text", use_threads=False).aggregate([("doc_id", "list")])
    sets = _iter_shingle_sets(by_text["text"].combine_chunks(), width)
    for doc_ids, tokens in zip(by_text["doc_id_list"].to_pylist(), sets):
        size = len(tokens)
        group = [{"doc_id": doc_id, "n_shingles": size} for doc_id in doc_ids]
        rows += group
        rows_with_id = sorted(
            (row for row in group if row["doc_id"] is not None),
            key=itemgetter("doc_id"),
        )
        if not size or not rows_with_id:
            continue
        for duplicate in rows_with_id[1:]:
            duplicate["copy_of"] = rows_with_id[0]["doc_id"]
        is_shared, frequencies = shared_counts.look_up(_keys(tokens, range_bits))
        if size - np.count_nonzero(is_shared) <= max_missing_tokens(size, threshold):
            rows_with_id[0] |= _build_signature_fields(
                tokens[is_shared], frequencies, size, threshold, class_borders
            )
    return pa.Table.from_pylist(rows, SHINGLE_SET_SCHEMA)


def _build_signature_fields(
    shared_tokens: np.ndarray,
    frequencies: np.ndarray,
    size: int,
    threshold: Fraction,
    class_borders: Sequence[int],
) -> dict:
    order = np.argsort(frequencies, kind="stable")
    arities = 1 + np.searchsorted(class_borders, frequencies[order])
    signatures, reaches = compute_prefix_signatures(
        shared_tokens[order], arities, size, threshold
    )
    return {
        "commonness": np.log(frequencies).sum() / size,
        "shared": shared_tokens.view(np.int64),
        "signature": signatures.view(np.int64),
        "reach": reaches,
    }


def _iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    for words in split_words(texts):
        yield from shingle_sets(words, width)


def _keys(tokens: np.ndarray, range_bits: int) -> np.ndarray:
    return tokens >> (64 - range_bits - KEY_BITS)
