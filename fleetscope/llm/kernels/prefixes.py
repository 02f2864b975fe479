"""Prefix filtering with k-wise token signatures. Any two similar sets share at least one.

Follows Wang et al., "Local Similarity Search for Unstructured Text" (SIGMOD 2016). Tokens are
globally ordered, rarest first, and assigned to frequency classes. Each class has an arity k and is
hash-partitioned into groups. If a prefix has n tokens from a group, a set that shares fewer than k
of them must be missing at least n - k + 1. The prefix is extended until these guaranteed misses
exceed what the threshold allows, and each combination of k tokens from a group forms a signature.
"""

import math
from fractions import Fraction

import numpy as np

from fleetscope.llm.kernels.arrays import expand_run_lengths, mix64, is_run_start

MAX_ARITY = 3


def max_missing_tokens(size: int, threshold: Fraction) -> int:
    """Return the maximum number of a set's tokens that can be missing from a similar set."""
    return size * (threshold.denominator - threshold.numerator) // threshold.denominator


def compute_prefix_signatures(
    tokens: np.ndarray, arities: np.ndarray, size: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return a set's prefix signatures and the reach (match size upper bound) of each.

    The reach is the size of the largest set that can be similar without sharing an earlier
    signature. Two similar sets therefore share a signature where each size is within the other
    set's reach.

    Args:
        tokens: Tokens that also occur in other sets, in global order.
        arities: Arity of each token's class, from 1 to ``MAX_ARITY``.
        size: Size of the full set. Tokens not in ``tokens`` are guaranteed misses.
    """
    # A pair is matched using the grouping for the smaller set's size class.
    min_match_size = size - max_missing_tokens(size, threshold)
    size_classes = range(min_match_size.bit_length() - 1, size.bit_length())
    results = [
        _combination_signatures(tokens, arities, size, threshold, n_groups)
        for n_groups in {
            _groups_per_class(1 << bits, threshold) for bits in size_classes
        }
    ]
    signatures, misses = map(np.concatenate, zip(*results))
    order = np.lexsort((misses, signatures))
    earliest = order[is_run_start(signatures[order])]
    max_overlap = size - misses[earliest]
    numerator, denominator = threshold.as_integer_ratio()
    return (
        signatures[earliest],
        max_overlap * (denominator + numerator) // numerator - size,
    )


def _groups_per_class(min_size: int, threshold: Fraction) -> int:
    """Choose enough groups to keep the combination count linear in the set size, but few enough
    that the overlap of two similar sets must reach the arity in at least one group."""
    n_extra_tokens = MAX_ARITY * (MAX_ARITY - 1) // 2
    return math.floor(min_size * min(threshold / (n_extra_tokens + 1), 1 - threshold))


def _combination_signatures(
    tokens: np.ndarray,
    arities: np.ndarray,
    size: int,
    threshold: Fraction,
    n_groups: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a grouping's signatures and the guaranteed misses before each one's last token."""
    if not n_groups:
        arities, n_groups = np.ones_like(arities), 1
    groups = (tokens % n_groups).astype(np.int64) * MAX_ARITY + arities
    by_group = np.argsort(groups, kind="stable")
    rank = np.empty_like(by_group)
    rank[by_group] = np.arange(len(tokens))
    group_start = np.searchsorted(groups[by_group], groups)

    forces_miss = rank - group_start >= arities - 1
    n_unshared = size - len(tokens)
    last_idx = np.flatnonzero(forces_miss)[
        : max_missing_tokens(size, threshold) - n_unshared + 1
    ]

    # Build each combination backwards from its last token, adding earlier tokens from its group.
    signatures = tokens[last_idx]
    misses = n_unshared + np.arange(len(last_idx))
    cursor = last_idx
    results = []
    for n_tokens in range(1, MAX_ARITY + 1):
        done = arities[cursor] == n_tokens
        results.append((signatures[done], misses[done]))
        if done.all():
            break
        parent, offset = expand_run_lengths(
            np.where(done, 0, rank[cursor] - group_start[cursor])
        )
        cursor = by_group[group_start[cursor][parent] + offset]
        signatures = mix64(signatures[parent]) + tokens[cursor]
        misses = misses[parent]
    return tuple(map(np.concatenate, zip(*results)))
