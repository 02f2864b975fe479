"""Tests for periodic run detection and the underlying suffix array and wavelet tree."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from fleetscope.llm import queries
from fleetscope.llm.kernels.runs import find_runs
from fleetscope.llm.kernels.suffixes import NOT_FOUND, WaveletTree
from fleetscope.llm.periodic_runs import RunRule, find_periodic_runs
from fleetscope.validation import InvalidOptions
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_extra_columns,
)


def runs_of(symbols: list[int], min_repeats: int, min_words: int) -> list[tuple]:
    starts, ends, periods = find_runs(
        np.array([-1, *symbols, -2]), min_repeats, min_words
    )
    return list(zip(starts - 1, ends - starts, periods))


def nested_repeats(rng: random.Random, depth: int) -> list[int]:
    """Generate randomly trimmed nested repeats, so blocks recur in long arithmetic progressions."""
    if not depth:
        return [rng.randrange(3) for _ in range(rng.randint(1, 3))]
    root = nested_repeats(rng, depth - 1) + nested_repeats(rng, rng.randrange(depth))
    repeated = rng.choice([root, root[:1], root[:2]]) * rng.randint(
        3, 20 if depth == 1 else 5
    )
    return repeated[rng.randrange(3) :][
        : rng.randint(len(repeated) * 3 // 4, len(repeated))
    ]


def test_range_successors_match_linear_scan():
    rng = np.random.default_rng(1)
    values = rng.permutation(300)[:200]
    ranges = np.sort(rng.integers(0, 201, (2, 3000)), axis=0)
    lower_bounds = rng.integers(0, 301, 3000)
    expected = [
        min((value for value in values[start:end] if value >= bound), default=NOT_FOUND)
        for start, end, bound in zip(*ranges, lower_bounds)
    ]
    assert WaveletTree(values, 300).successor(ranges, lower_bounds).tolist() == expected


def test_runs_match_brute_force_on_short_binary_sequences():
    for symbols in product([0, 1], repeat=11):
        assert runs_of(symbols, 3, 4) == brute_force.periodic_runs(symbols, 3, 4)


@pytest.mark.parametrize("rule", [(3, 4), (4, 6), (5, 20)])
def test_runs_match_brute_force_on_nested_repeats(rule):
    rng = random.Random(rule[0])
    for _ in range(400):
        symbols = nested_repeats(rng, rng.randint(1, 3))
        assert runs_of(symbols, *rule) == brute_force.periodic_runs(symbols, *rule)


def test_finds_minimal_run_of_near_constant_pattern_across_offsets():
    for period, rotation, offset in product(
        (5, 8, 11, 15, 16, 23), range(0, 23, 3), range(0, 16, 3)
    ):
        symbols = [
            *range(2, 2 + offset),
            *np.roll([0] * (period - 1) + [1], rotation).tolist() * 3,
        ]
        assert (offset, 3 * period, period) in runs_of(symbols, 3, 4)


def test_runs_do_not_cross_document_boundaries_within_a_batch(spark):
    rng = random.Random(1)
    word_lists = [
        [["a", "A", "ä\xa0b"][n] for n in nested_repeats(rng, 2)] for _ in range(200)
    ]
    texts = [
        "".join(word + rng.choice([" ", "\n", "\t\r "]) for word in words)
        for words in word_lists
    ]
    texts += ["a a a"] * 5 + EDGE_CASE_TEXTS
    actual = collect_by_id(
        find_periodic_runs(documents(spark, enumerate(texts))), "runs", "collapsed"
    )
    for doc_id, words in enumerate(map(brute_force.words, texts)):
        runs = brute_force.periodic_runs(words)
        assert actual[doc_id] == (runs, brute_force.collapsed(words, runs))


def test_run_summary_matches_brute_force_on_sample(spark, sample_texts):
    texts = sample_texts | {-1: "x " * 8 + "a b " * 4, -2: None}
    report = queries.summarize_periodic_runs(documents(spark, texts))
    expected = {
        i: brute_force.run_report(brute_force.words(text)) for i, text in texts.items()
    }
    assert collect_by_id(report, *report.columns[1:]) == expected


def test_long_texts_are_not_truncated(spark):
    passage = " ".join(f"n{number}" for number in range(50_001))
    docs = documents(
        spark, {1: f"start {' '.join([passage] * 4)} end", 2: "la " * 300_000}
    )
    assert collect_by_id(find_periodic_runs(docs), "n_words", "runs", "collapsed") == {
        1: (200_006, [(1, 200_004, 50_001)], f"start {passage} end"),
        2: (300_000, [(0, 300_000, 1)], "la"),
    }


def test_handles_nulls_duplicate_ids_extra_columns_and_empty_input(spark):
    rows = [(None, "a " * 6), (1, "a " * 5), (1, "a " * 5), (2, None)]
    actual = find_periodic_runs(
        with_extra_columns(documents(spark, rows), "runs", "collapsed")
    ).collect()
    assert Counter(
        (row.doc_id, row.n_words, len(row.runs), row.collapsed) for row in actual
    ) == {
        (None, 6, 1, "a"): 1,
        (1, 5, 0, "a a a a a"): 2,
        (2, 0, 0, ""): 1,
    }
    assert queries.summarize_periodic_runs(documents(spark, {})).collect() == []


def test_rejects_min_repeats_below_three():
    with pytest.raises(InvalidOptions):
        RunRule(min_repeats=2)
