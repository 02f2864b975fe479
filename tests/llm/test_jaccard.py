"""Tests for the Jaccard similarity join, prefix signatures and connected components."""

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from fleetscope.llm import jaccard, queries
from fleetscope.llm.components import connected_components
from fleetscope.llm.jaccard import (
    JaccardJoinConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from fleetscope.llm.kernels.prefixes import compute_prefix_signatures
from fleetscope.validation import InvalidOptions
from tests.llm import brute_force
from tests.llm.builders import (
    collect_by_id,
    documents,
    near_duplicate_texts,
    make_df,
    random_words,
    with_extra_columns,
)


def groups(docs, config) -> dict:
    return collect_by_id(
        near_duplicate_groups(docs, config), "n_shingles", "component_id"
    )


@pytest.mark.parametrize("threshold", ["0.3", "0.5", "0.8", "0.85", "0.95", "1"])
def test_similar_sets_share_a_signature_within_both_size_bounds(threshold):
    rng = np.random.default_rng(1)
    ratio = Fraction(threshold)
    for _ in range(400):
        n_union = int(rng.integers(1, 150))
        tokens = rng.integers(0, 2**64, n_union, np.uint64)
        arities = np.sort(rng.choice([1, 2, 3], n_union, p=rng.dirichlet([0.3] * 3)))
        # The pair just meets the threshold and differs mostly in its rarest tokens.
        differing = np.argsort(
            np.arange(n_union) + rng.exponential(rng.choice([1, 99]), n_union)
        )
        membership = np.zeros(n_union, int)
        n_differing = int(n_union * (1 - ratio))
        membership[differing[:n_differing]] = 1 + (
            rng.random(n_differing) < rng.random()
        )
        size_bounds, sizes = [], []
        for mask in (membership != 1, membership != 2):
            sizes.append(int(mask.sum()))
            size_bounds.append(
                dict(
                    zip(
                        *compute_prefix_signatures(
                            tokens[mask], arities[mask], sizes[-1], ratio
                        )
                    )
                )
            )
        shared = size_bounds[0].keys() & size_bounds[1].keys()
        assert any(
            size_bounds[0][s] >= sizes[1] and size_bounds[1][s] >= sizes[0]
            for s in shared
        )


def test_frequent_tokens_are_indexed_only_in_linearly_many_combinations():
    tokens = np.random.default_rng(1).integers(0, 2**64, 50_000, np.uint64)
    for arity in (1, 2, 3):
        signatures, _ = compute_prefix_signatures(
            tokens, np.full(len(tokens), arity), len(tokens), Fraction(4, 5)
        )
        assert np.isin(signatures, tokens).sum() == (10_001 if arity == 1 else 0)
        assert len(signatures) < 2 * len(tokens)


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoinConfig(width=4, threshold=0.85),
        JaccardJoinConfig(
            width=2, threshold=0.8, pairs_above=3, triples_above=20, tile_shingles=4000
        ),
        JaccardJoinConfig(
            width=3, threshold=0.6, pairs_above=0, triples_above=9, block_bytes=1000
        ),
        JaccardJoinConfig(width=4, threshold=0.85, block_bytes=1000, fan_out=8),
    ],
)
def test_groups_match_brute_force(spark, join):
    texts = near_duplicate_texts(seed=join.width)
    expected = brute_force.jaccard_groups(texts, join.width, join.threshold)
    assert groups(documents(spark, texts), join) == expected


def test_jaccard_query_matches_brute_force_on_sample(spark, sample_dir, sample_texts):
    actual = collect_by_id(
        queries.ngram_jaccard_join(spark, sample_dir), "n_shingles", "component_id"
    )
    assert actual == brute_force.jaccard_groups(sample_texts, 4, 0.85)


def test_tiling_large_duplicate_groups_preserves_components(spark):
    rng = random.Random(1)
    base = random_words(rng, 40)

    def make_variant() -> str:
        positions = rng.sample(range(len(base)), rng.choice([0, 1, 2, 3, 4, 6]))
        return " ".join(
            rng.choice("xy") if n in positions else word for n, word in enumerate(base)
        )

    texts = {doc_id: make_variant() for doc_id in range(600)}
    config = JaccardJoinConfig(
        width=2, threshold=0.8, block_bytes=5000, tile_shingles=20_000
    )
    assert groups(documents(spark, texts), config) == brute_force.jaccard_groups(
        texts, 2, 0.8
    )


@pytest.mark.parametrize("n_copies", [400, 10_000])
def test_near_duplicate_replication_factor_is_close_to_one(
    spark, monkeypatch, n_copies
):
    rng = random.Random(1)
    base = random_words(rng, 200)

    def make_variant() -> str:
        positions = rng.sample(range(len(base)), rng.randint(1, 4))
        return " ".join(
            rng.choice("wxyz") if n in positions else word
            for n, word in enumerate(base)
        )

    def assert_low_replication(members, _, known):
        n_rows, n_docs = members.selectExpr(
            "count(*)", "count(DISTINCT doc_id)"
        ).first()
        assert n_copies / 2 < n_docs <= n_rows < 1.1 * n_docs
        return known

    monkeypatch.setattr(jaccard, "connect", assert_low_replication)
    near_duplicate_groups(
        documents(spark, {doc_id: make_variant() for doc_id in range(n_copies)})
    )


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    tokens = [f"n{number}" for number in range(200_000)]
    words_by_id = {
        1: tokens[:20],
        2: tokens[:17],
        3: tokens[:24],
        4: tokens,
        5: tokens[100:],
        6: tokens[:160_000],
    }
    docs = documents(
        spark, {doc_id: " ".join(words) for doc_id, words in words_by_id.items()}
    )
    actual = groups(docs, JaccardJoinConfig(width=1, threshold=0.85))
    assert actual == {
        i: (len(words_by_id[i]), root)
        for i, root in zip(words_by_id, [1, 1, 3, 4, 4, 6])
    }


def test_handles_nulls_duplicate_ids_and_extra_columns(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "A  B"),
        (2, "c"),
        (3, "c"),
        (4, None),
    ]
    docs = with_extra_columns(documents(spark, rows), "block", "component_id", "count")
    assert Counter(map(tuple, near_duplicate_groups(docs).collect())) == Counter(
        [
            (None, 1, None),
            (1, 1, 1),
            (1, 1, 1),
            (2, 1, 1),
            (2, 1, 1),
            (3, 1, 1),
            (4, 0, 4),
        ]
    )
    extra_cols = ("block", "component_id", "count")
    assert Counter(map(tuple, drop_near_duplicates(docs).collect())) == Counter(
        [(None, "a b", *extra_cols), (1, "a b", *extra_cols), (4, None, *extra_cols)]
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, {})).collect() == []


def test_finds_chain_and_star_components_across_partitions(spark, uncoalesced):
    rng = random.Random(1)
    chain = rng.sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *[(5000, leaf) for leaf in range(1000, 1500)],
        (7000, 7000),
    ]
    roots = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        make_df(spark, "a long, b long", edges).repartition(8)
    ).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_rejects_invalid_config():
    with pytest.raises(InvalidOptions):
        JaccardJoinConfig(threshold=0)
