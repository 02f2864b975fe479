"""Tests for MinHash signatures, the multi-index Hamming join and near-duplicate grouping."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from fleetscope.llm import queries
from fleetscope.llm.kernels.hamming import SignatureLayout
from fleetscope.llm.minhash import MinHashConfig, hamming_clusters, minhash_groups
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
    return collect_by_id(minhash_groups(docs, config), "n_shingles", "component_id")


@pytest.mark.parametrize(
    "layout",
    [SignatureLayout(), SignatureLayout(7, 6, 2, 1), SignatureLayout(9, 3, 0, 8)],
)
def test_signatures_within_max_distance_always_share_a_key(layout):
    rng = np.random.default_rng(1)
    for _ in range(200):
        # Worst case: mismatches are spread as evenly as possible across chunks.
        ranks = rng.random((layout.n_chunks, layout.chunk_size)).argsort(axis=1)
        far_mask = (ranks <= layout.chunk_errors).ravel()
        near_mask = far_mask & (
            np.arange(layout.length) != rng.choice(np.flatnonzero(far_mask))
        )
        assert near_mask.sum() == layout.max_distance
        signature = rng.integers(0, 2**layout.bits, layout.length, np.uint16)
        base_keys, near_keys, far_keys = layout.keys(
            signature ^ np.stack([near_mask & False, near_mask, far_mask])
        )
        assert (
            np.isin(near_keys, base_keys).any()
            and not np.isin(far_keys, base_keys).any()
        )


def test_distances_follow_binomial_model_used_for_false_negative_rate():
    unions = np.random.default_rng(1).integers(0, 2**64, (20_000, 50), np.uint64)
    distances = (
        SignatureLayout().sign(unions[:, :45]) != SignatureLayout().sign(unions[:, 5:])
    ).sum(axis=1)
    assert (distances.mean(), distances.std()) == pytest.approx((20, 4), abs=0.1)
    assert (
        distances.max() <= SignatureLayout().max_distance
        and MinHashConfig().miss_chance < 4e-6
    )


def test_hamming_join_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    layout = SignatureLayout(3, 8, 1, 1)
    signatures = rng.integers(0, 2, (300, layout.length), np.uint16)
    pairs = combinations(range(len(signatures)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (signatures[a] != signatures[b]).sum() <= layout.max_distance
    ]
    roots = brute_force.components(range(len(signatures)), edges)

    signatures_df = make_df(
        spark, "doc_id long, signature binary", enumerate(map(bytes, signatures))
    )
    clusters_df = hamming_clusters(
        signatures_df, MinHashConfig(layout=layout, max_miss_chance=1, tile_size=200)
    )
    assert sorted(clusters_df.collect()) == [
        (node, root) for node, root in roots.items() if node != root
    ]
    assert 50 < len(set(roots.values())) < 250


@pytest.mark.parametrize(
    "minhash",
    [
        MinHashConfig(),
        MinHashConfig(
            width=2, threshold=0.6, layout=SignatureLayout(30, 5, 2, 8), tile_size=4000
        ),
    ],
)
def test_groups_match_brute_force(spark, minhash):
    texts = near_duplicate_texts(seed=minhash.width)
    expected = brute_force.jaccard_groups(texts, minhash.width, minhash.threshold)
    assert groups(documents(spark, texts), minhash) == expected


def test_minhash_query_matches_brute_force_on_sample(spark, sample_dir, sample_texts):
    expected = brute_force.jaccard_groups(sample_texts, 4, 0.8)
    actual = collect_by_id(
        queries.minhash_dedup(spark, sample_dir), "n_shingles", "component_id", "kept"
    )
    assert actual == {
        i: (size, root, i == root) for i, (size, root) in expected.items()
    }


def test_tiling_preserves_components_with_duplicates_and_shared_passage(spark):
    rng = random.Random(1)
    base = random_words(rng, 40)

    def make_variant() -> str:
        positions = rng.sample(range(len(base)), rng.choice([0, 1, 2, 3, 4, 6]))
        words = [
            rng.choice("xy") if n in positions else word for n, word in enumerate(base)
        ]
        return " ".join(words + random_words(rng, rng.choice([0, 0, 30])))

    texts = {doc_id: make_variant() for doc_id in range(600)}
    actual = groups(documents(spark, texts), MinHashConfig(width=2, tile_size=6000))
    assert actual == brute_force.jaccard_groups(texts, 2, 0.8)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    tokens = [f"n{number}" for number in range(200_000)]
    words_by_id = {
        1: tokens[:20],
        2: tokens[:16],
        3: tokens[:26],
        4: tokens,
        5: tokens[100:],
        6: tokens[:159_999],
    }
    docs = documents(
        spark, {doc_id: " ".join(words) for doc_id, words in words_by_id.items()}
    )
    expected = {
        i: (len(words_by_id[i]), root)
        for i, root in zip(words_by_id, [1, 1, 3, 4, 4, 6])
    }
    assert groups(docs, MinHashConfig(width=1)) == expected


def test_handles_nulls_duplicate_ids_and_extra_columns(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "A  B"), (2, "c"), (3, "c")]
    rows += [(4, None), (5, "")]
    docs = with_extra_columns(
        documents(spark, rows), "hub", "component_id", "signature", "kept"
    )
    assert Counter(map(tuple, minhash_groups(docs).collect())) == {
        (None, 1, None, True): 1,
        (1, 1, 1, True): 2,
        (2, 1, 1, False): 2,
        (3, 1, 1, False): 1,
        (4, 0, 4, True): 1,
        (5, 0, 5, True): 1,
    }


def test_handles_empty_input(spark):
    assert minhash_groups(documents(spark, {})).collect() == []


def test_rejects_layout_with_excessive_false_negative_rate():
    with pytest.raises(InvalidOptions, match="max_miss_chance"):
        MinHashConfig(threshold=0.6)
