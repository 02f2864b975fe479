"""Tests for winnowing against a reference implementation and for its detection guarantee."""

import random
from functools import reduce

import pytest
import xxhash
from pyspark.sql import functions as F

from fleetscope.llm.winnowing import (
    WinnowingConfig,
    fingerprint,
    fingerprint_documents,
    jaccard_similarity,
)
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    random_words,
    runs_python,
    with_extra_columns,
)

SPARK_HASH_SEED = 42


def reference_winnowing(
    text: str | None, k: int, window: int
) -> tuple[list[int], list[int]]:
    """Hash each k-gram from scratch and select the rightmost minimum in each window."""

    def hash_gram(gram: list[int]) -> int:
        value = reduce(
            lambda acc, word_hash: (acc << 1 | acc >> 63) % 2**64 ^ word_hash, gram
        )
        return value - (value >> 63 << 64)

    words = brute_force.words((text or "").lower())
    word_hashes = [
        xxhash.xxh64_intdigest(word.encode(), SPARK_HASH_SEED) for word in words
    ]
    if not word_hashes:
        return [], []
    gram_hashes = [
        hash_gram(word_hashes[start : start + k])
        for start in range(max(len(word_hashes) - k + 1, 1))
    ]
    positions = {
        min(
            range(start, min(start + window, len(gram_hashes))),
            key=lambda i: (gram_hashes[i] >> 31, -i),
        )
        for start in range(max(len(gram_hashes) - window + 1, 1))
    }
    return sorted(positions), [gram_hashes[position] for position in sorted(positions)]


@pytest.mark.parametrize(("k", "window"), [(4, 8), (2, 1), (3, 3), (7, 20)])
def test_fingerprints_match_reference_implementation(spark, k, window):
    rng = random.Random(k)
    texts = [
        " ".join(random_words(rng, n, size)) for n in range(70) for size in (1, 2, 500)
    ]
    texts = dict(
        enumerate([*texts, *EDGE_CASE_TEXTS, " ".join(random_words(rng, 50_000))])
    )
    result = fingerprint_documents(documents(spark, texts), WinnowingConfig(k, window))
    expected = {
        doc_id: reference_winnowing(text, k, window) for doc_id, text in texts.items()
    }
    assert collect_by_id(result, "fingerprint") == expected


def test_shared_passage_at_guarantee_threshold_matches_at_same_offset(spark):
    rng, config = random.Random(1), WinnowingConfig()
    texts, starts = {}, {}
    for pair in range(200):
        passage = random_words(rng, config.guarantee)
        for doc_id in (2 * pair, 2 * pair + 1):
            starts[doc_id] = rng.randrange(30)
            words = [
                *random_words(rng, starts[doc_id]),
                *passage,
                *random_words(rng, 20),
            ]
            texts[doc_id] = " ".join(words)
    fingerprints = collect_by_id(
        fingerprint_documents(documents(spark, texts)), "fingerprint"
    )
    aligned = {
        i: {(pos - starts[i], value) for pos, value in zip(*fp)}
        for i, fp in fingerprints.items()
    }
    assert all(aligned[2 * pair] & aligned[2 * pair + 1] for pair in range(200))


@pytest.mark.parametrize("k", [4, 7, 8])
def test_kgrams_differing_only_in_first_word_do_not_collide(spark, k):
    texts = {n: f"first{n}" + " same" * (k - 1) for n in range(3000)}
    fingerprints = collect_by_id(
        fingerprint_documents(documents(spark, texts), WinnowingConfig(k)),
        "fingerprint",
    )
    assert len({fp.hashes[0] for fp in fingerprints.values()}) == len(texts)


def test_jaccard_similarity(spark):
    a, b, c = (" ".join(random_words(random.Random(seed), 3000)) for seed in range(3))
    pairs = [
        (0, a, a.upper()),
        (1, a, b),
        (2, f"{a} {b}", f"{a} {c}"),
        (3, None, ""),
        (4, a, None),
    ]
    fingerprints = make_df(spark, "doc_id long, x string, y string", pairs).withColumns(
        {name: fingerprint(name) for name in "xy"}
    )
    actual = collect_by_id(
        fingerprints.withColumn("near", jaccard_similarity(F.col("x"), F.col("y"))),
        "near",
    )
    assert actual == {0: 1, 1: 0, 2: pytest.approx(1 / 3, abs=0.03), 3: 1, 4: 0}


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_extra_columns(
        documents(spark, [(None, "a"), (1, "a"), (1, "a"), (2, None)]), "fingerprint"
    )
    result = fingerprint_documents(docs)
    assert result.collect() == [
        (row.doc_id, reference_winnowing(row.text, 4, 8)) for row in docs.collect()
    ]
    assert not runs_python(result)
    assert fingerprint_documents(documents(spark, {})).collect() == []
