"""Tests for PII detection. All addresses, numbers and handles are synthetic test data."""

import math
import random
import re
from collections import defaultdict

import pytest

from fleetscope.llm import queries
from fleetscope.llm.pii import BootstrapConfig, discover_entities, find_personal_data
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    make_df,
    runs_python,
    with_extra_columns,
)

CARD = "4111 1111-1111 1111"


def spans(docs, config: BootstrapConfig) -> dict[int, list[tuple]]:
    spans_by_id = collect_by_id(find_personal_data(docs, config), "spans")
    return {
        doc_id: [span[:3] for span in doc_spans]
        for doc_id, doc_spans in spans_by_id.items()
    }


def discovered_identifiers(spark, texts: list[str], iterations: int = 4) -> list[str]:
    spans_by_id = spans(
        documents(spark, enumerate(texts)), BootstrapConfig(iterations=iterations)
    )
    return sorted(
        texts[doc_id][start:end]
        for doc_id, doc_spans in spans_by_id.items()
        for kind, start, end in doc_spans
        if kind == "identifier"
    )


def test_validated_formats_match_reference_patterns(spark):
    rng = random.Random(1)
    fragments = [
        *"0019..--  ++@@ab_()😀\n",
        "255.",
        "256.",
        "1.2.",
        "a@b.c",
        "+1 555 01",
        "0000",
        CARD,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1.2.3.00000000000255",
        f"+{CARD}",
    ]
    expected = dict(enumerate(map(brute_force.checked_spans, texts)))
    kinds = {span[0] for doc_spans in expected.values() for span in doc_spans}
    assert kinds == {"email", "ip", "card", "phone"}
    assert (
        spans(documents(spark, enumerate(texts)), BootstrapConfig(iterations=0))
        == expected
    )


def test_handles_long_character_runs_and_many_matches(spark):
    runs = [
        "a" * 300_000 + " @ 1",
        "1" * 300_000 + ".1",
        "1 " * 150_000,
        "+1" + " " * 300_000,
    ]
    long_email = "a@b" + ".c" * 100_000
    many_ips = "é 10.0.0.1 " * 20_000
    actual = spans(
        documents(spark, enumerate([*runs, long_email, many_ips])), BootstrapConfig()
    )
    assert [actual[n] for n in range(5)] == [
        [],
        [],
        [],
        [],
        [("email", 0, len(long_email))],
    ]
    assert actual[5] == [("ip", 11 * n + 2, 11 * n + 10) for n in range(20_000)]


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    seeds = [f"Please call +1 555 010 {1000 + n} today" for n in range(40)]
    local_numbers = [f"555-01{n:02}" for n in range(10)]
    texts = [
        *seeds,
        *[f"Please call {number} today" for number in local_numbers],
        *[f"pager: {number}" for number in local_numbers],
        "pager: ext_4711",
        "elsewhere ext_4711 again",
        "Please call somebody today",
        "released on 2021-03-04",
    ]
    assert discovered_identifiers(spark, texts, iterations=1) == sorted(
        local_numbers * 2
    )
    assert discovered_identifiers(spark, texts) == sorted(
        local_numbers * 2 + ["ext_4711"] * 2
    )


def test_seed_entities_bootstrap_a_new_entity_type(spark):
    docs = documents(spark, {n: f"customer no. K-{1000 + n}" for n in range(8)})
    entities = make_df(
        spark, "value string, kind string", [(f"K-{1000 + n}", "id") for n in range(6)]
    )
    actual = collect_by_id(find_personal_data(docs, entities=entities), "spans")
    # Two patterns each match the six seed values and two unlabeled values of the same shape.
    confidences = [1] * 6 + [pytest.approx(1 - (1 - 6 / 7.1) ** 2)] * 2
    assert actual == {
        n: [("identifier", 13, 19, confidence)]
        for n, confidence in enumerate(confidences)
    }


def test_detects_seed_entities_regardless_of_shape(spark):
    seeds = ["K-12", "ABCDEFGH", "K-" + "1" * 300]
    entities = make_df(
        spark, "value string, kind string", [(value, "id") for value in seeds]
    )
    docs = documents(
        spark, enumerate(f"for {value}, not K-13 or ABCDEFGHI" for value in seeds)
    )
    actual = collect_by_id(
        find_personal_data(docs, BootstrapConfig(iterations=0), entities), "spans"
    )
    assert actual == {
        n: [("identifier", 4, 4 + len(value), 1)] for n, value in enumerate(seeds)
    }


def test_few_random_looking_secrets_seed_detection_of_others_in_same_context(spark):
    random_secrets = ["a1b2c3d4e5" * 3 + f"f{n:02}" for n in range(15)]
    other_secrets = [f"secretsecretsecretsecretsecret{n:03}" for n in range(85)]
    texts = [
        f'{"w" * 100} token = "{value}" end' for value in random_secrets + other_secrets
    ]
    texts += ["a token secretsecretsecretsecretsecret999 of thanks", "version 2.10.3"]
    assert discovered_identifiers(spark, texts, iterations=1) == sorted(
        random_secrets + other_secrets
    )


def test_entity_discovery_matches_reference_implementation(spark):
    rng = random.Random(3)
    config = BootstrapConfig(iterations=3, min_support=2, min_confidence=0.45)
    # Strings have the same shape if they have the same first character.
    strings = [f"{prefix}{n}" for prefix in "a_." for n in range(100, 160)]
    matches = {
        f"p{n}": rng.sample(strings[n : n + 25], rng.randint(2, 7))
        for n in range(0, 170, 2)
    }
    seeds = {value: (rng.choice("xxxy"), 1.0) for value in rng.sample(strings, 30)}

    known, discovery_counts = dict(seeds), []
    for _ in range(config.iterations):
        votes = defaultdict(lambda: defaultdict(list))
        for values, kind in (
            (values, kind) for values in matches.values() for kind in "xy"
        ):
            positives = [value for value in values if known.get(value, "?")[0] == kind]
            unknown = [value for value in values if value not in known]
            n_same_shape = sum(
                value[0] in {other[0] for other in positives} for value in unknown
            )
            confidence = sum(known[value][1] for value in positives) / (
                len(values) - 0.95 * n_same_shape + 1
            )
            if (
                len(positives) >= config.min_support
                and confidence >= config.min_confidence
            ):
                for value in unknown:
                    votes[value][kind].append(1 - confidence)
        for value, error_probs in votes.items():
            known[value] = max(
                (round(1 - math.prod(probs), 9), k) for k, probs in error_probs.items()
            )[::-1]
        discovery_counts.append(len(votes))
    assert all(discovery_counts)

    edges_df = make_df(
        spark,
        "pattern string, value string",
        [(p, v) for p in matches for v in matches[p]],
    )
    rows = [(value, *label) for value, label in seeds.items()]
    seeds_df = make_df(spark, "value string, kind string, confidence double", rows)
    assert {
        row.value: row[1:]
        for row in discover_entities(edges_df, seeds_df, config).collect()
    } == {
        value: pytest.approx(label)
        for value, label in known.items()
        if value not in seeds
    }


def test_does_not_learn_patterns_from_duplicates_or_ambiguous_contexts(spark):
    duplicates = ["write to kim@example.org"] * 50 + ["write to file_name_2"]
    ambiguous = [
        f"see {value}" for n in range(20) for value in (f"10.0.0.{n}", f"figure_{n}")
    ]
    assert discovered_identifiers(spark, duplicates + ambiguous) == []


def test_handles_nulls_duplicate_ids_extra_columns_and_empty_input(spark):
    rows = [(None, CARD), (1, CARD), (1, CARD)]
    result = find_personal_data(
        with_extra_columns(documents(spark, rows), "row", "spans", "matches")
    )
    expected = [(doc_id, [("card", 0, 19, 1.0)]) for doc_id, _ in rows]
    assert result.orderBy("doc_id").collect() == expected
    assert find_personal_data(documents(spark, {})).collect() == []


def test_pii_query_finds_expected_spans_on_sample(spark, sample_dir, sample_texts):
    result = queries.personal_data(spark, sample_dir)
    actual = collect_by_id(
        result, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    )
    for doc_id, text in sample_texts.items():
        expected_spans = brute_force.checked_spans(text)
        counts = [
            sum(span[0] == kind for span in expected_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        entries = [f"{kind}:{start}:{end}" for kind, start, end in expected_spans]
        assert actual[doc_id][:5] == (*counts, brute_force.sha256(",".join(entries)))
        assert set(entries) <= set(actual[doc_id][5].split(","))
        for secret in re.finditer(r'(?i)token = "(\w+)"', text):
            assert "identifier:%d:%d" % secret.span(1) in actual[doc_id][5].split(",")
    assert not runs_python(result)
