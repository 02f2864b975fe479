"""Tests for the quality rules and their underlying text statistics."""

import random

import numpy as np
import pytest

from fleetscope.llm import queries
from fleetscope.llm.quality_rules import QualityRule, apply_quality_rules
from fleetscope.validation import InvalidOptions
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_prose,
    random_words,
    runs_python,
    with_extra_columns,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    fragments = ["a ", "b ", "A\t", "ab\n", "\n", " \n", "é😀 ", "#<|>", "\r\n", "*$%&"]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 10)], k=n)) for n in range(150)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join(random_words(rng, 100_000, vocabulary=15)),
        "x" * 1_000_000,
    ]
    actual = collect_by_id(
        apply_quality_rules(documents(spark, enumerate(texts))), *COUNT_COLUMNS
    )
    assert actual == dict(enumerate(map(brute_force.text_counts, texts)))


def test_each_rule_flags_only_its_target_defect(spark):
    rng = random.Random(1)
    lines = [random_prose(rng, 1) for _ in range(10)]
    cases = {
        "too_short": "The end of it.",
        "repetitive": " ".join(lines + lines[:2]),
        "odd_word_length": " ".join(word * 5 for word in random_words(rng, 20)),
        "many_symbols": " ".join(lines).replace(" of ", " || "),
        "shouting": " ".join(lines).replace(".", "!!!!"),
        "few_stop_words": " ".join(random_words(rng, 50)),
        "duplicate_lines": "\n".join(lines + random_words(rng, 40, 8)),
        "duplicate_line_text": "\n".join([*lines, "x" * 200, "x" * 200]),
        "bullet_list": "\n".join(f" - {line}" for line in lines),
        "cut_off_lines": "\n".join(f"{line}.. \r" for line in lines),
    }
    docs = documents(spark, enumerate([*cases.values(), "\n".join(lines)]))
    actual = collect_by_id(
        apply_quality_rules(docs), "failed_rules", "base_failed", "kept"
    )
    expected = [([name], name in ("too_short", "repetitive"), False) for name in cases]
    assert actual == dict(enumerate([*expected, ([], False, True)]))


def test_bounds_are_inclusive_and_short_texts_can_be_exempt(spark):
    rules = [
        QualityRule("symbols", "symbols_per_word", low=0.25, high=0.5, from_words=2)
    ]
    docs = documents(spark, enumerate(["# a", "# a b c", "# # a", "a b", "#", None]))
    kept_by_id = collect_by_id(apply_quality_rules(docs, rules), "kept")
    assert kept_by_id == dict(enumerate([True, True, False, False, True, True]))


def test_handles_edge_case_rows_and_empty_input(spark):
    docs = with_extra_columns(
        documents(spark, [(None, None), (1, "a"), (1, "a")]), "kept", "n_words"
    )
    actual = apply_quality_rules(docs).select("doc_id", "n_words", "kept").collect()
    assert actual == [(None, 0, False), (1, 1, False), (1, 1, False)]
    assert apply_quality_rules(documents(spark, {})).collect() == []


def test_job_keeps_high_quality_and_drops_most_low_quality_documents(
    spark, sample_dir, sample_texts, sample_quality
):
    result = queries.quality_rules(spark, sample_dir)
    actual = collect_by_id(result, *COUNT_COLUMNS, "base_failed", "kept")
    for doc_id, text in sample_texts.items():
        n_words, *_, n_repeated = counts = brute_force.text_counts(text)
        assert actual[doc_id][:6] == (
            *counts,
            n_words < 10 or 100 * n_repeated > 20 * n_words,
        )
    assert all(
        actual[i][6] or actual[i][5] for i, label in sample_quality.items() if label
    )
    assert (
        np.mean([actual[i][6] for i, label in sample_quality.items() if not label])
        < 0.05
    )
    assert not runs_python(result)


def test_unknown_metric_is_rejected():
    with pytest.raises(InvalidOptions):
        QualityRule("odd", "vowels", low=1)


def test_bullets_are_detected_at_any_indentation(spark):
    lines = [random_prose(random.Random(seed), 1) for seed in range(10)]
    texts = {
        depth: "\n".join("\t" * depth + f"- {line}" for line in lines)
        for depth in (6, 7, 99)
    }
    actual = collect_by_id(apply_quality_rules(documents(spark, texts)), "failed_rules")
    assert actual == dict.fromkeys(texts, ["bullet_list"])
