"""Tests for raking (iterative proportional fitting, IPF) to target marginals and mixture sampling."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from fleetscope.llm import queries
from fleetscope.llm.mixing import (
    Marginal,
    MixtureConfig,
    calibrate,
    mixture_report,
    sample_mixture,
    vocabulary_topic,
    with_sample_selection,
)
from fleetscope.validation import InvalidOptions
from tests.llm import brute_force
from tests.llm.builders import (
    collect_by_id,
    documents,
    make_df,
    runs_python,
    with_extra_columns,
)

DOCS_SCHEMA = "doc_id long, source string, lang string, tokens long"
SOURCES = {"a": 0.5, "b": 0.3, "c": 0.2}
LANGUAGES = {"en": 0.6, "de": 0.4}
SUPPLY = np.array([[9000, 1500], [1200, 2400], [2000, 900]])
MIXTURE = MixtureConfig(
    [Marginal("source", SOURCES), Marginal("lang", LANGUAGES)],
    "tokens",
    0.3,
    tolerance=1e-6,
)


def probabilities(docs, mixture) -> dict:
    return {
        tuple(row.cell): row.probability for row in calibrate(docs, mixture).collect()
    }


def test_raking_matches_reference_ipf_and_sample_meets_targets(spark):
    weights = SUPPLY.astype(float)
    row_targets, col_targets = (
        0.3 * SUPPLY.sum() * np.array([*target.values()])
        for target in (SOURCES, LANGUAGES)
    )
    for _ in range(100):
        weights *= (row_targets / weights.sum(axis=1))[:, None]
        weights *= col_targets / weights.sum(axis=0)
    cells = [(source, lang) for source in SOURCES for lang in LANGUAGES]
    doc_cells = [cell for cell, count in zip(cells, SUPPLY.flat) for _ in range(count)]
    docs = make_df(
        spark, DOCS_SCHEMA, [(n, *cell, 10) for n, cell in enumerate(doc_cells)]
    )

    rows = with_sample_selection(docs, MIXTURE).collect()
    actual = {(row.source, row.lang): row.probability for row in rows}
    assert actual == pytest.approx(dict(zip(cells, (weights / SUPPLY).flat)), abs=1e-4)
    sample_counts = Counter(
        value for row in rows if row.selected for value in (row.source, row.lang)
    )
    shares = {
        value: count / (0.3 * len(rows)) for value, count in sample_counts.items()
    }
    assert shares == pytest.approx(SOURCES | LANGUAGES, abs=0.025)


def test_redistributes_shortfall_from_exhausted_cell(spark):
    rows = [
        (1, "a", "en", 800),
        (2, "a", "de", 200),
        (3, "b", "en", 200),
        (4, "b", "de", 20),
    ]
    uniform_mixture = MixtureConfig(
        [Marginal("source"), Marginal("lang")], "tokens", keep_share=200 / 1220
    )
    rates = probabilities(make_df(spark, DOCS_SCHEMA, rows), uniform_mixture)
    sampled_tokens = [rates[source, lang] * tokens for _, source, lang, tokens in rows]
    assert sampled_tokens == pytest.approx([20, 80, 80, 20], abs=0.5)


def test_fully_samples_rare_category_and_excludes_zero_weight_categories(spark):
    rows = [
        (1, "a", "en", 900),
        (2, "b", "en", 10),
        (3, "c", "en", 90),
        (4, None, "en", 0),
    ]
    mixture = MixtureConfig(
        [Marginal("source", {"a": 1, "b": 1, "absent": 5}, other_weight=0)], "tokens"
    )
    actual = probabilities(make_df(spark, DOCS_SCHEMA, rows), mixture)
    assert actual == pytest.approx(
        {("a",): 250 / 900, ("b",): 1, ("c",): 0, (None,): 0}
    )


def test_handles_nulls_duplicate_ids_and_extra_columns(spark):
    rows = [
        (None, None, None, 5),
        (1, "a", None, None),
        (2, "a", None, 5),
        (2, "a", None, 5),
    ]
    extra_cols = (
        "probability",
        "selected",
        "_selected",
        "_cell",
        "_entry",
        "cell",
        "rate",
    )
    keep_all = MixtureConfig(
        [Marginal("source", exponent=1), Marginal("lang")], "tokens", keep_share=1
    )
    actual = sample_mixture(
        with_extra_columns(make_df(spark, DOCS_SCHEMA, rows), *extra_cols), keep_all
    ).collect()
    assert Counter(map(tuple, actual)) == Counter((*row, *extra_cols) for row in rows)


def test_handles_empty_input(spark):
    assert (
        with_sample_selection(make_df(spark, DOCS_SCHEMA, []), MIXTURE).collect() == []
    )


def test_proxy_topic_depends_only_on_vocabulary(spark):
    docs = documents(spark, enumerate(["x y z", "z y x " * 100_000, "", None]))
    topics = collect_by_id(
        docs.withColumn("topic", vocabulary_topic("text", 1000)), "topic"
    )
    assert topics[0] == topics[1] is not None and topics[2] is topics[3] is None


def test_mixing_query_meets_all_three_marginals(spark, sample_dir, sample_texts):
    result = queries.source_mixing(spark, sample_dir)
    pdf = result.toPandas().assign(expected=lambda d: d.n_tokens * d.probability)
    assert sorted(pdf.doc_id) == sorted(sample_texts) and not runs_python(result)
    for marginal in queries.build_balanced_mixture("topic", "n_tokens").marginals:
        sums = pdf.groupby(marginal.value)[["n_tokens", "expected"]].sum()
        weights = sums.n_tokens**marginal.exponent
        targets = 0.5 * pdf.n_tokens.sum() * weights / weights.sum()
        assert list(sums.expected) == pytest.approx(list(targets), rel=0.01)


def test_mixing_query_probabilities_match_per_document_raking(
    spark, sample_dir, sample_texts
):
    pdf = queries.source_mixing(spark, sample_dir).toPandas()
    assert list(pdf.n_tokens) == [
        len(brute_force.words(sample_texts[i])) for i in pdf.doc_id
    ]
    rates = np.full(len(pdf), 0.5)
    for marginal in queries.build_balanced_mixture("topic", "n_tokens").marginals * 100:
        category = pdf[marginal.value]
        weights = pdf.n_tokens.groupby(category).sum() ** marginal.exponent
        expected = (pdf.n_tokens * np.minimum(rates, 1)).groupby(category).sum()
        rates = rates * category.map(
            0.5 * pdf.n_tokens.sum() * weights / weights.sum() / expected
        )
    assert list(pdf.probability) == pytest.approx(list(np.minimum(rates, 1)), abs=0.01)


def test_rejects_negative_weights():
    with pytest.raises(InvalidOptions):
        Marginal("source", {"a": -1})


def test_report_flags_conflicting_targets_and_non_convergence(spark):
    docs = make_df(spark, DOCS_SCHEMA, [(1, "a", "en", 700), (2, "b", "de", 300)])
    mixture = MixtureConfig(
        [Marginal("source", {"a": 9, "b": 1}), Marginal("lang")], "tokens", 0.2
    )
    report = mixture_report(docs, mixture).collect()
    assert {
        row.value: (round(row[2], 3), round(row[3], 3), *row[4:]) for row in report
    } == {
        "a": (0.9, 0.5, True, False),
        "b": (0.1, 0.5, True, False),
        "en": (0.5, 0.5, True, True),
        "de": (0.5, 0.5, True, True),
    }
    with pytest.warns(UserWarning, match="not converged"):
        report = mixture_report(docs, replace(mixture, max_sweeps=1))
    assert {row.converged for row in report.collect()} == {False}
