"""Tests for each stage of the corpus pipeline."""

import pytest

import corpus_pipeline
from fleetscope.llm.corpus import load
from fleetscope.sources.workspace import staged
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_df,
    with_extra_columns,
)

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EVERY_STAGE = pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, sample_quality):
    results = [load(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(staged(stage(spark, results[-1], sample_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    filtered, trimmed, deduped, mixed = (
        collect_by_id(result, "text") for result in results[1:-1]
    )

    label_matches = [
        (doc_id in filtered) == bool(label) for doc_id, label in sample_quality.items()
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
    expected_texts = {
        i: text for i, (text, *_) in brute_force.dedup_lines(filtered).items()
    }
    assert (
        trimmed
        == {i: text for i, text in expected_texts.items() if text.strip()}
        != filtered
    )
    assert collect_by_id(results[2], "n_chars") == {
        i: len(text) for i, text in trimmed.items()
    }
    groups = brute_force.jaccard_groups(trimmed, 5, 0.8)
    assert (
        deduped
        == {i: text for i, text in trimmed.items() if groups[i][1] == i}
        != trimmed
    )
    assert mixed.items() <= deduped.items() and 0.4 < len(mixed) / len(deduped) < 0.6
    assert {row.doc_id for row in results[-1].collect()} == mixed.keys()
    assert sorted(corpus_pipeline.run(spark, sample_dir).collect()) == sorted(
        results[-1].collect()
    )


@EVERY_STAGE
def test_edge_case_rows_preserve_extra_columns(spark, sample_dir, sample_texts, stage):
    texts = [*sample_texts.items()][:100] + [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 200_000], 5000)
    ]
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [*texts, texts[0], (None, "no id")]
    ]
    extra_columns = (
        "score",
        "topic",
        "tokens",
        "component_id",
        "length",
        "_outcome",
        "_cell",
    )
    docs = with_extra_columns(make_df(spark, DOCS_SCHEMA, rows), *extra_columns)
    result = stage(spark, docs, sample_dir)
    output_rows = result.collect()
    if stage is corpus_pipeline.pack_sequences:
        assert sum(row.piece == 0 for row in output_rows) == len(rows)
        return
    assert result.dtypes == docs.dtypes and {row[5:] for row in output_rows} == {
        extra_columns
    }

    blank_texts = {row.text for row in output_rows if not brute_force.words(row.text)}
    n_occurrences = sum(row.doc_id == texts[0][0] for row in output_rows)
    if stage in (corpus_pipeline.filter_quality, corpus_pipeline.mix_sources):
        assert not blank_texts and n_occurrences in (0, 2)
    else:
        assert blank_texts == set(EDGE_CASE_TEXTS[:3]) and "no id" in {
            row.text for row in output_rows
        }
        assert n_occurrences == (
            2 if stage is corpus_pipeline.remove_shared_lines else 1
        )


def test_empty_input_returns_no_rows(spark, tmp_path):
    make_df(spark, DOCS_SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    make_df(spark, "doc_id long, quality int", []).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
