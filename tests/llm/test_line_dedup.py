"""Tests for line deduplication and its minimal perfect hash."""

import random
from collections import Counter

import duckdb
import numpy as np
import pytest

from fleetscope.llm import queries
from fleetscope.llm.kernels import perfect_hash
from fleetscope.llm.line_dedup import LineDedupConfig, dedup_lines, drop_duplicate_lines
from tests.comparison import assert_same_table
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_extra_columns,
)

FOOTER = "This footer is on every page."
EACH_DEDUP_STRATEGY = pytest.mark.parametrize(
    "dedup",
    [LineDedupConfig(), LineDedupConfig(broadcast_bytes=-1, lines_per_task=2000)],
    ids=["in place", "at shards"],
)


@pytest.mark.parametrize("n_keys", [1, 2, 63, 64, 100_000])
def test_hash_is_minimal_perfect_and_compact(n_keys):
    high, low = np.random.default_rng(n_keys).integers(0, 2**64, (2, n_keys), np.uint64)
    high[: n_keys // 2] = 7
    sizes, words = perfect_hash.build(high, low)
    assert sorted(perfect_hash.lookup_slots(sizes, words, high, low)) == list(
        range(n_keys)
    )
    assert sizes.sum() <= 3.5 * n_keys + 512


@EACH_DEDUP_STRATEGY
def test_dedup_lines_matches_brute_force(spark, dedup):
    rng = random.Random(1)
    lines = [f"Line {n} of the shared pool" for n in range(300)]
    lines += [
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "😀" * 19,
        "😀" * 20,
        "x" * 19 + "   ",
        "",
        " " * 20,
    ]
    transforms = [str, str.upper, " {}\t\r".format]
    texts = [
        "\n".join(
            rng.choice(transforms)(line)
            for line in rng.choices(pool, k=rng.randint(1, 6))
        )
        for pool in [lines] * 200 + [lines[-8:]] * 20
    ]
    texts.append(
        "\n".join([*[f"a long text has line {n}" for n in range(30_000)], *lines])
    )
    texts = dict(
        enumerate(texts + EDGE_CASE_TEXTS * 3 + [f"{FOOTER}\n{FOOTER}"] * 3, -100)
    )
    actual = collect_by_id(
        dedup_lines(documents(spark, texts), dedup), "text", "n_lines", "n_dropped"
    )
    assert actual == brute_force.dedup_lines(texts)


@EACH_DEDUP_STRATEGY
def test_handles_nulls_duplicate_ids_and_extra_columns(spark, dedup):
    rare_line = "Only two documents hold this line."
    rows = [
        (None, f"short\n{FOOTER}"),
        (0, f"{FOOTER}\n "),
        (4, None),
        (1, f"{FOOTER}\n{rare_line}"),
        (1, f"{FOOTER}\n{rare_line}"),
        (2, FOOTER),
        (3, rare_line),
    ]
    extra_cols = ("_outcome", "_owner", "_doomed", "hash", "n_lines")
    deduped_df = drop_duplicate_lines(
        with_extra_columns(documents(spark, rows), *extra_cols), dedup
    )
    expected = [
        (None, "short"),
        (4, None),
        (1, rare_line),
        (1, rare_line),
        (2, FOOTER),
        (3, rare_line),
    ]
    assert Counter(map(tuple, deduped_df.collect())) == Counter(
        (*row, *extra_cols) for row in expected
    )


@EACH_DEDUP_STRATEGY
def test_handles_empty_input_and_no_duplicate_lines(spark, dedup):
    assert dedup_lines(documents(spark, {}), dedup).collect() == []
    assert dedup_lines(documents(spark, {1: FOOTER}), dedup).collect() == [
        (1, FOOTER, 1, 0)
    ]


def test_line_dedup_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.LINE_DEDUP_SQL).to_arrow_table()
    assert (
        assert_same_table(queries.line_dedup(spark, sample_dir).toArrow(), expected) > 0
    )
