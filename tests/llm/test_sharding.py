"""Tests for k-d tree sharding."""

import random
import zlib
from collections import Counter, defaultdict

import pytest

from fleetscope.llm import queries
from fleetscope.llm.sharding import ShardingConfig, shard_documents, write_shards
from fleetscope.validation import InvalidOptions
from tests.llm import brute_force
from tests.llm.builders import make_df, runs_python, with_extra_columns

DOCS_SCHEMA = "doc_id long, text string, x double, y string"


def group_by_shard(rows) -> dict[int, list]:
    """Group rows by shard, asserting that each shard's slots are consecutive from 0."""
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_grid_is_split_into_quadrants(spark):
    rows = [
        (10 * x + y, f"{x}{y}..", x, 1000 * y) for x in range(10) for y in range(10)
    ]
    docs = make_df(spark, "doc_id long, text string, x int, y int", rows)
    shards = group_by_shard(
        shard_documents(docs, ShardingConfig(["x", "y"], target_bytes=500)).collect()
    )
    quadrants = {
        n: {(r.doc_id >= 50, r.doc_id % 10 >= 5) for r in shard}
        for n, shard in shards.items()
    }
    assert quadrants == {0: {(0, 0)}, 1: {(0, 1)}, 2: {(1, 0)}, 3: {(1, 1)}}


def test_medians_are_weighted_by_bytes(spark):
    rows = [
        (n, str(n) * length, float(n), None)
        for n, length in enumerate([4, 4, 4, 4, 24, 24])
    ]
    shards = group_by_shard(
        shard_documents(
            make_df(spark, DOCS_SCHEMA, rows), ShardingConfig(["x"], 2)
        ).collect()
    )
    assert [sorted(row.doc_id for row in shard) for shard in shards.values()] == [
        [0, 1, 2, 3],
        [4, 5],
    ]


def test_shards_match_reference_kd_tree(spark):
    rng = random.Random(1)
    coordinates = [
        (0.0, 0.0),
        (1.0, 1.0),
        *[(rng.random(), rng.random() ** 2) for _ in range(400)],
    ]
    rows = [
        (n, f"{n:>{rng.randint(30, 200)}}", *point)
        for n, point in enumerate(coordinates)
    ]
    docs = make_df(spark, "doc_id long, text string, x double, y double", rows)
    shards = group_by_shard(
        shard_documents(docs, ShardingConfig(["x", "y"], 11)).collect()
    )
    points = [(doc_id, len(text) + 16, x, y) for doc_id, text, x, y in rows]
    expected = brute_force.kd_tree_shards(points, 11)
    assert [{row.doc_id for row in shard} for shard in shards.values()] == expected


@pytest.mark.parametrize("n_before, n_holding", [(100, 1), (448, 1), (400, 2)])
def test_large_duplicate_group_is_split_only_if_boundary_is_well_inside(
    spark, n_before, n_holding
):
    rows = [(n, f"{n:>4}", float(n), None) for n in range(800)]
    rows += [(1000 + n, "copy", n_before - 0.5 + 3 * n, None) for n in range(100)]
    assignments = shard_documents(
        make_df(spark, DOCS_SCHEMA, rows), ShardingConfig(["x"], 2)
    ).collect()
    assert len({row.shard for row in assignments if row.doc_id >= 1000}) == n_holding
    assert [
        len(shard) for shard in group_by_shard(assignments).values()
    ] == pytest.approx([450, 450], abs=2)


def test_hot_keys_are_split_and_small_duplicate_groups_are_colocated(spark):
    rng = random.Random(1)
    texts = ["a third of all rows"] * 3000 + [
        f"{n // 3:>{n // 3 % 50}}" for n in range(6000)
    ]
    rows = [
        (*doc, rng.choice([0.0, rng.random()]), rng.choice("aab"))
        for doc in enumerate(texts)
    ]
    assignments = shard_documents(
        make_df(spark, DOCS_SCHEMA, rows), ShardingConfig(["x", "y"], 7)
    ).collect()
    sizes = [
        sum(row.size for row in shard) for shard in group_by_shard(assignments).values()
    ]
    assert sizes == pytest.approx([sum(sizes) / 7] * 7, rel=0.01)
    shards_per_text = Counter(
        text for text, _ in {(texts[row.doc_id], row.shard) for row in assignments}
    )
    assert [text for text, count in shards_per_text.items() if count > 1] == texts[:1]


def test_edge_case_rows_are_written_to_assigned_shards(spark, tmp_path):
    rows = [
        (None, None, None, None),
        (1, "", float("inf"), "a"),
        *[(2, "é😀", -1.5, "")] * 2,
        (3, "x" * 1_000_000, 1e300, None),
    ]
    extra_columns = ("size", "place", "node", "_entry")
    docs = with_extra_columns(make_df(spark, DOCS_SCHEMA, rows), *extra_columns)
    manifest = write_shards(
        docs, ShardingConfig(["x", "y"], 8), str(tmp_path / "shards")
    ).collect()
    assert group_by_shard(manifest).keys() <= set(range(8))
    assert sorted(row.size for row in manifest) == [16, 16, 22, 22, 1_000_016]
    written = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(row[:8] for row in written) == Counter(
        (*row, *extra_columns) for row in rows
    )
    assignments = [
        {(row.doc_id, row.shard, row.slot) for row in output}
        for output in (written, manifest)
    ]
    assert assignments[0] == assignments[1]


def test_empty_input_returns_no_rows(spark):
    assert (
        shard_documents(
            make_df(spark, DOCS_SCHEMA, []), ShardingConfig(["x"], 4)
        ).collect()
        == []
    )


def test_job_splits_sample_corpus_into_balanced_shards(spark, sample_dir, sample_texts):
    result = queries.kd_tree_sharding(spark, sample_dir)
    rows = result.collect()
    encoded = {doc_id: text.encode() for doc_id, text in sample_texts.items()}
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded.items()
    ]
    assert sorted(row[:3] for row in rows) == sorted(expected)
    sizes = [sum(row.size for row in shard) for shard in group_by_shard(rows).values()]
    assert sizes == pytest.approx(
        [sum(sizes) / 40] * 40, abs=max(row.size for row in rows)
    )
    assert not runs_python(result)


def test_n_shards_and_target_bytes_are_mutually_exclusive():
    with pytest.raises(InvalidOptions):
        ShardingConfig(["x"], n_shards=4, target_bytes=100)
