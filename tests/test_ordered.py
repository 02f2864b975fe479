"""Tests that running aggregates and lookups return the same rows with or without skew handling."""

import itertools

import pytest
from pyspark.sql import functions as F

from fleetscope.operators import ordered
from fleetscope.operators.ordered import Groups
from fleetscope.operators.ranking import top_k
from tests.builders import values


@pytest.fixture
def rows(spark):
    """Return a DataFrame skewed toward the null key, with long runs of null values."""
    return spark.range(600).selectExpr(
        "id",
        "CASE WHEN id % 4 = 0 THEN id % 28 END AS key",
        "CASE WHEN id % 200 < 60 THEN id * 37 % 101 END AS value",
    )


def test_small_skewed_groups_are_not_split(rows):
    assert not Groups.measure(rows, ["key"]).overloads


def test_large_uniform_groups_are_not_split(rows, split_groups):
    assert not Groups.measure(rows, ["id"], weight=10**9).overloads


@pytest.mark.parametrize("weight", [1, 10**6], ids=["whole", "split"])
def test_running_aggregates_match_python_reference(rows, weight):
    groups = Groups.measure(rows, ["key"], weight)
    value_col = F.col("value")
    assert bool(groups.overloads) == (weight > 1)
    aggs = {
        "number": ordered.row_number(),
        "n_known": ordered.running_count(value_col.isNotNull()),
        "highest": ordered.running_max(value_col),
        "lowest": ordered.running_min(value_col),
        "lowest_before": ordered.preceding_min(value_col),
        "previous": ordered.preceding_last(value_col),
    }

    expected = []
    for _, group in itertools.groupby(
        values(rows, "key", "id", "value"), lambda row: row[0]
    ):
        non_null = []
        for row_number, (_, row_id, value) in enumerate(reversed(list(group)), 1):
            preceding = (min(non_null), non_null[-1]) if non_null else (None, None)
            non_null += [] if value is None else [value]
            cumulative = (
                len(non_null),
                max(non_null, default=None),
                min(non_null, default=None),
            )
            expected.append((row_id, row_number, *cumulative, *preceding))
    assert values(groups.scan(rows, [F.desc("id")], **aggs), "id", *aggs) == sorted(
        expected
    )


def test_skewed_group_is_split_across_partitions(spark, rows, split_groups):
    groups = Groups.measure(rows, ["key"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df = groups.numbered(rows, ["id"], "number").withColumn(
            "task", F.spark_partition_id()
        )
        partition_ids = [
            partition_id for partition_id, _ in values(numbered_df, "task", "number")
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_join(spark, rows, split_groups, how):
    rows = rows.fillna({"key": 4})
    lookup_df = spark.range(10).selectExpr("id AS key", "id * 2 AS name")
    groups = Groups.measure(rows, ["key"])
    assert groups.overloads
    joined_df = groups.look_up(rows, lookup_df, how)
    assert values(joined_df, "id", "name") == values(
        rows.join(lookup_df, "key", how), "id", "name"
    )


def test_top_k_applies_partial_limit_before_shuffle_for_small_k(rows, capsys):
    top_k(rows, ["key"], ["id"], 3, "rank").explain()
    assert "3, Partial" in capsys.readouterr().out


def test_global_top_k_with_large_k(spark, split_groups):
    ranked_df = top_k(spark.range(3000), [], [F.desc("id")], 2000, "rank")
    assert values(ranked_df, "rank", "id") == [
        (rank, 3000 - rank) for rank in range(1, 2001)
    ]
