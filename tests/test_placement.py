"""Tests for repartitioning rows into partitions of bounded size."""

from pyspark.sql import functions as F

from fleetscope.operators.placement import repartition_by_placement
from tests.builders import count_nonempty_partitions, values


def test_partition_count_scales_with_rows_without_splitting_groups(spark, small_tasks):
    df = repartition_by_placement(
        spark.range(small_tasks).selectExpr("id", "nullif(id div 20, 0) AS key"),
        ["key"],
    )
    assert values(df, "id") == list(range(small_tasks))
    assert count_nonempty_partitions(df) > 2 * spark.sparkContext.defaultParallelism
    assert (
        df.select("key", F.spark_partition_id()).distinct().count() == small_tasks // 20
    )


def test_oversized_group_is_split_across_partitions(spark, small_tasks):
    df = repartition_by_placement(
        spark.range(2 * small_tasks).selectExpr("id", "id < 0 AS key"), ["key"]
    )
    assert values(df, "id") == list(range(2 * small_tasks))
    assert count_nonempty_partitions(df) > 2 * spark.sparkContext.defaultParallelism


def test_repartition_handles_empty_input(spark):
    assert repartition_by_placement(spark.range(0), ["id"]).isEmpty()
