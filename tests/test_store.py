"""Tests for atomic, idempotent table writes and scratch directories shared by executors."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from fleetscope.operators.comparison import RowMismatchError, require_same_rows
from fleetscope.sources.store import GrowingTable, VersionedTable, load_exactly_once
from fleetscope.sources.workspace import output_dir, shared_dir
from tests.builders import values


def build_failing_df(spark):
    return spark.range(8).selectExpr("if(id < 7, id, raise_error('stopped')) AS id")


def test_failed_write_leaves_previous_version_readable(spark, out_dir):
    table = VersionedTable(spark, out_dir, "id bigint")
    assert not table.exists() and table.read().isEmpty()
    table.publish(spark.range(2))
    with pytest.raises(PySparkException):
        table.publish(build_failing_df(spark))
    assert values(table.read(), "id") == [0, 1]

    [first_version_dir] = table.live_folders()
    table.publish(table.read().selectExpr("id + 10 AS id"))
    assert values(table.read(), "id") == [10, 11]
    assert first_version_dir in table.unused_folders()


def test_part_is_appended_exactly_once_after_failure(spark, out_dir):
    table = GrowingTable(spark, out_dir, "id bigint")
    table.add("a", spark.range(1))
    with pytest.raises(PySparkException):
        table.add("b", build_failing_df(spark))
    assert table.last_part() == "a"

    table.add("b", spark.range(5, 6))
    assert values(table.add("b", spark.range(100)), "id") == [5]
    assert values(table.read(), "id") == [0, 5]


def test_version_is_not_published_when_validation_fails(spark, out_dir):
    table = VersionedTable(spark, out_dir)
    table.publish(spark.range(1))
    with pytest.raises(RowMismatchError):
        table.publish(
            spark.range(2),
            lambda staged_df: require_same_rows(spark.range(3), staged_df, "copy"),
        )
    assert values(table.read(), "id") == [0]


def test_ledger_resumes_interrupted_load_without_duplicating_files(spark, out_dir):
    ledger, target = (
        GrowingTable(spark, f"{out_dir}/{name}") for name in ("ledger", "loaded")
    )

    def write_batch(part, files_df):
        target.add(part, files_df.selectExpr("id", f"{int(part)} AS load"))

    def interrupt_load(*_):
        raise InterruptedError

    with pytest.raises(InterruptedError):
        load_exactly_once(ledger, spark.range(2), "id", interrupt_load)
    for _ in range(2):
        load_exactly_once(ledger, spark.range(3), "id", write_batch)
    assert values(target.read(), "id", "load") == [(0, 1), (1, 1), (2, 2)]
    assert len(ledger.live_folders()) == 2


@pytest.mark.parametrize("shelf_width", [0, 1, 2])
def test_read_excludes_expired_parts(spark, out_dir, shelf_width):
    table = GrowingTable(spark, out_dir, "id bigint", shelf_width=shelf_width)
    for i in range(3):
        table.add(f"p{i}", spark.range(i, i + 1))
    table.expire_before("p1")
    assert values(table.read(), "id") == [1, 2]
    assert values(table.read_parts("p2"), "id") == [2]
    assert len(table.unused_folders()) == 1


def test_default_output_dir_is_unique_under_shared_dir(spark):
    assert output_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))
    assert output_dir(spark) != output_dir(spark)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
