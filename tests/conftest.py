"""Shared pytest fixtures for the Spark session and test data directories."""

import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from fleetscope.operators.ordered import SPLIT_ABOVE_ROWS_SETTING
from fleetscope.operators.placement import ROWS_PER_TASK_SETTING
from fleetscope.session import build_session
from tests.builders import write_tables
from tests.dirty_fleet import generate_dirty_fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone far from UTC and with daylight saving to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "3g",
        # Inputs are tiny, so run time is dominated by compilation and the per-file chmod process.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            " -Djdk.lang.Process.launchMechanism=VFORK"
            f" -Dderby.stream.error.file={tmp_dir}/derby.log"
        ),
    }
    session = build_session("fleetscope-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of sample data for a fleet of fifty servers."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample tables")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def dirty_dir(spark, tmp_path_factory) -> str:
    """Write a small synthetic fleet with ties, nulls, duplicates and boundary values."""
    return write_tables(tmp_path_factory.mktemp("dirty"), generate_dirty_fleet(seed=1))


@pytest.fixture
def data_dir(spark, tmp_path):
    """Return a factory that writes a data directory from lists of rows keyed by table name."""
    counter = itertools.count()
    return lambda **tables: write_tables(tmp_path / f"data-{next(counter)}", tables)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def split_groups(spark):
    """Force skewed groups to be split across tasks, however small they are."""
    spark.conf.set(SPLIT_ABOVE_ROWS_SETTING, "0")
    yield
    spark.conf.unset(SPLIT_ABOVE_ROWS_SETTING)


@pytest.fixture
def small_tasks(spark):
    """Lower the rows-per-task setting and yield a row count that needs four tasks per core."""
    spark.conf.set(ROWS_PER_TASK_SETTING, "400")
    yield 4 * 400 * spark.sparkContext.defaultParallelism
    spark.conf.unset(ROWS_PER_TASK_SETTING)


@pytest.fixture
def stopped_at(monkeypatch):
    """Return a context manager that patches a method or function to fail and expects that error."""

    def raise_interrupted(*_, **__):
        raise InterruptedError("stopped by the test")

    @contextmanager
    def inject_failure(target, name):
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(target, name, raise_interrupted)
            yield

    return inject_failure
