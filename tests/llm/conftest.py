"""Fixtures for the sample corpus and Spark configuration."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> dict[int, str]:
    """Load the 1,000 sample texts, keyed by document ID."""
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def sample_quality(sample_dir) -> dict[int, int]:
    """Load quality labels for the labeled subset of the sample, keyed by document ID."""
    table = pq.read_table(f"{sample_dir}/labels.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["quality"].to_pylist()))


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so even small shuffles run as multiple tasks."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
