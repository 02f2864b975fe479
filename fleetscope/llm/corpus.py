"""Helpers for loading corpus tables and locating vocabulary files."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 << 20


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``documents``, ``labels`` or ``conversations`` from a data folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def rebalance_documents(docs: DataFrame) -> DataFrame:
    """Prepare documents for text processing with balanced partitions and small Arrow batches.

    Single-file input, which is often not splittable, is repartitioned across all cores. Unless the
    session already sets a limit, Arrow batches are capped at a few megabytes: a Python worker
    retains the memory of its largest batch, and Spark's default batches are sized for narrow rows.
    """
    spark = docs.sparkSession
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    if len(docs.inputFiles()) != 1:
        return docs
    return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")


def resolve_vocabulary_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a file in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver reads the file; the vocabulary is sent to the executors.
    """
    return Path(folder or os.environ[TOKENIZER_DIR_VARIABLE], name)
