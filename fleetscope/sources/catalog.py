"""Spark catalog tables whose files are stored in a job's output directory."""

import hashlib

from pyspark.sql import SparkSession


def get_or_create_database(spark: SparkSession, out_dir: str) -> str:
    """Return the name of the catalog database located in ``out_dir``, creating it if needed."""
    name = f"fleetscope_{hashlib.sha256(out_dir.encode()).hexdigest()[:16]}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {{folder}}",
        folder=f"{out_dir}/tables",
    )
    return name
