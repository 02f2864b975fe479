"""Compact the closed daily partitions of the collector's store into a few sorted files."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetscope.defaults import AS_OF
from fleetscope.functions.times import as_utc, instant, utc_date
from fleetscope.operators.series import SERIES_KEY_COLUMNS
from fleetscope.sources.samples import SampleStore
from fleetscope.validation import require, within


def get_series_file_ranges(store: SampleStore) -> DataFrame:
    """Return sample statistics and the first and last compacted file number per day and series."""
    samples = store.read_with_files()
    files = samples.select("day", "packed_file").dropna().distinct()
    file_window = Window.partitionBy("day").orderBy(
        F.length("packed_file"), "packed_file"
    )
    file_number = F.row_number().over(file_window)
    file_stats = samples.groupBy("day", *SERIES_KEY_COLUMNS, "packed_file").agg(
        F.count("*").alias("n_samples"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.sum("sample_value").alias("value_sum"),
    )
    return (
        file_stats.join(
            files.withColumn("file_no", file_number), ["day", "packed_file"], "left"
        )
        .groupBy(F.col("day").alias("sample_date"), *SERIES_KEY_COLUMNS)
        .agg(
            F.sum("n_samples").alias("n_samples"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("value_sum").alias("value_sum"),
            F.min("file_no").alias("first_file"),
            F.max("file_no").alias("last_file"),
        )
    )


def metric_store_compaction(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    max_rows: int = 5_000_000,
    retention: timedelta | None = None,
) -> DataFrame:
    """Compact each closed daily partition of the collector's store, sorting by series and time.

    ``data_dir`` is the output directory of the ``collect`` stream, which can keep running.
    Partitions before the ``as_of`` date are closed. Each file has at most ``max_rows`` rows. If
    ``retention`` is set, partitions entirely older than it are expired first. Returns a summary of
    the resulting store by day and series. ``SampleStore.unused_folders`` lists the directories
    that are no longer referenced.
    """
    require(
        within("max_rows", max_rows, 1000)
        | {"retention must be positive": retention is None or retention > timedelta(0)}
    )
    store = SampleStore(spark, data_dir)
    if retention:
        store.expire((as_utc(as_of) - retention).date())
    store.compact(as_utc(as_of).date(), max_rows)
    return get_series_file_ranges(store).select(
        "sample_date",
        *SERIES_KEY_COLUMNS,
        (F.col("sample_date") < utc_date(instant(as_of))).alias("is_closed"),
        "n_samples",
        "first_ts",
        "last_ts",
        "value_sum",
        F.lit(max_rows).cast("bigint").alias("max_rows"),
        "first_file",
        "last_file",
    )
