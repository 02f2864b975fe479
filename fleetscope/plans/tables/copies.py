"""Table copies written as evenly sized files and verified by reading them back."""

import math
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators.comparison import compare_digests, require_same_rows
from fleetscope.sources.folders import FileSystem
from fleetscope.sources.store import Validator, VersionedTable
from fleetscope.sources.tables import SCHEMAS, load, table_path
from fleetscope.sources.workspace import output_dir, run_concurrently
from fleetscope.validation import one_of, require, within

TARGET_FILE_BYTES = 256 << 20
# One task writes each file, and highly compressible rows are far larger in memory than on disk.
FILE_ROWS = 2_000_000

_MIN_FILES = 8


def write_striped(
    rows: DataFrame,
    root: str,
    n_files: int,
    compression: str = "zstd",
    check: Validator | None = None,
) -> DataFrame:
    """Write the rows round-robin across ``n_files`` compressed files and read them back."""
    options = {"compression": compression, "maxRecordsPerFile": "0"}
    table = VersionedTable(rows.sparkSession, root, write_options=options)
    return table.publish(rows.repartition(n_files), check)


def estimate_file_count(spark: SparkSession, data_dir: str, table: str) -> int:
    """Estimate a table's file count from ``TARGET_FILE_BYTES`` and ``FILE_ROWS`` (minimum eight)."""
    path = table_path(data_dir, table)
    n_files_by_bytes = math.ceil(
        FileSystem(spark, path).total_bytes(path) / TARGET_FILE_BYTES
    )
    n_files_by_rows = math.ceil(load(spark, data_dir, table).count() / FILE_ROWS)
    return max(_MIN_FILES, n_files_by_bytes, n_files_by_rows)


def rows_per_file(df: DataFrame, n_files: int) -> DataFrame:
    """Count the rows in each file of a striped copy, reporting 0 for empty partitions."""
    counts = df.groupBy(F.col("_metadata.file_name")).count()
    file_number = F.regexp_extract("file_name", r"\Apart-(\d+)", 1).cast("int") + 1
    expected_files = df.sparkSession.range(1, n_files + 1).selectExpr(
        "int(id) AS file_no"
    )
    return expected_files.join(
        counts.withColumn("file_no", file_number), "file_no", "left"
    ).select("file_no", F.coalesce("count", F.lit(0)).alias("row_count"))


def verify_command_log(source: DataFrame, copies: Mapping[str, DataFrame]) -> DataFrame:
    """Report summary statistics per copy and server, and whether the rows match the source."""
    aggregates = (
        F.sum(F.char_length("command")).alias("command_chars"),
        F.max("start_time").alias("last_start"),
    )
    reports = []
    for name, copy in copies.items():
        report = compare_digests(source, copy, ["instance_id"], *aggregates)
        reports.append(report.select(F.lit(name).alias("copy_name"), "*"))
    return reduce(DataFrame.union, reports)


def table_copy_verified(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    mirror_dir: str | None = None,
    n_files: int | None = None,
    compression: str = "zstd",
) -> DataFrame:
    """Back up the command log as a striped ``primary`` and ``mirror`` copy, and verify both.

    If ``n_files`` is omitted, it is estimated from the table size.
    """
    require(within("n_files", n_files, 1))
    n_files = n_files or estimate_file_count(spark, data_dir, "command_log")
    out_dir = output_dir(spark, out_dir)
    source = load(spark, data_dir, "command_log")
    target_dirs = {"primary": out_dir, "mirror": mirror_dir or out_dir}
    write_tasks = [
        partial(
            write_striped,
            source,
            f"{target_dir}/command_log_{name}",
            n_files,
            compression,
        )
        for name, target_dir in target_dirs.items()
    ]
    return verify_command_log(
        source, dict(zip(target_dirs, run_concurrently(spark, write_tasks)))
    )


def table_rebalance(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    table: str = "metric_samples",
    n_files: int | None = None,
) -> DataFrame:
    """Rewrite a skewed table as ``<table>_rebalanced`` in evenly sized files and count rows per file.

    If ``n_files`` is omitted, it is estimated from the table size. The new table is published only
    if its rows match the source exactly; otherwise ``RowMismatchError`` is raised.
    """
    require({**one_of("table", table, SCHEMAS), **within("n_files", n_files, 1)})
    n_files = n_files or estimate_file_count(spark, data_dir, table)
    source = load(spark, data_dir, table)
    root = f"{output_dir(spark, out_dir)}/{table}_rebalanced"
    validator = partial(require_same_rows, source, copy_name=root)
    return rows_per_file(write_striped(source, root, n_files, check=validator), n_files)
