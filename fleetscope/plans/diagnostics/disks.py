"""I/O latency per drive and space usage per database."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.db_files import data_files, data_pages, modified_percent
from fleetscope.functions.lists import length, array_sum
from fleetscope.functions.numbers import int_div
from fleetscope.sources.tables import DATABASE_KEY, PAGE_KB, load

_MB_PER_PAGE = PAGE_KB / 1024
_FILE_COUNTERS = [
    "num_of_reads",
    "num_of_writes",
    "num_of_bytes_read",
    "num_of_bytes_written",
    "io_stall_read_ms",
    "io_stall_write_ms",
    "io_stall",
]


def drive_letter(path: Column) -> Column:
    """Return the first two characters of a path, such as ``D:``."""
    return F.substring(path, 1, 2)


def parent_folder(path: Column) -> Column:
    """Return a path's parent directory, which distinguishes Linux mount points."""
    return F.regexp_replace(path, r"[\\/][^\\/]*\z", "")


def compute_drive_latency(
    captures: DataFrame,
    catalog: DataFrame,
    get_drive: Callable[[Column], Column] = drive_letter,
) -> DataFrame:
    """Compute average latency and bytes per read, write and transfer for each capture and drive.

    Averages use integer division. Both write metrics are 0 for a drive with no write stalls.
    Files of databases that are no longer in the catalog are excluded.
    """
    drive = F.coalesce(get_drive(F.col("physical_name")), F.lit(""))
    files = catalog.select(*DATABASE_KEY, F.inline("db_files")).withColumn(
        "drive", drive
    )
    totals = (
        captures.select("capture_id", "instance_id", F.inline("file_stats"))
        .join(files, [*DATABASE_KEY, "file_id"])
        .groupBy("capture_id", "drive", "instance_id")
        .agg(*[F.sum(counter).alias(counter) for counter in _FILE_COUNTERS])
    )
    reads, writes, bytes_read, bytes_written, read_stall, write_stall, total_stall = (
        map(F.col, _FILE_COUNTERS)
    )

    def avg_per_op(total: Column, operations: Column, zero_guard: Column) -> Column:
        return F.when(zero_guard == 0, 0).otherwise(int_div(total, operations))

    transfers = reads + writes
    return totals.select(
        "capture_id",
        "drive",
        "instance_id",
        avg_per_op(read_stall, reads, reads).alias("read_latency_ms"),
        avg_per_op(write_stall, writes, write_stall).alias("write_latency_ms"),
        avg_per_op(total_stall, transfers, transfers).alias("overall_latency_ms"),
        avg_per_op(bytes_read, reads, reads).alias("bytes_per_read"),
        avg_per_op(bytes_written, writes, write_stall).alias("bytes_per_write"),
        avg_per_op(bytes_read + bytes_written, transfers, transfers).alias(
            "bytes_per_transfer"
        ),
    )


def compute_space_usage(catalog: DataFrame) -> DataFrame:
    """Compute each database's data size, used space and modified percentage.

    ``is_uniform`` is true if all data files are the same size; otherwise the largest file receives
    most of the writes.
    """
    return catalog.select(
        *DATABASE_KEY,
        length(data_files()).alias("n_data_files"),
        (data_pages() * _MB_PER_PAGE).alias("size_mb"),
        (array_sum(data_files()["used_pages"]) * _MB_PER_PAGE).alias("used_mb"),
        modified_percent().alias("modified_pct"),
        (length(F.array_distinct(data_files()["size_pages"])) == 1).alias("is_uniform"),
    )


def compute_file_balance(catalog: DataFrame) -> DataFrame:
    """Compute each data file's share of its database's used space.

    Only includes files with non-null ``used_pages``, in databases with at least two such files.
    ``excess_mb`` is the amount a rebalance would move out of the file, or into it if negative.
    """
    files_with_usage = F.filter(data_files(), lambda file: file.used_pages.isNotNull())
    databases = catalog.select(*DATABASE_KEY, files_with_usage.alias("files")).select(
        "*",
        length("files").alias("n_files"),
        array_sum(F.col("files.used_pages")).alias("all_pages"),
    )
    used_pages = F.col("used_pages")
    total_pages = F.col("all_pages")
    return (
        databases.filter("n_files > 1")
        .select("*", F.inline("files"))
        .select(
            *DATABASE_KEY,
            "file_id",
            "physical_name",
            (used_pages * _MB_PER_PAGE).alias("used_mb"),
            F.try_divide(100.0 * used_pages, total_pages).alias("share_pct"),
            ((used_pages - total_pages / F.col("n_files")) * _MB_PER_PAGE).alias(
                "excess_mb"
            ),
        )
    )


def drive_latency_report(
    spark: SparkSession, data_dir: str, by_folder: bool = False
) -> DataFrame:
    """Report I/O latency and transfer sizes per drive, or per folder, for every capture."""
    return compute_drive_latency(
        load(spark, data_dir, "server_captures"),
        load(spark, data_dir, "db_catalog"),
        parent_folder if by_folder else drive_letter,
    )


def database_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every database's size, used space and modified percentage."""
    return compute_space_usage(load(spark, data_dir, "db_catalog"))


def data_file_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data skew across each database's data files, which limits parallel I/O."""
    return compute_file_balance(load(spark, data_dir, "db_catalog"))
