"""Read a directory of raw files in place as rows with the ``landed_files`` schema.

A file's relative path may specify its ``kind``, ``origin``, ``landing_id`` and ``landed_at``
(e.g. ``2024-03-01T09:30:00Z``) as percent-encoded ``name=value`` fields, separated by slashes or
commas. These default to its top-level directory, its parent directory, a hash of the path and its
modification time, respectively. Names that start with a dot or an underscore are skipped, so
writers should create a file under such a name and then rename it.

Spark's file sources skip empty files and list files on the driver, so listing and reading are done
in executor tasks instead.
"""

from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetscope.functions.names import matches_wildcard
from fleetscope.functions.times import instant
from fleetscope.kernels.files import (
    FILE_ENTRY_SCHEMA,
    expand_folders,
    read_file_contents,
)
from fleetscope.sources.folders import FileSystem

LISTING_SCHEMA = (
    "landing_id bigint, kind string, origin string, landed_at timestamp, path string"
)

_PARALLEL_LISTING_DEPTH = 2


def list_files(
    spark: SparkSession, folder: str, pattern: str, modified_after: datetime
) -> DataFrame:
    """Recursively list files by path pattern and modification time, without opening them."""
    full_path = F.concat(
        F.lit(f"{unquote(FileSystem(spark, folder).uri(folder))}/"), "path"
    )
    files_df = _walk(spark, folder).select(
        full_path.alias("file_path"),
        F.substring_index("path", "/", -1).alias("file_name"),
        "modified_at",
        "size_bytes",
    )
    is_recent = F.col("modified_at") > instant(modified_after)
    return files_df.filter(is_recent & matches_wildcard("file_path", pattern))


def list_raw_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively list files by name pattern as ``LISTING_SCHEMA`` rows, without opening them."""
    parent_dir = F.regexp_extract("path", "([^/]*)/[^/]*$", 1)
    fields = {
        "landing_id": F.coalesce(
            _parse_path_field("landing_id").try_cast("bigint"), F.xxhash64("path")
        ),
        "kind": F.coalesce(
            _parse_path_field("kind"), F.regexp_extract("path", "^([^/]*)/", 1)
        ),
        "origin": F.coalesce(_parse_path_field("origin"), parent_dir),
        "landed_at": F.coalesce(
            _parse_path_field("landed_at").try_cast("timestamp"), "modified_at"
        ),
    }
    matches_pattern = matches_wildcard(F.substring_index("path", "/", -1), pattern)
    return (
        _walk(spark, folder)
        .filter(matches_pattern)
        .withColumns(fields)
        .select(*fields, "path")
    )


def read_raw_files(listing_df: DataFrame, folder: str) -> DataFrame:
    """Read the files listed by ``list_raw_files``, replacing ``path`` with the file's ``body``."""
    uri = FileSystem(listing_df.sparkSession, folder).uri(folder)
    files_df = _repartition_by_path(listing_df.to(StructType.fromDDL(LISTING_SCHEMA)))
    schema = f"{LISTING_SCHEMA}, body string"
    return files_df.mapInArrow(
        lambda batches: read_file_contents(batches, uri), schema
    ).drop("path")


def _walk(spark: SparkSession, folder: str) -> DataFrame:
    """List non-hidden files as ``FILE_ENTRY_SCHEMA`` rows, scanning subdirectories in parallel."""
    uri = FileSystem(spark, folder).uri(folder)

    def expand_entries(df: DataFrame, recursive: bool) -> DataFrame:
        return df.mapInArrow(
            lambda batches: expand_folders(batches, uri, recursive), FILE_ENTRY_SCHEMA
        )

    entries_df = spark.sql("SELECT '' AS path, true AS is_folder").to(
        StructType.fromDDL(FILE_ENTRY_SCHEMA)
    )
    for _ in range(_PARALLEL_LISTING_DEPTH):
        entries_df = _repartition_by_path(expand_entries(entries_df, recursive=False))
    is_hidden = F.col("path").rlike("(^|/)[._]")
    return expand_entries(entries_df, recursive=True).filter(
        ~F.col("is_folder") & ~is_hidden
    )


def _parse_path_field(field: str) -> Column:
    values = F.regexp_extract_all("path", F.lit(f"(?:^|[/,]){field}=([^/,]*)"))
    return F.try_url_decode(F.replace(F.get(values, 0), F.lit("+"), F.lit("%2B")))


def _repartition_by_path(df: DataFrame) -> DataFrame:
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, "path")
