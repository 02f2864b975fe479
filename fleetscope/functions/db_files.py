"""Database size metrics derived from the catalog's ``db_files`` array column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.functions.lists import array_sum

_DATA_FILE_TYPE = 0


def data_files() -> Column:
    """Return the database's data files, excluding log files."""
    return F.filter("db_files", lambda file: file.file_type == _DATA_FILE_TYPE)


def data_pages() -> Column:
    """Return the total size of the data files in pages, or null if there are none."""
    return array_sum(data_files()["size_pages"])


def modified_percent() -> Column:
    """The share of allocated pages changed since the last full backup; null if unknown."""
    modified_pages = array_sum(F.col("db_files.modified_pages"))
    return F.try_divide(
        100.0 * modified_pages, array_sum(F.col("db_files.allocated_pages"))
    )
