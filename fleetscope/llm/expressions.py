"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null gives an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(r"\S+"), 0)


def index_range(count: Column, step: int = 1) -> Column:
    """Return an array of integers from 0 to ``count`` (exclusive), in increments of ``step``."""
    empty = F.array().cast("array<int>")
    return F.when(count > 0, F.sequence(F.lit(0), count - 1, F.lit(step))).otherwise(
        empty
    )


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name
