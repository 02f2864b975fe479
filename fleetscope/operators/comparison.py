"""Check two tables for equality without shuffling their rows, and find the rows that differ."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

_NESTED_TYPES = ArrayType | MapType | StructType
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
}


class RowMismatchError(RuntimeError):
    """Raised when the rows of a copy do not match its source."""


def row_hash(df: DataFrame) -> Column:
    """Return a 64-bit hash of all columns, regardless of their data types."""
    hash_inputs = [
        col
        for f in df.schema
        for col in _to_hashable_columns(F.col(f"`{f.name}`"), f.dataType)
    ]
    return F.xxhash64(*hash_inputs)


def find_missing_rows(copy: DataFrame, source: DataFrame) -> DataFrame:
    """Return the rows of ``source`` that are missing from ``copy``, preserving duplicates.

    Unlike ``exceptAll``, this supports map columns and shuffles only the copy's row hashes.
    """
    hash_col = row_hash(source).alias("hash")
    first_row = F.first(F.struct("*")).alias("row")
    source_counts = source.groupBy(hash_col).agg(F.count("*").alias("n"), first_row)
    n_missing = F.col("n") - F.coalesce("count", F.lit(0))
    return (
        source_counts.join(copy.groupBy(hash_col).count(), "hash", "left")
        .filter(n_missing > 0)
        .select("row", F.explode(F.sequence(F.lit(1), n_missing)))
        .select("row.*")
    )


def digest(df: DataFrame) -> Column:
    """Return an order-independent checksum aggregate: the row count and the sum of row hashes.

    A missing, extra or modified row goes undetected with a probability of about 1 in 2**64.
    """
    hash_sum = F.sum(row_hash(df).cast("decimal(20, 0)"))
    return F.struct(F.count("*").alias("row_count"), hash_sum.alias("hash_sum"))


def compare_digests(
    source: DataFrame, copy: DataFrame, keys: Sequence[str], *metrics: Column
) -> DataFrame:
    """Compare the digests of ``source`` and ``copy`` for each group present in either table.

    Returns the keys, the copy's ``row_count`` and ``metrics``, and an ``is_verified`` flag.
    """
    group_key = F.struct(*keys).alias("group")
    expected = source.groupBy(group_key).agg(digest(source).alias("expected"))
    actual = copy.groupBy(group_key).agg(digest(source).alias("found"), *metrics)
    return actual.join(expected, "group", "full").select(
        "group.*",
        F.coalesce("found.row_count", F.lit(0)).alias("row_count"),
        *actual.columns[2:],
        F.col("found").eqNullSafe(F.col("expected")).alias("is_verified"),
    )


def has_same_rows(source: DataFrame, copy: DataFrame) -> bool:
    """Return whether the two tables are equal as multisets."""
    source_digest, copy_digest = (
        source.agg(digest(source)).union(copy.agg(digest(source))).collect()
    )
    return source_digest == copy_digest


def require_same_rows(source: DataFrame, copy: DataFrame, copy_name: str) -> None:
    """Raise ``RowMismatchError`` unless the two tables are equal as multisets."""
    if not has_same_rows(source, copy):
        raise RowMismatchError(f"{copy_name} does not hold the rows of its source")


def _to_hashable_columns(value: Column, data_type: DataType) -> list[Column]:
    """Encode a column for ``xxhash64``, which skips nulls and does not support maps."""
    if isinstance(data_type, MapType) and not isinstance(
        data_type.valueType, _NESTED_TYPES
    ):
        return [value.isNull(), F.map_keys(value), F.map_entries(value)]
    if isinstance(data_type, _NESTED_TYPES):
        return [value.isNull(), F.to_json(value, _LOSSLESS_JSON_OPTIONS)]
    return [value.isNull(), value]
