"""Assign consecutive row numbers within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.expressions import unique_column_name
from fleetscope.operators.ordered import get_shuffle_partitions

_MIN_SALT_BUCKETS = 256


def with_shuffled_row_number(
    df: DataFrame, key_col: str, id_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Number the rows of each non-null key from 0, in a pseudorandom order based on ``id_cols``.

    Each key's rows are salted into buckets by hash. Each bucket is numbered independently and
    offset by the row count of the preceding buckets, so no window partition is larger than one
    bucket. ``df`` is read twice.
    """
    salt_col = unique_column_name(df, "_lane")
    offset_col = unique_column_name(df, "_tally")
    n_buckets = max(_MIN_SALT_BUCKETS, get_shuffle_partitions(df))
    salted = df.withColumn(salt_col, F.pmod(F.xxhash64(*id_cols), F.lit(n_buckets)))
    bucket_sizes = salted.groupBy(
        F.col(key_col).alias("key"), F.col(salt_col).alias("lane")
    ).count()
    start = F.sum("count").over(Window.partitionBy("key").orderBy("lane")) - F.col(
        "count"
    )
    offsets = bucket_sizes.select(
        F.struct("key", "lane", start.alias("start")).alias(offset_col)
    )
    bucket = F.col(offset_col)
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(key_col, salt_col).orderBy(*id_cols)) - 1
    )
    return (
        salted.withColumn(output_col, index_in_bucket)
        .join(
            offsets,
            (F.col(key_col) == bucket["key"]) & (F.col(salt_col) == bucket["lane"]),
        )
        .withColumn(output_col, bucket["start"] + F.col(output_col))
        .drop(salt_col, offset_col)
    )
