"""Top-k and latest-record selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.ordered import Groups
from fleetscope.validation import require, within

# Below this rank, Spark applies a window group limit before the shuffle, so skew is harmless.
_GROUP_LIMIT_THRESHOLD = 1000


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return each group's first ``k`` rows by ``order``, numbered from 1 in ``rank_column``.

    If ``keys`` is empty, all rows form one group.
    """
    require(within("k", k, 1))
    keyed_df = df if keys else df.withColumn("_all", F.lit(0))
    keys = tuple(keys) or ("_all",)
    groups = (
        Groups.small(keys)
        if k < _GROUP_LIMIT_THRESHOLD
        else Groups.measure(keyed_df, keys)
    )
    return (
        groups.numbered(keyed_df, order, rank_column)
        .filter(F.col(rank_column) <= k)
        .drop("_all")
    )


def latest(df: DataFrame, keys: Sequence[str], *order_columns: str) -> DataFrame:
    """Return each group's first row by ``order_columns`` descending, with nulls last."""
    return top_k(
        df, keys, [F.desc(column) for column in order_columns], 1, "_rank"
    ).drop("_rank")
