"""Pairwise sums of a database's object ids, computed without inequality joins.

In a multiset of ``N`` elements, each of the ``c`` copies of a value ``v`` pairs with the ``N - c``
elements that differ from it. The total of ``x + y`` over unequal pairs is therefore
``N * sum(v * c) - sum(v * c**2)``, so the pairs are never materialized.

Applying this to the multiset of triple sums requires the frequency of each sum, which takes cubic
time in the number of ids. The sums are partitioned into ranges. Each task receives the ids and one
range and returns only that range's three aggregates, so individual sums are never shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.kernels import sumsets
from fleetscope.operators.ordered import get_shuffle_partitions
from fleetscope.sources.tables import DATABASE_KEY, load

_EXACT_DECIMAL_TYPE = "decimal(38, 0)"
_MOMENTS_SCHEMA = ", ".join(
    ["n_sums bigint", *[f"{name} string" for name in sumsets.MOMENT_COLUMNS]]
)


def compute_pair_sums(
    objects: DataFrame, triples_per_task: int = 2_000_000
) -> DataFrame:
    """Compute per-database pair totals of ids and of triple sums ``a + b + c`` (``a`` smallest)."""
    n = F.count("*")
    # Each range scans all id pairs, so cap the number of ranges at the number of ids.
    databases = objects.groupBy(DATABASE_KEY).agg(
        n.alias("n_objects"),
        F.when(
            n > 1, F.sum(F.col("object_id").cast(_EXACT_DECIMAL_TYPE)) * (n - 1)
        ).alias("pair_total"),
        F.sort_array(F.collect_list("object_id")).alias("ids"),
        F.least(F.ceil(n**3 / 6 / triples_per_task), n).alias("n_ranges"),
    )
    moments = F.pandas_udf(sumsets.range_moments, _MOMENTS_SCHEMA)(
        "ids", "range_no", "n_ranges"
    )
    n_triples, total, equal_total = (
        F.sum(F.col(name).cast(_EXACT_DECIMAL_TYPE)) for name in sumsets.MOMENT_COLUMNS
    )
    return (
        databases.withColumn(
            "range_no", F.explode(F.sequence(F.lit(0), F.col("n_ranges") - 1))
        )
        .repartition(get_shuffle_partitions(objects))
        .select("*", F.inline(F.array(moments)))
        .groupBy(*DATABASE_KEY, "n_objects", "pair_total")
        .agg(
            F.when(F.sum("n_sums") > 1, n_triples * total - equal_total).alias(
                "expanded_total"
            )
        )
    )


def object_pair_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum over unequal pairs of each database's object ids, and of their triple sums."""
    return compute_pair_sums(load(spark, data_dir, "db_objects"))
