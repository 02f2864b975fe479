"""Multi-resolution rollups of storage performance for historical time range queries.

A summary holds a resource's counts, exact sums, maxima and a read latency sketch for one period.
All of these are mergeable, so a load updates only the periods that its samples fall in, and a range
query reads only the coarsest periods that cover it. Raw samples are not stored; only their keys
(resource and timestamp) are kept, to deduplicate across loads. Queries never read those keys.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.defaults import AS_OF
from fleetscope.functions.sketches import sketch_bin, sketch_percentile
from fleetscope.functions.times import (
    MICROS_PER_SECOND,
    bucket_start,
    instant,
    to_micros,
)
from fleetscope.operators.ordered import get_shuffle_partitions
from fleetscope.operators.placement import repartition_by_placement
from fleetscope.plans.storage.performance import OPERATION_COLUMNS
from fleetscope.sources.store import PartitionedTable
from fleetscope.sources.tables import load
from fleetscope.sources.workspace import output_dir, staged
from fleetscope.validation import require

# Each tier's period is an integer multiple of the next tier's.
TIERS = {
    "day": timedelta(days=1),
    "4h": timedelta(hours=4),
    "30m": timedelta(minutes=30),
}
RESOURCE_KEY = ["array_name", "kind", "resource_id"]

_SAMPLE_KEY = ["resource_id", "ts"]
_EXACT_SUM_TYPE = "decimal(38, 0)"
_MERGE_AGGREGATES = {
    "n_samples": F.sum,
    **{f"{stat}_{name}": F.sum for name in OPERATION_COLUMNS for stat in ("n", "sum")},
    **{f"max_{name}": F.max for name in OPERATION_COLUMNS},
}
_SUMMARY_SCHEMA = ", ".join(
    [
        *[f"{name} string" for name in RESOURCE_KEY],
        *[
            f"{name} {_EXACT_SUM_TYPE if name.startswith('sum') else 'bigint'}"
            for name in _MERGE_AGGREGATES
        ],
        "latencies map<int, bigint>, ts timestamp, period string",
    ]
)


@dataclass(frozen=True)
class TimeRange:
    """A named interval ``[start, end)`` with both bounds aligned to a half-hour."""

    name: str
    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        start = to_micros(self.start)
        end = to_micros(self.end)
        min_width = to_micros(min(TIERS.values()))
        require(
            {
                "start must be before end": start < end,
                "start and end must be whole half-hours": start % min_width
                == end % min_width
                == 0,
            }
        )

    def periods(self) -> Iterator[str]:
        """Yield the fewest periods that cover the range exactly, as ``<tier>_<epoch seconds>``."""
        start, end = to_micros(self.start), to_micros(self.end)
        widths = [(tier, to_micros(width)) for tier, width in TIERS.items()]
        while start < end:
            tier, width = next(
                (t, w) for t, w in widths if start % w == 0 and start + w <= end
            )
            yield f"{tier}_{start // MICROS_PER_SECOND}"
            start += width


RANGES = (
    TimeRange("day", AS_OF - timedelta(days=3), AS_OF - timedelta(days=2)),
    TimeRange("incident", AS_OF - timedelta(hours=72.5), AS_OF - timedelta(hours=34.5)),
    TimeRange("month", AS_OF - timedelta(days=31), AS_OF),
)


def summaries_table(spark: SparkSession, out_dir: str) -> PartitionedTable:
    """Return the table of summaries and daily sample keys, partitioned by ``period``.

    Both are stored in one table so that a load commits atomically.
    """
    return PartitionedTable(
        spark, f"{out_dir}/perf_summaries", _SUMMARY_SCHEMA, partition_by=["period"]
    )


def add_samples(table: PartitionedTable, perf: DataFrame) -> None:
    """Merge new samples into their periods' summaries, skipping any that were already loaded."""
    seen_partition = _period_key("seen", TIERS["day"])
    new_samples = perf.select(
        *RESOURCE_KEY, "ts", *OPERATION_COLUMNS, "usec_per_read_op"
    ).distinct()
    if table.partitions():
        seen_keys = table.read_partitions(
            _distinct_periods(perf.withColumn("period", seen_partition))
        )
        new_samples = new_samples.join(seen_keys, _SAMPLE_KEY, "left_anti")
    new_samples = staged(new_samples)

    tier_period = F.explode(
        F.array(*[_period_key(tier, width) for tier, width in TIERS.items()])
    )
    sample_summaries = _as_summaries(new_samples).withColumn("period", tier_period)
    if affected_periods := _distinct_periods(sample_summaries):
        combined = table.read_partitions(affected_periods).unionByName(sample_summaries)
        new_keys = new_samples.select(*_SAMPLE_KEY, seen_partition.alias("period"))
        updates = _merged(combined, ["period", *RESOURCE_KEY]).unionByName(
            new_keys, allowMissingColumns=True
        )
        # There are many periods and their sizes are skewed, so range-partition to balance tasks.
        balanced = updates.repartitionByRange(
            get_shuffle_partitions(updates), "period", "resource_id"
        )
        table.change(balanced, drop=affected_periods, rebalance=False)


def summarise_ranges(table: PartitionedTable, ranges: Sequence[TimeRange]) -> DataFrame:
    """Aggregate each range by resource, with subtotals per array and kind (null ``resource_id``)."""
    range_periods = {
        r.name: sorted(table.partitions().intersection(r.periods())) for r in ranges
    }
    range_names = [
        F.when(F.col("period").isin(periods), name)
        for name, periods in range_periods.items()
    ]
    summaries = (
        table.read_partitions(
            {period for periods in range_periods.values() for period in periods}
        )
        .withColumn("range_name", F.explode(F.array_compact(F.array(*range_names))))
        .withColumn("resource_id", F.explode(F.array("resource_id", F.lit(None))))
    )
    return _merged(summaries, ["range_name", *RESOURCE_KEY]).select(
        "range_name",
        *RESOURCE_KEY,
        "n_samples",
        *[
            F.try_divide(F.col(f"sum_{name}").cast("double"), f"n_{name}").alias(
                f"mean_{name}"
            )
            for name in OPERATION_COLUMNS
        ],
        *[f"max_{name}" for name in OPERATION_COLUMNS],
        *[sketch_percentile("latencies", p).alias(f"p{p}_read_usec") for p in (50, 95)],
    )


def _period_key(tier: str, width: timedelta) -> Column:
    return F.concat(
        F.lit(f"{tier}_"), F.unix_seconds(bucket_start("ts", width)).cast("string")
    )


def _distinct_periods(df: DataFrame) -> set[str]:
    return {row.period for row in df.select("period").distinct().collect()}


def _as_summaries(samples: DataFrame) -> DataFrame:
    """Convert each sample to a single-sample summary, ignoring latency if there were no reads."""
    latency_bin = sketch_bin(
        F.when(F.col("reads_per_sec") > 0, F.col("usec_per_read_op"))
    )
    stats = {
        "n_samples": F.lit(1),
        "latencies": F.when(
            latency_bin.isNotNull(), F.create_map(latency_bin, F.lit(1).cast("bigint"))
        ),
    }
    for name in OPERATION_COLUMNS:
        stats[f"n_{name}"] = F.col(name).isNotNull().cast("int")
        stats[f"sum_{name}"] = F.col(name).cast(_EXACT_SUM_TYPE)
        stats[f"max_{name}"] = F.col(name)
    return samples.withColumns(stats).select(*RESOURCE_KEY, "ts", *stats)


def _merged(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge summaries by key. Sketches are summed per bin to avoid collecting large groups."""
    aggregates = [
        agg_fn(name).alias(name) for name, agg_fn in _MERGE_AGGREGATES.items()
    ]
    # Keep a summary's scalar statistics only on its first bin's row to avoid double counting.
    stats = {
        name: F.when(F.coalesce("place", F.lit(0)) == 0, F.col(name))
        for name in _MERGE_AGGREGATES
    }
    bin_entry = F.when(F.col("bin").isNotNull(), F.struct("bin", "n_in_bin"))
    # Each bin explodes into a row that its task must hold, so size the partitions by bin count.
    n_bins = F.greatest(F.size("latencies"), F.lit(1))
    return (
        repartition_by_placement(summaries, keys, n_bins)
        .select("*", F.posexplode_outer("latencies").alias("place", "bin", "n_in_bin"))
        .withColumns(stats)
        .groupBy(*keys, "bin")
        .agg(*aggregates, F.sum("n_in_bin").alias("n_in_bin"))
        .groupBy(*keys)
        .agg(
            *aggregates,
            F.map_from_entries(F.collect_list(bin_entry)).alias("latencies"),
        )
    )


def storage_perf_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ranges: Sequence[TimeRange] = RANGES,
    load_from: datetime | None = None,
    load_before: datetime | None = None,
) -> DataFrame:
    """Incrementally update ``perf_summaries`` and aggregate the time ranges from that table alone.

    Each run first adds the samples that have not been loaded yet. ``load_from`` and ``load_before``
    bound the source scan. Counts, means and maxima are exact, and percentiles are within 1%.
    """
    range_names = {r.name for r in ranges}
    require(
        {
            "give one or more ranges with different names": 0
            < len(range_names)
            == len(ranges)
        }
    )
    perf = load(spark, data_dir, "storage_perf")
    if load_from:
        perf = perf.filter(F.col("ts") >= instant(load_from))
    if load_before:
        perf = perf.filter(F.col("ts") < instant(load_before))
    table = summaries_table(spark, output_dir(spark, out_dir))
    add_samples(table, perf)
    return summarise_ranges(table, ranges)
