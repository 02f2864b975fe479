"""I/O load and latency metrics for volumes and hosts, from the arrays' performance samples."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.defaults import AS_OF
from fleetscope.functions.names import matches_wildcard
from fleetscope.functions.times import bucket_start, instant, to_micros
from fleetscope.operators.ranking import latest, top_k
from fleetscope.sources.tables import load
from fleetscope.validation import require

OPERATION_COLUMNS = ["reads_per_sec", "writes_per_sec"]
THROUGHPUT_COLUMNS = ["read_bytes_per_sec", "write_bytes_per_sec"]
LATENCY_COLUMNS = ["usec_per_read_op", "usec_per_write_op"]

_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of percentile_approx is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def period_means(
    perf: DataFrame, keys: Sequence[str], measures: Sequence[str], resolution: timedelta
) -> DataFrame:
    """Return the name, ``n_samples`` and ``mean_<measure>`` per resource and clock-aligned period."""
    require({"resolution must be positive": resolution > timedelta(0)})
    return (
        perf.select(*keys, "resource_name", "ts", *measures)
        .distinct()
        .groupBy(*keys, bucket_start("ts", resolution).alias("bucket_start"))
        .agg(
            F.min("resource_name").alias("resource_name"),
            F.count("*").alias("n_samples"),
            *[F.avg(measure).alias(f"mean_{measure}") for measure in measures],
        )
    )


def busiest_periods(
    perf: DataFrame, measures: Sequence[str], resolution: timedelta, k: int
) -> DataFrame:
    """Return the top ``k`` periods by mean value for each resource kind and measure."""
    mean_structs = [
        F.struct(F.lit(m).alias("measure"), F.col(f"mean_{m}").alias("mean_value"))
        for m in measures
    ]
    periods = (
        period_means(perf, ["kind", "resource_id"], measures, resolution)
        .select("*", F.inline(F.array(*mean_structs)))
        .filter("mean_value IS NOT NULL")
    )
    order_by = [F.desc("mean_value"), "resource_id", "bucket_start"]
    return top_k(periods, ["kind", "measure"], order_by, k, "hot_rank").select(
        "kind",
        "measure",
        "hot_rank",
        "resource_id",
        "resource_name",
        "bucket_start",
        "mean_value",
    )


def latest_volume_samples(perf: DataFrame) -> DataFrame:
    """Return the latest sample for each volume."""
    return latest(perf.filter("kind = 'volume'"), ["resource_id"], "ts")


def busiest_volumes(perf: DataFrame, k: int) -> DataFrame:
    """Return each array's top ``k`` volumes by latest IOPS, treating null rates as zero."""
    iops = sum(F.coalesce(measure, F.lit(0)) for measure in OPERATION_COLUMNS)
    volumes = latest_volume_samples(perf).withColumn("ios_per_sec", iops)
    ranked = top_k(
        volumes, ["array_name"], [F.desc("ios_per_sec"), "resource_id"], k, "iops_rank"
    )
    return ranked.select(
        "array_name",
        "iops_rank",
        "resource_id",
        "resource_name",
        "ts",
        *OPERATION_COLUMNS,
        "ios_per_sec",
    )


def read_latency_percentiles(perf: DataFrame) -> DataFrame:
    """Estimate read latency percentiles per array and fleet-wide, using only samples with reads."""
    estimates = F.percentile_approx(
        "usec_per_read_op", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        perf.filter(
            "kind = 'volume' AND reads_per_sec > 0 AND usec_per_read_op IS NOT NULL"
        )
        .select("array_name", "resource_id", "ts", "usec_per_read_op")
        .distinct()
        .rollup("array_name")
        .agg(F.count("*").alias("n_samples"), estimates.alias("estimates"))
        .select(
            F.when(F.col("array_name").isNull(), "fleet")
            .otherwise("array")
            .alias("row_scope"),
            F.coalesce("array_name", F.lit("")).alias("array_name"),
            "n_samples",
            *[F.col("estimates")[i].alias(name) for i, name in enumerate(_PERCENTILES)],
        )
    )


def storage_perf_rollup(
    spark: SparkSession, data_dir: str, resolution: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Roll up volume and host performance to unweighted means per period."""
    perf = load(spark, data_dir, "storage_perf")
    measures = OPERATION_COLUMNS + THROUGHPUT_COLUMNS + LATENCY_COLUMNS
    return period_means(perf, ["resource_id"], measures, resolution).drop(
        "resource_name"
    )


def hot_periods(
    spark: SparkSession,
    data_dir: str,
    start: datetime = AS_OF - timedelta(days=3),
    end: datetime = AS_OF - timedelta(days=2),
    resolution: timedelta = timedelta(minutes=30),
    name_wildcard: str | None = None,
    measures: Sequence[str] = tuple(OPERATION_COLUMNS),
    k: int = 10,
) -> DataFrame:
    """Find the busiest periods for volumes and for hosts within ``[start, end)``."""
    require(
        {
            "start must be before end": to_micros(start) < to_micros(end),
            "name a measure": measures,
        }
    )
    perf = load(spark, data_dir, "storage_perf")
    perf = perf.filter((F.col("ts") >= instant(start)) & (F.col("ts") < instant(end)))
    if name_wildcard is not None:
        perf = perf.filter(matches_wildcard("resource_name", name_wildcard))
    return busiest_periods(perf, measures, resolution, k)


def top_volumes_by_iops(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List each array's busiest volumes by current IOPS (reads plus writes per second)."""
    return busiest_volumes(load(spark, data_dir, "storage_perf"), k)


def storage_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail read latency of volumes, per array and fleet-wide."""
    return read_latency_percentiles(load(spark, data_dir, "storage_perf"))
