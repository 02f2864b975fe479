"""Jobs that process every series in the metric store."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.defaults import AS_OF
from fleetscope.functions.labels import (
    labels_hash,
    quoted_label,
    quoted_labels,
    series_text,
)
from fleetscope.functions.times import in_trailing_window, utc_date
from fleetscope.operators.ranking import latest
from fleetscope.operators.series import (
    SERIES_KEY_COLUMNS,
    TimeGrid,
    repartition_by_series,
    distinct_points,
    latest_at_steps,
    filter_finite_samples,
)
from fleetscope.sources.gauges import publish_gauges
from fleetscope.sources.tables import load
from fleetscope.sources.workspace import output_dir

# A sketch of 2**14 hashes is exact up to that count, and has a standard error of 0.8% above it.
_SKETCH_BITS = 14


def summarise_series(samples: DataFrame) -> DataFrame:
    """Compute the point count, mean, maximum and last valid value of each series."""
    return (
        distinct_points(
            repartition_by_series(samples, SERIES_KEY_COLUMNS), SERIES_KEY_COLUMNS
        )
        .groupBy(*SERIES_KEY_COLUMNS)
        .agg(
            F.count("*").alias("n_points"),
            F.avg("sample_value").alias("mean_value"),
            F.max("sample_value").alias("max_value"),
            F.max("ts").alias("last_ts"),
            F.max_by("sample_value", "ts").alias("last_value"),
        )
    )


def gauge_name(metric: Column | str, labels: Column) -> Column:
    """Format the exported series name, with ``instance_id`` before the other quoted labels."""
    instance_label = quoted_label(
        F.lit("instance_id"), F.col("instance_id").cast("string")
    )
    return series_text(metric, instance_label, labels)


def latest_gauges(samples: DataFrame) -> DataFrame:
    """Return each series' ``series_text`` and its latest finite value as ``gauge_value``."""
    keyed_samples = filter_finite_samples(samples).withColumn(
        "label_set", labels_hash("label_map")
    )
    return latest(
        keyed_samples, ["label_set", "instance_id", "metric"], "ts", "sample_value"
    ).select(
        gauge_name("metric", quoted_labels("label_map")).alias("series_text"),
        F.col("sample_value").alias("gauge_value"),
    )


def distinct_label_values(samples: DataFrame) -> DataFrame:
    """Return the distinct non-empty values per metric and label, with a server count for each."""
    labels = F.explode("label_map").alias("label_name", "label_value")
    return (
        samples.select("instance_id", "metric", labels)
        .filter("label_value != ''")
        .groupBy("metric", "label_name", "label_value")
        .agg(F.count_distinct("instance_id").alias("n_instances"))
    )


def daily_cardinality(samples: DataFrame) -> DataFrame:
    """Count rows exactly and estimate distinct series and servers, per metric and UTC day.

    Theta sketches keep the smallest hashes, so duplicates and row order do not affect estimates.
    """

    def estimate_distinct(value: Column) -> Column:
        return F.theta_sketch_estimate(F.theta_sketch_agg(value, _SKETCH_BITS))

    return samples.groupBy("metric", utc_date("ts").alias("sample_date")).agg(
        F.count("*").alias("n_rows"),
        estimate_distinct(F.xxhash64("instance_id", labels_hash("label_map"))).alias(
            "approx_series"
        ),
        estimate_distinct(F.col("instance_id")).alias("approx_instances"),
    )


def series_asof_grid(
    spark: SparkSession,
    data_dir: str,
    step: timedelta = timedelta(minutes=2),
    tolerance: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Align every series to a regular grid, forward-filling for at most ``tolerance``."""
    points = distinct_points(
        repartition_by_series(
            load(spark, data_dir, "metric_samples"), SERIES_KEY_COLUMNS
        ),
        SERIES_KEY_COLUMNS,
    )
    return latest_at_steps(points, SERIES_KEY_COLUMNS, TimeGrid(step), tolerance)


def series_summary(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    span: timedelta = timedelta(hours=12),
) -> DataFrame:
    """Compute the mean, maximum and last value of every series for a dashboard legend."""
    return summarise_series(
        load(spark, data_dir, "metric_samples").filter(
            in_trailing_window("ts", as_of, span)
        )
    )


def gauge_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish the latest value of every series as text in ``gauges``, replacing the last export."""
    gauges = latest_gauges(load(spark, data_dir, "metric_samples"))
    return publish_gauges(gauges, f"{output_dir(spark, out_dir)}/gauges")


def label_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values of every label per metric, to populate dashboard filters."""
    return distinct_label_values(load(spark, data_dir, "metric_samples"))


def series_cardinality_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily series and server cardinality per metric, for capacity planning."""
    return daily_cardinality(load(spark, data_dir, "metric_samples"))
