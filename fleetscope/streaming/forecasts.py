"""Streaming forecasts: score samples against the previous band, refit, and publish the new band.

Finalized batches are ordered by event time, and each is stored as one part named after its latest
sample timestamp, which makes replays idempotent. Refits never read those parts. They use the
aggregates that ``history`` maintains across batches and produce the same prediction bands as a
single fit over all samples, regardless of batch boundaries.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope.defaults import CPU_METRIC
from fleetscope.functions.labels import requoted_labels
from fleetscope.functions.times import bucket_start, from_micros, instant, to_micros
from fleetscope.operators.models import fit_trend_to_sums
from fleetscope.operators.ranking import latest
from fleetscope.operators.rolling import (
    BAND_COLUMNS,
    RollingModel,
    band_breach_direction,
    with_previous_value,
)
from fleetscope.operators.series import SERIES_KEY_COLUMNS, distinct_points
from fleetscope.operators.sums import block_sums
from fleetscope.plans.forecasts.trends import (
    METRIC_SERIES_KEY,
    unpivot_band_to_gauges,
    extrapolate_trend,
)
from fleetscope.plans.metrics.series import gauge_name
from fleetscope.sources.gauges import publish_gauges, read_gauges
from fleetscope.sources.store import SHARD_BY_DAY, GrowingTable, timestamped_part_name
from fleetscope.sources.workspace import cached, run_concurrently
from fleetscope.streaming.feeds import Feed
from fleetscope.streaming.history import History, read_block_sums
from fleetscope.streaming.metrics import FinalizedBatch, for_each_finalized_batch
from fleetscope.streaming.sinks import Sink
from fleetscope.validation import require

RETENTION = timedelta(days=60)
HISTORY_TABLE = "forecast_history"

_SCORES_SCHEMA = """
    instance_id bigint, labels string, ts timestamp, actual double, yhat_lower double,
    yhat_upper double, is_anomaly boolean,
    issued struct<yhat: double, yhat_lower: double, yhat_upper: double>
"""
_STORE_SCHEMA = "instance_id bigint, metric string, labels string, ts timestamp, sample_value double"
# The latest points determine the trend's endpoint, so they are aggregated in much finer buckets.
_PENDING_BUCKET_WIDTH = timedelta(seconds=30)


def scores_table(spark: SparkSession, out_dir: str) -> GrowingTable:
    """Return the table of scored samples, each with its scoring band and newly ``issued`` band."""
    return GrowingTable(
        spark, f"{out_dir}/forecast_scores", _SCORES_SCHEMA, shelf_width=SHARD_BY_DAY
    )


def metric_store(spark: SparkSession, out_dir: str) -> GrowingTable:
    """Return the table of collected samples, which also stores forecasts as additional metrics."""
    return GrowingTable(
        spark, f"{out_dir}/metric_store", _STORE_SCHEMA, shelf_width=SHARD_BY_DAY
    )


def retained_samples(
    spark: SparkSession, out_dir: str, retention: timedelta = RETENTION
) -> DataFrame:
    """Read the metric store rows within ``retention`` of the latest sample.

    The filter is needed because the oldest part may contain rows from before the cutoff.
    """
    store = metric_store(spark, out_dir)
    if not (last_part := store.last_part()):
        return store.read()
    return store.read().filter(
        F.col("ts") >= instant(datetime.fromisoformat(last_part) - retention)
    )


def recent_trends(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the mean and slope per series and lookback block, using only stored aggregates."""
    return read_block_sums(spark, f"{out_dir}/{HISTORY_TABLE}").select(
        *METRIC_SERIES_KEY,
        F.timestamp_micros("home").alias("block_start"),
        F.col("size").alias("n_points"),
        F.col("mean_y").alias("mean_value"),
        (F.try_divide("covar", "var_x") * to_micros(timedelta(hours=1))).alias(
            "slope_per_hour"
        ),
    )


def score(bands_df: DataFrame, max_band_age: timedelta) -> DataFrame:
    """Score each non-null ``sample_value`` against the band issued at the series' previous row."""
    lower = F.col("earlier.value.yhat_lower")
    upper = F.col("earlier.value.yhat_upper")
    is_outside_band = band_breach_direction(
        F.col("sample_value"), lower, upper
    ).isNotNull()
    return (
        with_previous_value(
            bands_df, METRIC_SERIES_KEY, F.struct(BAND_COLUMNS), max_band_age
        )
        .filter("sample_value IS NOT NULL")
        .select(
            *METRIC_SERIES_KEY,
            "ts",
            F.col("sample_value").alias("actual"),
            lower,
            upper,
            F.when(lower.isNotNull(), is_outside_band).alias("is_anomaly"),
            F.when(F.col("yhat").isNotNull(), F.struct(BAND_COLUMNS)).alias("issued"),
        )
    )


def periodic_forecasts(bands_df: DataFrame, metric: str, every: timedelta) -> DataFrame:
    """Unpivot the band at each series' first point per period into three gauge samples.

    The gauge samples keep that point's timestamp.
    """
    period = bucket_start("ts", every)
    refits_df = with_previous_value(bands_df, METRIC_SERIES_KEY, period, every).filter(
        ~period.eqNullSafe(F.col("earlier.value"))
        & F.col("yhat").isNotNull()
        & F.col("sample_value").isNotNull()
    )
    gauges_df = unpivot_band_to_gauges(refits_df.drop("sample_value"), metric)
    samples_df = gauges_df.withColumnsRenamed(
        {"gauge": "metric", "gauge_value": "sample_value"}
    )
    return samples_df.select(*SERIES_KEY_COLUMNS, "ts", "sample_value")


def start_scoring(
    samples: Feed,
    sink: Sink,
    metric: str = CPU_METRIC,
    model: RollingModel = RollingModel(),
) -> list[StreamingQuery]:
    """Append each sample's score to ``forecast_scores`` and keep ``forecast_gauges`` up to date.

    Samples are deduplicated by keeping the maximum value. Late and invalid samples of the metric
    go to ``rejected_samples``. The lookback window is fixed when the job first starts.
    """

    def publish_scores(bands_df: DataFrame, latest_ts: datetime | None) -> None:
        if latest_ts:
            scores = scores_table(bands_df.sparkSession, sink.out_dir)
            scored_df = scores.add(
                timestamped_part_name(latest_ts), score(bands_df, model.max_band_age)
            )
            _update_gauges(scored_df, metric, sink.path("forecast_gauges"))

    def process_batch(batch: FinalizedBatch) -> None:
        history = History(batch, sink.path(HISTORY_TABLE), model, model.max_band_age)
        with _eagerly_cached(batch.rows) as df, _eagerly_cached(
            history.bands(df)
        ) as bands_df:
            scoring_step = partial(
                publish_scores,
                history.after_last_points(bands_df),
                _latest_timestamp(bands_df),
            )
            run_concurrently(
                bands_df.sparkSession, [scoring_step, partial(history.extend, bands_df)]
            )

    metric_feed = replace(samples, rows=samples.rows.filter(F.col("metric") == metric))
    query = for_each_finalized_batch(
        metric_feed,
        sink,
        "forecast_scores",
        process_batch,
        distinct_points,
        gather_by=METRIC_SERIES_KEY,
    )
    return [query]


def start_monitoring(
    samples: Feed,
    sink: Sink,
    metric: str = CPU_METRIC,
    model: RollingModel = RollingModel(),
    refit_every: timedelta = timedelta(minutes=1),
    retention: timedelta = RETENTION,
) -> list[StreamingQuery]:
    """Write all samples and one metric's forecasts to ``metric_store``, and expire old parts.

    Samples are stored only once the watermark reaches them. ``forecast_gauges`` does not wait for
    the watermark: after every batch it holds the trend model's band just beyond each series' latest
    sample. A part expires once its latest sample is more than ``retention`` older than the latest
    overall. Late and invalid samples go to ``rejected_samples``.
    """
    require(
        {
            "refit_every must be positive": refit_every > timedelta(0),
            "retention must cover the look-back": retention
            >= model.lookback + refit_every,
        }
    )
    is_target_metric = F.col("metric") == metric

    def store_finalized(
        finalized_df: DataFrame, bands_df: DataFrame, latest_ts: datetime | None
    ) -> None:
        if latest_ts:
            forecasts_df = periodic_forecasts(bands_df, metric, refit_every)
            df = finalized_df.drop("received_at").unionByName(forecasts_df)
            store = metric_store(finalized_df.sparkSession, sink.out_dir)
            store.add(
                timestamped_part_name(latest_ts),
                df.filter(F.col("ts") >= instant(latest_ts - retention)),
            )
            store.expire_before(timestamped_part_name(latest_ts - retention))

    def update_history_and_gauges(
        history: History, bands_df: DataFrame, batch: FinalizedBatch
    ) -> None:
        sums_df = history.extend(bands_df)
        if now := batch.received:
            pending_df = batch.unsettled.filter(
                is_target_metric & (F.col("ts") <= instant(now))
            )
            history_df = batch.alongside(sums_df.drop(*BAND_COLUMNS))
            buckets_df = block_sums(
                pending_df, METRIC_SERIES_KEY, _PENDING_BUCKET_WIDTH
            ).union(history_df)
            fits_df = fit_trend_to_sums(
                buckets_df, METRIC_SERIES_KEY, now, batch.placement.n_tasks
            )
            forecasts_df = extrapolate_trend(fits_df, F.lit(to_micros(model.horizon)))
            publish_gauges(
                _named_gauges(forecasts_df, metric), sink.path("forecast_gauges")
            )

    def process_batch(batch: FinalizedBatch) -> None:
        history = History(batch, sink.path(HISTORY_TABLE), model, refit_every)
        with _eagerly_cached(batch.rows) as df, _eagerly_cached(
            history.bands(df.filter(is_target_metric))
        ) as bands_df:
            steps = [
                partial(
                    store_finalized,
                    df,
                    history.after_last_points(bands_df),
                    _latest_timestamp(df),
                ),
                partial(update_history_and_gauges, history, bands_df, batch),
            ]
            run_concurrently(df.sparkSession, steps)

    return [
        for_each_finalized_batch(
            samples, sink, "metric_store", process_batch, gather_by=METRIC_SERIES_KEY
        )
    ]


@contextmanager
def _eagerly_cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` eagerly, as Spark only avoids reshuffling once the cache is materialized."""
    with cached(rows):
        rows.count()
        yield rows


def _latest_timestamp(rows: DataFrame) -> datetime | None:
    [latest_micros] = rows.agg(F.unix_micros(F.max("ts"))).first()
    return None if latest_micros is None else from_micros(latest_micros)


def _named_gauges(bands_df: DataFrame, metric: str) -> DataFrame:
    name = gauge_name("gauge", requoted_labels("labels"))
    return unpivot_band_to_gauges(bands_df, metric).select(
        name.alias("series_text"), "gauge_value"
    )


def _update_gauges(scored_df: DataFrame, metric: str, root: str) -> None:
    """Upsert each series' latest issued band into the gauges, leaving other series unchanged."""
    latest_df = latest(scored_df.filter("issued IS NOT NULL"), METRIC_SERIES_KEY, "ts")
    updates_df = _named_gauges(latest_df.select(*METRIC_SERIES_KEY, "issued.*"), metric)
    merged_df = read_gauges(scored_df.sparkSession, root).join(
        updates_df.withColumnRenamed("gauge_value", "fresh"), "series_text", "full"
    )
    publish_gauges(
        merged_df.withColumn("gauge_value", F.coalesce("fresh", "gauge_value")), root
    )
