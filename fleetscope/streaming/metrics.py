"""Ingest metric samples and pass them to downstream jobs once the watermark reaches them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope.functions.logic import is_true
from fleetscope.functions.numbers import is_finite
from fleetscope.functions.times import instant, utc_date
from fleetscope.operators.ordered import get_shuffle_partitions
from fleetscope.operators.placement import Placement, sample_for_placement
from fleetscope.operators.series import (
    SERIES_KEY_COLUMNS,
    filter_finite_samples,
    with_labels,
)
from fleetscope.sources.samples import SAMPLE, SampleStore
from fleetscope.sources.store import SHARD_BY_THOUSAND, GrowingTable
from fleetscope.sources.tables import SCHEMAS
from fleetscope.sources.workspace import run_concurrently
from fleetscope.streaming.carried import Backlog
from fleetscope.streaming.feeds import Clock, Feed, is_on_time
from fleetscope.streaming.sinks import Batch, Sink


@dataclass(frozen=True)
class FinalizedBatch:
    """The samples and event-time range finalized by one micro-batch.

    Attributes:
        rows: Deduplicated samples with event times in ``(after, through]``.
        unsettled: Deduplicated samples received so far with event times after ``through``.
        received: The latest arrival time, if this batch advanced it.
        has_ended: Whether the feed has ended, so that no later batch will contain samples.
        placement: How the samples are partitioned, if the job requested co-location.
    """

    batch: Batch
    after: datetime
    through: datetime
    rows: DataFrame
    unsettled: DataFrame
    received: datetime | None
    has_ended: bool = False
    placement: Placement | None = None

    def alongside(self, df: DataFrame) -> DataFrame:
        """Co-partition ``df`` with the samples of the same series."""
        return self.placement.gather(df) if self.placement else df

    def for_writing(self, df: DataFrame) -> DataFrame:
        """Partition rows derived from the samples so that output files are reasonably sized."""
        return (
            self.placement.for_writing(df) if self.placement else df.hint("rebalance")
        )


def collected_table(spark: SparkSession, out_dir: str) -> SampleStore:
    """Return the store of collected samples, partitioned by ``day``."""
    return SampleStore(spark, out_dir)


def rejected_table(spark: SparkSession, out_dir: str) -> GrowingTable:
    """Return the table of rejected samples, each with its ``reason``."""
    schema = f"{SCHEMAS['metric_samples']}, reason string"
    return GrowingTable(
        spark, f"{out_dir}/rejected_samples", schema, shelf_width=SHARD_BY_THOUSAND
    )


def accepted_samples(raw_samples: DataFrame) -> DataFrame:
    """Filter to on-time samples with a finite value and add their ``labels``."""
    return with_labels(filter_finite_samples(raw_samples.filter(is_on_time())))


def first_deliveries(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate samples, keeping the earliest delivery and breaking ties by largest value."""
    earliest = F.min(F.struct("received_at", (-F.col("sample_value")).alias("negated")))
    return samples.groupBy(*keys, "ts").agg(
        (-earliest["negated"]).alias("sample_value"),
        earliest["received_at"].alias("received_at"),
    )


def for_each_finalized_batch(
    feed: Feed,
    sink: Sink,
    name: str,
    handler: Callable[[FinalizedBatch], None],
    deduplicate: Callable[[DataFrame, Sequence[str]], DataFrame] = first_deliveries,
    gather_by: Sequence[str] = (),
) -> StreamingQuery:
    """Pass each batch's finalized samples to ``handler``; buffer the rest in ``unsettled_samples``.

    ``deduplicate`` chooses among multiple deliveries of a sample. Invalid rows go to
    ``rejected_samples``, including those whose file landed after the watermark reached their event
    time. Every row is therefore processed, rejected or a duplicate of a processed row.

    Samples with the same ``gather_by`` key are co-located in one partition, unless some group is
    too large for that. A job with many per-series steps then shuffles them only once.
    """

    def finalize_batch(batch: Batch) -> None:
        backlog = Backlog(batch, sink.path("unsettled_samples"), SAMPLE)
        prev_clock = Clock.from_note(backlog.earlier_note())
        has_finite_value = is_true(is_finite(F.col("sample_value")))
        reason = prev_clock.reason_to_set_aside({"no finite value": ~has_finite_value})
        clock = prev_clock.advanced(batch.rows, reason.isNull())

        classified = (
            batch.rows.filter("NOT has_ended")
            .drop("has_ended")
            .withColumn("reason", reason)
        )
        buffered = backlog.earlier().filter(F.col("ts") > instant(prev_clock.settled))
        valid = classified.filter("reason IS NULL")
        accepted = with_labels(valid).select(buffered.columns)
        samples = buffered.union(accepted)
        placement = None
        if gather_by:
            sampled = sample_for_placement(buffered).union(
                with_labels(sample_for_placement(valid)).select(buffered.columns)
            )
            placement = Placement.estimate(
                sampled, gather_by, min_tasks=get_shuffle_partitions(samples)
            )
            samples = placement.gather(samples)
        is_pending = F.col("ts") > instant(clock.settled)
        finalized = FinalizedBatch(
            batch,
            after=prev_clock.settled,
            through=clock.settled,
            rows=deduplicate(samples.filter(~is_pending), SERIES_KEY_COLUMNS),
            unsettled=deduplicate(samples.filter(is_pending), SERIES_KEY_COLUMNS),
            received=clock.received if clock.received > prev_clock.received else None,
            has_ended=clock.has_ended,
            placement=placement,
        )
        spark = classified.sparkSession
        rejected = classified.filter("reason IS NOT NULL").hint("rebalance")
        steps = [
            partial(rejected_table(spark, sink.out_dir).add, batch.part, rejected),
            partial(backlog.add, accepted, is_pending, clock.note),
            partial(handler, finalized),
        ]
        run_concurrently(spark, steps)

    return sink.each_batch(feed.with_ending(), name, finalize_batch)


def start_collect(samples: Feed, sink: Sink) -> list[StreamingQuery]:
    """Write deduplicated samples to ``samples``, partitioned by day.

    Late and invalid samples go to ``rejected_samples``, with the reason. Run the batch job
    ``metric_store_compaction`` alongside this one to keep the file count of closed days low.
    """

    def write_batch(finalized: FinalizedBatch) -> None:
        with_day = finalized.rows.withColumn("day", utc_date("ts"))
        collected_table(with_day.sparkSession, sink.out_dir).parts.add(
            finalized.batch.part, with_day
        )

    return [for_each_finalized_batch(samples, sink, "samples", write_batch)]
