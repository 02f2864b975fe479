"""Streaming jobs that compute counter deltas and redo catch-up times as polls arrive."""

import json
from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetscope.functions.logic import is_true_or_null
from fleetscope.functions.times import instant, seconds_between
from fleetscope.operators.ordered import Groups, preceding_max
from fleetscope.plans.replication.catchup import (
    COUNTER_KEY,
    COUNTER_NAMES,
    drain_seconds,
)
from fleetscope.plans.replication.status import POLLED_STATE_KEY
from fleetscope.sources.store import SHARD_BY_THOUSAND, GrowingTable
from fleetscope.sources.tables import DATABASE_KEY, SCHEMAS
from fleetscope.sources.workspace import run_concurrently
from fleetscope.streaming.carried import Backlog, StateTable, current_state
from fleetscope.streaming.feeds import Clock, Feed
from fleetscope.streaming.sinks import Batch, Sink

# No rate is computed between readings that are further apart than this.
MAX_GAP = timedelta(minutes=10)

_READING_SCHEMA = """
    instance_id bigint, database_name string, counter_name string, ts timestamp, cntr_value bigint
"""
_STATES = "replica_states"
_COUNTERS = "perf_counters"
_STATE_COLUMNS = [
    *DATABASE_KEY,
    "ts",
    "replica_id",
    "group_database_id",
    "redo_queue_size",
]
_POLL_SCHEMA = f"""
    feed string, {_READING_SCHEMA}, replica_id string, group_database_id string, redo_queue_size bigint,
    received_at timestamp
"""


def deltas_table(spark: SparkSession, out_dir: str) -> GrowingTable:
    """Return the table of accepted readings, each with its delta from the previous one."""
    schema = f"{_READING_SCHEMA}, delta_bytes bigint, bytes_per_sec double"
    return GrowingTable(
        spark, f"{out_dir}/counter_deltas", schema, shelf_width=SHARD_BY_THOUSAND
    )


def rejected_readings_table(spark: SparkSession, out_dir: str) -> GrowingTable:
    """Return the table of rejected readings, each with its ``reason``."""
    schema = f"{SCHEMAS['perf_counters']}, reason string"
    return GrowingTable(
        spark, f"{out_dir}/rejected_readings", schema, shelf_width=SHARD_BY_THOUSAND
    )


def catchup_table(spark: SparkSession, out_dir: str) -> GrowingTable:
    """Return the table of secondaries' local states, with redo rate and queue drain time."""
    schema = """
        instance_id bigint, ts timestamp, replica_id string, group_database_id string,
        redo_queue_size bigint, redo_kb_per_sec double, redo_latency_sec double, stalled boolean
    """
    return GrowingTable(
        spark, f"{out_dir}/redo_catchup", schema, shelf_width=SHARD_BY_THOUSAND
    )


def rejected_polls_table(spark: SparkSession, out_dir: str) -> GrowingTable:
    """Return the catch-up job's table of rejected states and readings, with ``feed`` and ``reason``."""
    schema = f"{_POLL_SCHEMA}, reason string"
    return GrowingTable(
        spark, f"{out_dir}/rejected_polls", schema, shelf_width=SHARD_BY_THOUSAND
    )


def last_readings(spark: SparkSession, out_dir: str) -> DataFrame:
    """Return the latest reading of every counter that has not been evicted from state."""
    return current_state(spark, f"{out_dir}/last_readings", _READING_SCHEMA)


def counter_deltas(readings: DataFrame, prev_readings: DataFrame) -> DataFrame:
    """Compute each reading's delta from the previous one, dropping duplicate and out-of-order rows.

    ``prev_readings`` holds each counter's latest reading from earlier batches. A skewed counter,
    with a large share of the readings, is scanned in slices.
    """
    with_previous = Groups.measure(readings, COUNTER_KEY).scan(
        readings.unionByName(prev_readings, allowMissingColumns=True),
        [F.asc_nulls_first("received_at"), "ts", "cntr_value"],
        previous=preceding_max(F.struct("ts", "cntr_value")),
    )
    elapsed = seconds_between("previous.ts", "ts")
    raw_delta = F.col("cntr_value") - F.col("previous.cntr_value")
    delta = F.when(elapsed <= MAX_GAP.total_seconds(), raw_delta)
    return with_previous.filter(
        F.col("received_at").isNotNull() & is_true_or_null(elapsed > 0)
    ).select(
        *prev_readings.columns,
        delta.alias("delta_bytes"),
        (delta / elapsed).alias("bytes_per_sec"),
    )


def redo_catchup(
    states: DataFrame, readings: DataFrame, prev_readings: DataFrame
) -> DataFrame:
    """Return the redo rate and queue drain time for each replica state with a measured rate.

    The readings are finalized, so they are processed in event-time order rather than arrival order.
    ``prev_readings`` holds each counter's latest reading from earlier batches.
    """
    deltas = counter_deltas(
        readings.withColumn("received_at", F.col("ts")), prev_readings
    )
    rate = F.col("bytes_per_sec") / 1024
    return (
        states.distinct()
        .join(deltas.filter(rate.isNotNull()), [*DATABASE_KEY, "ts"])
        .select(
            *POLLED_STATE_KEY,
            "redo_queue_size",
            rate.alias("redo_kb_per_sec"),
            drain_seconds(F.col("redo_queue_size"), rate).alias("redo_latency_sec"),
            (rate == 0).alias("stalled"),
        )
    )


def start_counter_deltas(counters: Feed, sink: Sink) -> list[StreamingQuery]:
    """Append each counter's deltas to ``counter_deltas`` as soon as its readings arrive.

    A counter is evicted from state once any acceptable reading would be more than ten minutes after
    its last one, so eviction never changes a result. Late readings go to ``rejected_readings``.
    """

    def process_batch(batch: Batch) -> None:
        state = StateTable(batch, sink.path("last_readings"), _READING_SCHEMA)
        prev_clock = Clock.from_note(state.earlier_note())
        prev_readings = state.earlier()
        reason = prev_clock.reason_to_set_aside()
        classified = (
            batch.rows.filter("NOT has_ended")
            .drop("has_ended")
            .withColumn("reason", reason)
        )
        readings = classified.filter("reason IS NULL").drop("reason")
        spark = classified.sparkSession

        def update_state() -> None:
            clock = prev_clock.advanced(batch.rows, reason.isNull())
            state.replace(
                _update_last_readings(readings, prev_readings, clock), clock.note
            )

        def write_deltas() -> None:
            deltas_table(spark, sink.out_dir).add(
                batch.part, counter_deltas(readings, prev_readings)
            )

        rejected = classified.filter("reason IS NOT NULL").hint("rebalance")
        write_rejected = partial(
            rejected_readings_table(spark, sink.out_dir).add, batch.part, rejected
        )
        run_concurrently(spark, [write_deltas, update_state, write_rejected])

    return [sink.each_batch(counters.with_ending(), "counter_deltas", process_batch)]


def start_redo_catchup(
    states: Feed, counters: Feed, sink: Sink
) -> list[StreamingQuery]:
    """Append every secondary's redo rate and catch-up time to ``redo_catchup``.

    Rows are buffered in ``unsettled_polls`` until both feeds' watermarks reach them, so one feed may
    lag behind the other by any amount. Late states and readings go to ``rejected_polls``.
    """

    def process_batch(batch: Batch) -> None:
        backlog = Backlog(batch, sink.path("unsettled_polls"), _POLL_SCHEMA)
        state = StateTable(batch, sink.path("last_readings"), _READING_SCHEMA)
        prev_metadata = json.loads(backlog.earlier_note() or "{}")
        spark = batch.rows.sparkSession
        feed_clocks = {
            feed: Clock.from_note(prev_metadata.get(feed))
            for feed in (_STATES, _COUNTERS)
        }
        prev_clock = Clock.joint([*feed_clocks.values()])
        reason = prev_clock.reason_to_set_aside()
        clock_updates = [
            partial(
                feed_clock.advanced,
                batch.rows.filter(F.col("feed") == feed),
                reason.isNull(),
            )
            for feed, feed_clock in feed_clocks.items()
        ]
        updated_clocks = run_concurrently(spark, clock_updates)
        clock = Clock.joint(updated_clocks)

        relevant = batch.rows.filter("is_wanted").drop("is_wanted", "has_ended")
        accepted = relevant.filter(reason.isNull())
        is_pending = F.col("ts") > instant(clock.settled)
        buffered = backlog.earlier().filter(F.col("ts") > instant(prev_clock.settled))
        finalized = buffered.unionByName(accepted).filter(~is_pending)
        prev_readings = state.earlier()
        readings = finalized.filter(F.col("feed") == _COUNTERS).select(
            prev_readings.columns
        )
        replica_states = finalized.filter(F.col("feed") == _STATES).select(
            _STATE_COLUMNS
        )

        estimates = redo_catchup(replica_states, readings, prev_readings)
        rejected = (
            relevant.withColumn("reason", reason)
            .filter("reason IS NOT NULL")
            .hint("rebalance")
        )
        metadata = json.dumps(
            {
                feed: feed_clock.note
                for feed, feed_clock in zip(feed_clocks, updated_clocks)
            }
        )
        steps = [
            partial(catchup_table(spark, sink.out_dir).add, batch.part, estimates),
            partial(
                rejected_polls_table(spark, sink.out_dir).add, batch.part, rejected
            ),
            partial(backlog.add, accepted, is_pending, metadata),
            partial(
                state.replace, _update_last_readings(readings, prev_readings, clock)
            ),
        ]
        run_concurrently(spark, steps)

    return [
        sink.each_batch(_union_feeds(states, counters), "redo_catchup", process_batch)
    ]


def _union_feeds(states: Feed, counters: Feed) -> DataFrame:
    """Union both feeds into one stream. Rows not marked ``is_wanted`` still advance their feed's clock."""

    def tag_feed(
        feed: Feed, name: str, columns: Sequence[str], is_wanted: Column
    ) -> DataFrame:
        tags = F.lit(name).alias("feed"), is_wanted.alias("is_wanted")
        return feed.with_ending().select(*tags, *columns, "received_at", "has_ended")

    secondary_states = tag_feed(
        states, _STATES, _STATE_COLUMNS, F.expr("is_local AND NOT is_primary_replica")
    )
    is_redo_counter = F.col("counter_name") == COUNTER_NAMES["redo"]
    redo_readings = tag_feed(
        counters, _COUNTERS, [*COUNTER_KEY, "ts", "cntr_value"], is_redo_counter
    )
    return secondary_states.unionByName(redo_readings, allowMissingColumns=True)


def _update_last_readings(
    readings: DataFrame, prev_readings: DataFrame, clock: Clock
) -> DataFrame:
    """Return each counter's latest reading, evicting those too old to be used in a future delta."""
    return (
        prev_readings.union(readings.select(prev_readings.columns))
        .filter(F.col("ts") >= instant(clock.settled - MAX_GAP))
        .groupBy(COUNTER_KEY)
        .agg(F.max("ts").alias("ts"), F.max_by("cntr_value", "ts").alias("cntr_value"))
    )
