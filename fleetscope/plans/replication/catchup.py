"""Estimate replica catch-up times.

Server-reported rates exclude idle time, so they overstate throughput. These jobs derive rates
from consecutive readings of the server's byte counters instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.times import seconds_between
from fleetscope.operators.ordered import Groups, preceding_last
from fleetscope.plans.replication.status import (
    POLLED_STATE_KEY,
    REPLICA_KEY,
    hosted_replicas,
)
from fleetscope.sources.tables import DATABASE_KEY, load

COUNTER_KEY = [*DATABASE_KEY, "counter_name"]

# Despite the "/sec" suffix, these are cumulative counts of log bytes written, received and redone.
COUNTER_NAMES = {
    "log": "Log Bytes Flushed/sec",
    "send": "Log Bytes Received/sec",
    "redo": "Redone Bytes/sec",
}


def drain_seconds(queue_kb: Column, kb_per_sec: Column) -> Column:
    """Return the seconds to drain a queue, to two decimals. A zero rate is treated as 1 KB/s."""
    return F.round(queue_kb / F.when(kb_per_sec == 0, 1.0).otherwise(kb_per_sec), 2)


def counter_deltas(counters: DataFrame) -> DataFrame:
    """Compute deltas between consecutive readings. A counter reset produces a negative delta."""
    readings = counters.select(*COUNTER_KEY, "ts", "cntr_value").distinct()
    delta = F.col("cntr_value") - F.col("previous.cntr_value")
    elapsed = seconds_between("previous.ts", "ts")
    return (
        Groups.measure(counters, COUNTER_KEY)
        .scan(readings, ["ts"], previous=preceding_last(F.struct("ts", "cntr_value")))
        .filter("previous IS NOT NULL")
        .select(
            *COUNTER_KEY,
            "ts",
            delta.alias("delta_bytes"),
            elapsed.alias("elapsed_sec"),
            (delta / elapsed).alias("bytes_per_sec"),
            (delta / elapsed / 1024).alias("kb_per_sec"),
            (delta / elapsed / 1024**2).alias("mb_per_sec"),
        )
    )


def measured_rates(counters: DataFrame) -> DataFrame:
    """Compute log, send and redo rates in KB/s for each database and poll that has all three.

    Readings are first pivoted to one row per poll, which also deduplicates them, so only a third
    as many rows are sorted.
    """
    counters = counters.filter(F.col("counter_name").isin(*COUNTER_NAMES.values()))
    polls = counters.groupBy(*DATABASE_KEY, "ts").agg(
        *[
            F.max(F.when(F.col("counter_name") == name, F.col("cntr_value"))).alias(
                counter
            )
            for counter, name in COUNTER_NAMES.items()
        ]
    )

    def build_reading(counter: str) -> Column:
        return F.when(
            F.col(counter).isNotNull(), F.struct("ts", F.col(counter).alias("bytes"))
        )

    def compute_rate(counter: str) -> Column:
        previous = F.col(f"previous_{counter}")
        bytes_per_sec = (F.col(counter) - previous["bytes"]) / seconds_between(
            previous["ts"], "ts"
        )
        return (bytes_per_sec / 1024).alias(f"{counter}_kb_per_sec")

    previous_readings = {
        f"previous_{counter}": preceding_last(build_reading(counter))
        for counter in COUNTER_NAMES
    }
    return (
        Groups.measure(counters, DATABASE_KEY)
        .scan(polls, ["ts"], **previous_readings)
        .select(*DATABASE_KEY, "ts", *map(compute_rate, COUNTER_NAMES))
        .dropna()
    )


def catchup_times(
    states: DataFrame, servers: DataFrame, counters: DataFrame
) -> DataFrame:
    """Join each polled state to its measured rates and compute queue drain times in seconds.

    Counters belong to the polled server, so latencies are computed only for its local replica.
    A null queue size, such as during an outage, produces a null latency rather than 0.
    """
    queue_columns = ["log_send_queue_size", "redo_queue_size"]
    polls = states.select(
        *POLLED_STATE_KEY,
        "group_id",
        "database_name",
        "is_local",
        "is_primary_replica",
        *queue_columns,
    )
    send_rate = F.col("send_kb_per_sec")
    redo_rate = F.col("redo_kb_per_sec")
    send_latency = F.when(
        F.col("is_local"), drain_seconds(F.col("log_send_queue_size"), send_rate)
    )
    redo_latency = F.when(
        F.col("is_local"), drain_seconds(F.col("redo_queue_size"), redo_rate)
    )
    send_stalled = send_latency.isNotNull() & (send_rate == 0)
    redo_stalled = redo_latency.isNotNull() & (redo_rate == 0)
    log_rate = F.when(F.col("is_primary_replica"), F.round("log_kb_per_sec", 2))
    return (
        polls.distinct()
        .join(measured_rates(counters), [*DATABASE_KEY, "ts"])
        .join(hosted_replicas(servers), REPLICA_KEY)
        .select(
            *POLLED_STATE_KEY,
            "replica_server",
            "database_name",
            *queue_columns,
            log_rate.alias("log_kb_per_sec"),
            send_rate,
            redo_rate,
            send_latency.alias("send_latency_sec"),
            redo_latency.alias("redo_latency_sec"),
            (send_stalled | redo_stalled).alias("stalled"),
        )
    )


def counter_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative byte counters to deltas and rates between consecutive readings."""
    return counter_deltas(load(spark, data_dir, "perf_counters"))


def replica_catchup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long every replica needs to drain its send and redo queues."""
    return catchup_times(
        load(spark, data_dir, "replica_states"),
        load(spark, data_dir, "fleet_servers"),
        load(spark, data_dir, "perf_counters"),
    )
