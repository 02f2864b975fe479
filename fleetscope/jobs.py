"""Registry of batch and streaming jobs, keyed by name."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetscope.plans import (
    backups,
    clusters,
    compliance,
    diagnostics,
    forecasts,
    maintenance,
    metrics,
    replication,
    storage,
    tables,
)
from fleetscope.plans.maintenance_run import maintenance_run
from fleetscope.streaming.feeds import end_feeds, read_feed
from fleetscope.streaming.forecasts import start_monitoring, start_scoring
from fleetscope.streaming.metrics import start_collect
from fleetscope.streaming.replication import start_counter_deltas, start_redo_catchup
from fleetscope.streaming.sinks import Sink, await_all
from fleetscope.streaming.windows import start_io_rates, start_rollup
from fleetscope.validation import require

_JOB_MODULES = (
    replication,
    diagnostics,
    metrics,
    forecasts,
    storage,
    clusters,
    compliance,
    tables,
    backups,
    maintenance,
)

BATCH_JOBS: dict[str, Callable[..., DataFrame]] = {
    **{
        name: getattr(module, name)
        for module in _JOB_MODULES
        for name in module.__all__
    },
    "maintenance_run": maintenance_run,
}


@dataclass(frozen=True)
class StreamingJob:
    """A streaming job's start function and the source tables it reads."""

    start: Callable[..., list[StreamingQuery]]
    feeds: Sequence[str] = ("metric_samples",)

    def launch(
        self,
        spark: SparkSession,
        inbox: str,
        sink: Sink,
        files_per_batch: int | None = None,
        **options: object,
    ) -> list[StreamingQuery]:
        """Start or resume the job on the files in ``inbox``, using a dedicated Spark session."""
        session = sink.session(spark)
        end_marker_path = sink.path("ending")
        source_dfs = [
            read_feed(session, inbox, table, end_marker_path, files_per_batch)
            for table in self.feeds
        ]
        return self.start(*source_dfs, sink, **options)

    def run(
        self,
        spark: SparkSession,
        inbox: str,
        sink: Sink,
        drain: bool = False,
        **options: object,
    ) -> None:
        """Launch the job and wait for it to terminate.

        With ``drain``, the job processes all available input, permanently ends its input streams
        and flushes any output that was waiting for late data.
        """
        require(
            {"a job that keeps running cannot be drained": not (drain and sink.every)}
        )
        if drain:
            await_all(self.launch(spark, inbox, sink, **options))
            end_feeds(spark, sink.path("ending"))
        await_all(self.launch(spark, inbox, sink, **options))


STREAMING_JOBS = {
    "collect": StreamingJob(start_collect),
    "metric_rollup": StreamingJob(start_rollup),
    "io_rate": StreamingJob(start_io_rates),
    "forecast_scoring": StreamingJob(start_scoring),
    "monitoring_loop": StreamingJob(start_monitoring),
    "counter_delta": StreamingJob(start_counter_deltas, ["perf_counters"]),
    "replica_catchup": StreamingJob(
        start_redo_catchup, ["replica_states", "perf_counters"]
    ),
}
