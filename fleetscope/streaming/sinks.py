"""Streaming sinks that store a job's output tables and checkpoints under one directory."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetscope.session import session_with
from fleetscope.sources.store import numbered_part_name
from fleetscope.streaming.feeds import format_interval

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class Batch:
    """A micro-batch's rows and batch ID."""

    rows: DataFrame
    number: int

    @property
    def part(self) -> str:
        """The part name for this batch, which makes table writes idempotent."""
        return numbered_part_name(self.number)


@dataclass(frozen=True)
class Sink:
    """The output location and run settings of a streaming job.

    Attributes:
        out_dir: Directory for tables and checkpoints, shared by all executors.
        every: Trigger interval. If unset, the job processes all available data and then stops.
        state_partitions: Number of partitions for the job's state. Defaults to the session's
            shuffle partitions if set, otherwise one per core.
    """

    out_dir: str
    every: timedelta | None = None
    state_partitions: int | None = None

    def path(self, table: str) -> str:
        """Return the directory of one of the job's tables."""
        return f"{self.out_dir}/{table}"

    def session(self, spark: SparkSession) -> SparkSession:
        """Clone the session so that this job's settings do not affect other workloads."""
        configured = self.state_partitions or spark.conf.get(_SHUFFLE_PARTITIONS, None)
        n_partitions = configured or spark.sparkContext.defaultParallelism
        return session_with(spark, {_SHUFFLE_PARTITIONS: n_partitions})

    def each_batch(
        self, df: DataFrame, name: str, handler: Callable[[Batch], None]
    ) -> StreamingQuery:
        """Call ``handler`` on every micro-batch. The last batch may be replayed after a restart."""
        writer = self._writer(df, name)
        return writer.foreachBatch(
            lambda batch_df, batch_id: handler(Batch(batch_df, batch_id))
        ).start()

    def _writer(self, df: DataFrame, name: str) -> DataStreamWriter:
        trigger = (
            {"processingTime": format_interval(self.every)}
            if self.every
            else {"availableNow": True}
        )
        writer = df.writeStream.option(
            "checkpointLocation", self.path(f"checkpoints/{name}")
        )
        return writer.trigger(**trigger)


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()
