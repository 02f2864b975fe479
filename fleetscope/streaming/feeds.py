"""Streaming file sources and the watermarks that determine when an event time is finalized.

Files should appear in the order in which their rows were received. A row is on time if it was
received at most ``MAX_DELAY`` after its event time ``ts``. This depends only on the row itself, so
a job's results are independent of batch boundaries and restarts.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.logic import first_matching_condition, is_true
from fleetscope.functions.times import EPOCH, from_micros, instant, shift_timestamp
from fleetscope.sources.folders import FileSystem
from fleetscope.sources.tables import SCHEMAS

MAX_DELAY = timedelta(minutes=10)

# A row that is exactly ``MAX_DELAY`` behind the latest arrival is still on time.
_MARGIN = timedelta(milliseconds=1)
_MAX_TIMESTAMP = datetime.max.replace(tzinfo=UTC)
_END_MARKER = " ended"


@dataclass(frozen=True)
class Feed:
    """A table's streaming ``rows`` and an ``ending`` stream that is empty until the feed ends."""

    rows: DataFrame
    ending: DataFrame

    def with_ending(self) -> DataFrame:
        """Union the rows with the end-of-stream marker, which is null except for ``has_ended``."""
        end_marker_df = self.ending.select(F.lit(True).alias("has_ended"))
        data_df = self.rows.withColumn("has_ended", F.lit(False))
        return data_df.unionByName(end_marker_df, allowMissingColumns=True)


@dataclass(frozen=True)
class Clock:
    """A feed's progress and watermark, derived from its own rows.

    Attributes:
        received: The latest arrival time.
        newest: The latest event time of a valid row.
        settled: The watermark. No more on-time rows can arrive with an event time at or before it.
            It trails the earlier of ``received`` and ``newest``, so one server whose clock runs
            ahead cannot make other servers' rows late.
        has_ended: Whether the end of the stream has been signaled.
    """

    received: datetime = EPOCH
    newest: datetime = EPOCH
    settled: datetime = EPOCH
    has_ended: bool = False

    @classmethod
    def from_note(cls, note: str | None) -> "Clock":
        """Deserialize a clock saved by an earlier batch, or return an initial clock if absent."""
        timestamps, end_marker, _ = (note or "").partition(_END_MARKER)
        return cls(
            *map(datetime.fromisoformat, timestamps.split()), has_ended=bool(end_marker)
        )

    @staticmethod
    def joint(clocks: Sequence["Clock"]) -> "Clock":
        """Pick the clock for joined feeds: minimum watermark, or maximum once all have ended."""
        select_clock = max if all(clock.has_ended for clock in clocks) else min
        return select_clock(clocks, key=lambda clock: clock.settled)

    @property
    def note(self) -> str:
        """The clock serialized as a string."""
        timestamps = " ".join(
            ts.isoformat() for ts in (self.received, self.newest, self.settled)
        )
        return timestamps + _END_MARKER if self.has_ended else timestamps

    def advanced(self, batch_df: DataFrame, is_valid: Column) -> "Clock":
        """Return the updated clock after a batch from ``Feed.with_ending``.

        The end-of-stream marker advances the watermark to the latest valid event time.
        """
        max_received, max_ts, has_ended = batch_df.agg(
            F.unix_micros(F.greatest(F.max("received_at"), instant(self.received))),
            F.unix_micros(
                F.greatest(F.max(F.when(is_valid, F.col("ts"))), instant(self.newest))
            ),
            F.bool_or("has_ended"),
        ).first()
        max_received = from_micros(max_received)
        max_ts = from_micros(max_ts)
        watermark = (
            max_ts if has_ended else min(max_received, max_ts) - MAX_DELAY - _MARGIN
        )
        return Clock(
            max_received,
            max_ts,
            max(watermark, self.settled),
            has_ended or self.has_ended,
        )

    def reason_to_set_aside(
        self, extra_reasons: Mapping[str, Column] | None = None
    ) -> Column:
        """Return the rejection reason for an incoming row, or null if the row is accepted."""
        is_finalized = F.lit(self.has_ended) | (F.col("ts") <= instant(self.settled))
        reasons = {"late": ~is_true(is_on_time()), **(extra_reasons or {})}
        return first_matching_condition(
            reasons | {"landed after its time was settled": is_finalized}
        )


def read_feed(
    spark: SparkSession,
    input_dir: str,
    table: str,
    end_marker_dir: str,
    files_per_batch: int | None = None,
) -> Feed:
    """Stream Parquet files from ``<input_dir>/<table>`` using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    FileSystem(spark, end_marker_dir).make_folder(end_marker_dir)
    end_marker_df = spark.readStream.schema("ts timestamp").parquet(end_marker_dir)
    return Feed(reader.parquet(f"{input_dir}/{table}"), end_marker_df)


def end_feeds(spark: SparkSession, end_marker_dir: str) -> None:
    """Signal end of stream, which finalizes all event times. Process all pending input first."""
    spark.range(1, numPartitions=1).select(
        instant(_MAX_TIMESTAMP).alias("ts")
    ).write.parquet(end_marker_dir, mode="append")


def format_interval(duration: timedelta) -> str:
    """Format a duration as a Spark interval string for windows and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def is_on_time() -> Column:
    """Return whether the row was received at most ``MAX_DELAY`` after its event time."""
    return F.col("received_at") <= shift_timestamp("ts", MAX_DELAY)
