"""Incremental per-series history, stored so that a refit need not re-read the lookback window.

The lookback window is split into time blocks. Each series has regression sums per block, and every
batch merges its points into them. Raw points are only needed as they expire from the window, so they
are stored by block and read back one lookback later. A batch therefore reads its new points, the
sums, and the blocks at the window's trailing edge. The sums and edge points are co-partitioned with
their series' new points, so the refit itself needs no shuffle. Writing a large batch does not
reshuffle its points either, and the sums of closed blocks are carried forward unchanged.
"""

from datetime import timedelta
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.functions.times import floor_time, instant, to_micros
from fleetscope.operators.rolling import (
    BAND_COLUMNS,
    HistorySummary,
    RollingModel,
    with_rolling_bands,
)
from fleetscope.operators.sums import BLOCK_SUMS_SCHEMA, block_sums, merged_sums
from fleetscope.plans.forecasts.trends import METRIC_SERIES_KEY
from fleetscope.sources.store import SHARD_BY_DAY, GrowingTable, timestamped_part_name
from fleetscope.sources.workspace import run_concurrently
from fleetscope.streaming.carried import Backlog, StateTable, current_state
from fleetscope.streaming.metrics import FinalizedBatch
from fleetscope.validation import require

N_BLOCKS = 20
POINT_COLUMNS = [*METRIC_SERIES_KEY, "ts", "sample_value"]

_POINT_SCHEMA = "instance_id bigint, labels string, ts timestamp, sample_value double"
_SUMS_SCHEMA = f"""
    instance_id bigint, labels string, {BLOCK_SUMS_SCHEMA}, yhat double, yhat_lower double, yhat_upper double
"""


def read_block_sums(spark: SparkSession, root: str) -> DataFrame:
    """Read a job's current block sums, each with the band emitted at the block's last point."""
    return current_state(spark, f"{root}/sums", _SUMS_SCHEMA)


class History:
    """The series history stored under ``root``, as read and updated by one finalized batch.

    A series' last point is retained for at least ``memory``, even if the lookback is shorter.
    """

    def __init__(
        self,
        finalized: FinalizedBatch,
        root: str,
        model: RollingModel,
        memory: timedelta,
    ):
        self._after = finalized.after
        self._through = finalized.through
        self._alongside = finalized.alongside
        self._for_writing = finalized.for_writing
        self._model = model
        self._memory = memory
        self._width = model.lookback / N_BLOCKS
        self._was_open = floor_time(finalized.after, self._width)
        self._now_open = floor_time(finalized.through, self._width)
        self._first_whole = self._now_open - model.lookback + self._width

        spark = finalized.rows.sparkSession
        self._sums = StateTable(finalized.batch, f"{root}/sums", _SUMS_SCHEMA)
        self._open = Backlog(finalized.batch, f"{root}/open_block", _POINT_SCHEMA)
        self._closed = GrowingTable(
            spark, f"{root}/closed_blocks", _POINT_SCHEMA, shelf_width=SHARD_BY_DAY
        )
        stored_lookback = self._sums.earlier_note() or str(model.lookback)
        require(
            {
                f"the job was started with a lookback of {stored_lookback}": stored_lookback
                == str(model.lookback)
            }
        )

    def bands(self, points: DataFrame) -> DataFrame:
        """Apply ``with_rolling_bands`` to the batch's points as if the full history were present."""
        edge_points = self._alongside(self.edge())
        summary = HistorySummary(
            self._earlier_sums, edge_points, self._width, self._after, self._through
        )
        return with_rolling_bands(
            points.select(POINT_COLUMNS), METRIC_SERIES_KEY, self._model, summary
        )

    def after_last_points(self, bands: DataFrame) -> DataFrame:
        """Union the batch's bands with each series' previous band, whose ``sample_value`` is null."""
        last_bands = self._earlier_sums.select(
            *METRIC_SERIES_KEY, F.col("last_ts").alias("ts"), *BAND_COLUMNS
        )
        recent_bands = last_bands.filter(
            F.col("ts") >= instant(self._after - self._memory)
        )
        return bands.unionByName(recent_bands, allowMissingColumns=True)

    def extend(self, bands: DataFrame) -> DataFrame:
        """Add the batch's points and bands to the history; return the remaining whole blocks' sums."""
        is_whole_block = F.col("home") >= to_micros(self._first_whole)
        is_retained = is_whole_block | (
            F.col("last_ts") >= instant(self._through - self._memory)
        )
        batch_sums = block_sums(bands, METRIC_SERIES_KEY, self._width, BAND_COLUMNS)
        is_updatable = F.col("home") >= to_micros(self._was_open)
        sums_to_merge = (
            self._earlier_sums.filter(is_updatable)
            .unionByName(batch_sums)
            .filter(is_retained)
        )
        merged = self._for_writing(
            merged_sums(sums_to_merge, METRIC_SERIES_KEY, BAND_COLUMNS)
        )
        sums = merged.unionByName(
            self._sums.earlier().filter(~is_updatable & is_retained)
        )
        points = bands.select(POINT_COLUMNS)
        steps = [
            partial(self._sums.replace, sums, str(self._model.lookback)),
            partial(self._open.add, points, F.col("ts") >= instant(self._now_open)),
            partial(self._close_blocks, points),
        ]
        return run_concurrently(bands.sparkSession, steps)[0].filter(is_whole_block)

    def edge(self) -> DataFrame:
        """Read the stored points of the blocks in which the batch's lookback windows start."""
        start = self._after - self._model.lookback
        end = self._first_whole
        # Each part is named after the end time of its blocks and starts where the previous one ends.
        part_names = self._closed.parts(
            timestamped_part_name(end), timestamped_part_name(self._was_open)
        )
        last_part = min(part_names, default=timestamped_part_name(self._was_open))
        points = self._closed.read_parts(timestamped_part_name(start), last_part)
        if end > self._was_open:
            points = points.union(self._open_points())
        return points.filter(
            (F.col("ts") > instant(start)) & (F.col("ts") < instant(end))
        )

    @cached_property
    def _earlier_sums(self) -> DataFrame:
        return self._alongside(self._sums.earlier())

    def _open_points(self) -> DataFrame:
        return self._open.earlier().filter(F.col("ts") >= instant(self._was_open))

    def _close_blocks(self, points: DataFrame) -> None:
        if self._now_open == self._was_open:
            return
        start = instant(self._through - self._model.lookback)
        end = instant(self._now_open)
        is_closed = (F.col("ts") > start) & (F.col("ts") < end)
        closed_points = self._open_points().union(points).filter(is_closed)
        self._closed.add(
            timestamped_part_name(self._now_open), self._for_writing(closed_points)
        )
        self._closed.expire_before(
            timestamped_part_name(self._after - self._model.lookback)
        )
