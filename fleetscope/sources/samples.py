"""The collector's sample store: small incoming parts, and closed days compacted into sorted files.

The collector only appends numbered parts, and compaction only overwrites whole day partitions in a
separate table, so the two can run concurrently without a lock. That table's manifest holds a
high-water mark for each compacted day: the last part whose rows it includes. Readers load the
manifest first and then the later parts. They therefore see either a day's original parts or its
compacted files, never both or neither, even if a writer is interrupted.
"""

import json
import math
from collections import defaultdict
from collections.abc import Collection
from dataclasses import replace
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.operators.comparison import require_same_rows
from fleetscope.operators.placement import create_scan_session
from fleetscope.sources.store import SHARD_BY_THOUSAND, GrowingTable, PartitionedTable

SAMPLE = """
    instance_id bigint, metric string, labels string, ts timestamp, sample_value double,
    received_at timestamp
"""
SORT_COLUMNS = ["day", "instance_id", "metric", "labels", "ts"]

# Each task ends with one partially filled file. As long as a task gets at least one file's worth of
# rows, a day has at most twice the minimum file count; this allows for error in the sampled range
# boundaries.
_FILES_PER_TASK = 3


class _DayFolder(NamedTuple):
    """One day's partition directory within one of the collector's parts."""

    part: str
    day: str
    folder: str


class SampleStore:
    """The collected samples under a job's output directory, partitioned by UTC ``day``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        layout = {"schema": f"{SAMPLE}, day date", "partition_by": ["day"]}
        self.parts = GrowingTable(
            spark, f"{out_dir}/samples", shelf_width=SHARD_BY_THOUSAND, **layout
        )
        self._open_packed = partial(
            PartitionedTable, spark, f"{out_dir}/packed_samples", **layout
        )

    def read(self) -> DataFrame:
        """Read every sample exactly once, whether compacted or not."""
        return self.read_with_files().drop("packed_file")

    def read_with_files(self) -> DataFrame:
        """Like ``read``, with each row's ``packed_file``. A day's file names sort in row order."""
        compacted = self._open_packed()
        uncompacted_df = self.parts.read_paths(
            [entry.folder for entry in self._loose(compacted)]
        )
        file_name = (
            F.col("_metadata.file_name")
            if compacted.partitions()
            else F.lit(None).cast("string")
        )
        compacted_df = compacted.read().withColumn("packed_file", file_name)
        return compacted_df.unionByName(uncompacted_df, allowMissingColumns=True)

    def unused_folders(self) -> list[str]:
        """List obsolete directories: compacted, replaced, expired, or orphaned by a failed write.

        A part that a running collector is still writing is never included.
        """
        compacted = self._open_packed()
        day_metadata = _compacted_days(compacted)
        superseded = [
            entry.folder
            for entry in self._pieces()
            if entry.part <= day_metadata[entry.day]["through"]
        ]
        latest_folder = max(self.parts.live_folders(), default="")
        orphaned = [
            folder for folder in self.parts.unused_folders() if folder < latest_folder
        ]
        return [*superseded, *orphaned, *compacted.unused_folders()]

    def compact(self, closed_before: date, max_rows: int) -> list[str]:
        """Compact closed days into sorted files of at most ``max_rows``, and return those days.

        A compacted day is rewritten only if it has new rows or used a different ``max_rows``.
        The new files are committed atomically, and only if their rows exactly match the old ones.
        """
        compacted = self._open_packed(
            write_options={"maxRecordsPerFile": str(max_rows)}
        )
        day_metadata = _compacted_days(compacted)
        uncompacted = self._loose(compacted)
        resized_days = {
            day
            for day in compacted.partitions()
            if day_metadata[day]["max_rows"] != max_rows
        }
        target_days = {
            day
            for day in resized_days | {entry.day for entry in uncompacted}
            if day < str(closed_before)
        }
        if not target_days:
            return []

        input_paths = [
            entry.folder for entry in uncompacted if entry.day in target_days
        ]

        def read_target_days(spark: SparkSession) -> DataFrame:
            compacted_df = replace(compacted, spark=spark).read_paths(
                compacted.live_folders(target_days)
            )
            return compacted_df.union(
                replace(self.parts, spark=spark).read_paths(input_paths)
            )

        rows = read_target_days(compacted.spark)
        n_rows = rows.count()
        if (
            session := create_scan_session(compacted.spark, n_rows)
        ) is not compacted.spark:
            rows = read_target_days(session)
        compacted.change(
            _in_sorted_ranges(rows, n_rows, max_rows),
            drop=target_days,
            rebalance=False,
            check=partial(require_same_rows, rows, copy_name=compacted.root),
            **_metadata_after_compaction(compacted, uncompacted, target_days, max_rows),
        )
        return sorted(target_days)

    def expire(self, before: date) -> list[str]:
        """Atomically drop the days earlier than ``before``, compacted or not, and return them.

        This is a metadata-only operation: no rows are read or written.
        """
        compacted = self._open_packed()
        uncompacted = self._loose(compacted)
        stored_days = compacted.partitions() | {entry.day for entry in uncompacted}
        if expired_days := {day for day in stored_days if day < str(before)}:
            compacted.change(
                None,
                drop=expired_days,
                **_metadata_after_compaction(compacted, uncompacted, expired_days),
            )
        return sorted(expired_days)

    def _pieces(self, first: str = "") -> list[_DayFolder]:
        return [_DayFolder(*entry) for entry in self.parts.partition_folders(first)]

    def _loose(self, compacted: PartitionedTable) -> list[_DayFolder]:
        """Return the uncompacted day directories, without listing fully compacted parts."""
        day_metadata = _compacted_days(compacted)
        entries = self._pieces(compacted.note("first_loose") or "")
        return [
            entry
            for entry in entries
            if entry.part > day_metadata[entry.day]["through"]
        ]


def _compacted_days(compacted: PartitionedTable) -> dict[str, dict]:
    """Return each day's last compacted part (``through``) and its ``max_rows``."""
    return defaultdict(
        lambda: {"through": ""}, json.loads(compacted.note("days") or "{}")
    )


def _metadata_after_compaction(
    compacted: PartitionedTable,
    uncompacted: list[_DayFolder],
    target_days: Collection[str],
    max_rows: int | None = None,
) -> dict[str, str]:
    """Build the manifest metadata that advances the high-water marks of ``target_days``."""
    day_metadata = _compacted_days(compacted)
    last_part_by_day = {entry.day: entry.part for entry in uncompacted}
    for day in target_days:
        day_metadata[day] = {
            "through": last_part_by_day.get(day, day_metadata[day]["through"]),
            "max_rows": max_rows,
        }
    first_uncompacted = _first_part_to_list(uncompacted, target_days) or compacted.note(
        "first_loose"
    )
    return {"days": json.dumps(day_metadata), "first_loose": first_uncompacted}


def _first_part_to_list(
    uncompacted: list[_DayFolder], target_days: Collection[str]
) -> str | None:
    remaining_parts = [
        entry.part for entry in uncompacted if entry.day not in target_days
    ]
    return min(
        remaining_parts,
        default=max((entry.part for entry in uncompacted), default=None),
    )


def _in_sorted_ranges(rows: DataFrame, n_rows: int, max_rows: int) -> DataFrame:
    """Range-partition and sort the rows so that a large day or series is written by many tasks."""
    n_tasks = max(1, math.floor(n_rows / (_FILES_PER_TASK * max_rows)))
    return rows.repartitionByRange(n_tasks, *SORT_COLUMNS).sortWithinPartitions(
        SORT_COLUMNS
    )
