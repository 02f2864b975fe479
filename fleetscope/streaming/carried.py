"""Tables that persist state between micro-batches.

Each batch writes one part under its batch number and reads only state written by earlier batches,
so a batch replayed after a restart starts from the same rows. Parts expire as soon as no batch can
need them again.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from fleetscope.sources.store import SHARD_BY_THOUSAND, GrowingTable, numbered_part_name
from fleetscope.streaming.sinks import Batch

# Maximum number of folders that a batch opens to read a backlog.
BACKLOG_PARTS = 16


def state_parts(spark: SparkSession, root: str, schema: str) -> GrowingTable:
    """Return the table that backs cross-batch state, with one part per batch."""
    return GrowingTable(spark, root, schema, shelf_width=SHARD_BY_THOUSAND)


def current_state(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read the latest committed snapshot of a ``StateTable``."""
    table = state_parts(spark, root, schema)
    last_part = table.last_part() or numbered_part_name(0)
    return table.read_parts(last_part, last_part)


@dataclass(frozen=True)
class _CrossBatchTable:
    batch: Batch
    root: str
    schema: str

    def earlier(self) -> DataFrame:
        """Read the table as of the end of the previous batch."""
        return self._as_left_by(self.batch.number - 1)

    def earlier_note(self) -> str | None:
        """Return the metadata stored by the previous batch."""
        return self._parts.note(numbered_part_name(self.batch.number - 1))

    @cached_property
    def _parts(self) -> GrowingTable:
        return state_parts(self.batch.rows.sparkSession, self.root, self.schema)

    def _first_part(self, number: int) -> str:
        """Return the earliest part in the table's snapshot as of batch ``number``."""
        return numbered_part_name(number)

    def _as_left_by(self, number: int) -> DataFrame:
        return self._parts.read_parts(
            self._first_part(max(number, 0)), numbered_part_name(number)
        )

    def _hand_on(self, rows: DataFrame, note: str | None) -> DataFrame:
        self._parts.add(self.batch.part, rows, note)
        self._parts.expire_before(self._first_part(max(self.batch.number - 1, 0)))
        return self._as_left_by(self.batch.number)


class StateTable(_CrossBatchTable):
    """A small state table that every batch must replace in full."""

    def replace(self, rows: DataFrame, note: str | None = None) -> DataFrame:
        """Replace the previous state with ``rows`` and read the new state back."""
        return self._hand_on(rows, note)


class Backlog(_CrossBatchTable):
    """Rows buffered for a later batch. Every batch must call ``add``, even with no rows."""

    def add(
        self, rows: DataFrame, keep_condition: Column, note: str | None = None
    ) -> DataFrame:
        """Append the rows that match ``keep_condition`` and read the whole backlog back.

        Every ``BACKLOG_PARTS`` batches, earlier rows that still match are compacted into the new
        part. Between compactions, readers must filter out stale rows themselves.
        """
        if self._first_part(self.batch.number) == self.batch.part:
            rows = self.earlier().unionByName(rows)
        return self._hand_on(rows.filter(keep_condition).hint("rebalance"), note)

    def _first_part(self, number: int) -> str:
        return numbered_part_name(number - number % BACKLOG_PARTS)
