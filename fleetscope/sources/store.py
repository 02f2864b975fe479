"""Crash-safe table storage with atomic commits.

Every write goes to a new folder, ``<root>/write=<key>~<attempt>``, and is committed only once it
has a ``_SUCCESS`` marker. Nothing is overwritten, renamed or deleted, so readers always see
complete data, even on object stores. ``unused_folders`` lists the folders that cleanup can safely
delete. Each table supports only one writer at a time.
"""

import json
import uuid
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import cached_property, partial
from itertools import islice, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetscope.sources.folders import FileSystem
from fleetscope.sources.workspace import output_dir, run_concurrently

# Key prefix length that groups numbered parts or versions into shards of 1,000.
SHARD_BY_THOUSAND = 7
# Key prefix length that groups timestamped parts into one shard per day.
SHARD_BY_DAY = len("yyyymmdd")

_WRITE_PREFIX = "write="
_SHARD_PREFIX = "shelf="
_SUCCESS_MARKER = "_SUCCESS"
_EXPIRED_MARKER = "_EXPIRED"
_METADATA_FILE = "_NOTE"
_MAX_KEY_SENTINEL = "~"
_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "lineSep": "\n",
}

Validator = Callable[[DataFrame], None]


@dataclass(frozen=True)
class _StoredTable(ABC):
    """Base class that defines the file layout of a table stored under ``root``.

    Attributes:
        shelf_width: Key prefix length used to shard a frequently written table. Writes with the
            same prefix share a subfolder, so a new write does not have to list all earlier ones.
    """

    spark: SparkSession
    root: str
    schema: StructType | str | None = None
    file_format: str = "parquet"
    partition_by: Sequence[str] = ()
    write_options: Mapping[str, str] = field(default_factory=dict)
    shelf_width: int = 0

    @abstractmethod
    def live_folders(self) -> list[str]:
        """Return the folders that currently make up the table."""

    def read(self) -> DataFrame:
        """Read the table. A schema is required if the table has never been written."""
        return self._read(self.live_folders())

    def read_paths(self, paths: Sequence[str]) -> DataFrame:
        """Read the given folders or files of the table."""
        return self._read(list(paths))

    def unused_folders(self) -> list[str]:
        """Return folders that are superseded, expired, or orphaned by an interrupted write."""
        live = set(self.live_folders())
        return [folder for _, folder in self._attempts() if folder not in live]

    @cached_property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.root)

    def _attempts(
        self, first: str = "", last: str = _MAX_KEY_SENTINEL
    ) -> Iterator[tuple[str, str]]:
        """Yield ``(key, folder)`` for each write attempt, from key ``last`` down to ``first``."""
        for shard in self._shelves(first, last):
            names = [
                name
                for name in self._files.child_names(shard)
                if name.startswith(_WRITE_PREFIX)
            ]
            entries = [
                (n.removeprefix(_WRITE_PREFIX).rpartition("~")[0], f"{shard}/{n}")
                for n in names
            ]
            yield from sorted(
                (entry for entry in entries if first <= entry[0] <= last), reverse=True
            )

    def _complete(
        self, first: str = "", last: str = _MAX_KEY_SENTINEL
    ) -> Iterator[tuple[str, str]]:
        return (
            entry
            for entry in self._attempts(first, last)
            if self._marked(entry[1], _SUCCESS_MARKER)
        )

    def _shelves(self, first: str, last: str) -> list[str]:
        first_shard = self._shelf(first)
        last_shard = self._shelf(last)
        if first_shard == last_shard:
            return [first_shard]
        shards = [
            f"{self.root}/{name}"
            for name in reversed(self._files.child_names(self.root))
        ]
        return [shard for shard in shards if first_shard <= shard <= last_shard]

    def _shelf(self, key: str) -> str:
        if not self.shelf_width:
            return self.root
        return f"{self.root}/{_SHARD_PREFIX}{key[: self.shelf_width]}"

    def _marked(self, folder: str, marker: str) -> bool:
        return self._files.exists(f"{folder}/{marker}")

    def _below(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{name}"
            for name in self._files.child_names(write_dir)
            if "=" in name
        ]

    def _new_folder(self, key: str) -> str:
        return f"{self._shelf(key)}/{_WRITE_PREFIX}{key}~{uuid.uuid4().hex[:8]}"

    def _write(
        self,
        key: str,
        rows: DataFrame,
        check: Validator | None = None,
        note: str | None = None,
    ) -> str:
        folder = self._new_folder(key)
        rows.write.options(**_WRITE_OPTIONS, **self.write_options).save(
            folder, format=self.file_format, partitionBy=list(self.partition_by) or None
        )
        if check:
            check(self._read([folder], rows.schema))
        if note is not None:
            self._files.write_text(f"{folder}/{_METADATA_FILE}", note)
        self._files.touch(f"{folder}/{_SUCCESS_MARKER}")
        return folder

    def _read(
        self, paths: list[str], schema: StructType | str | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        if paths:
            df = self.spark.read.load(
                paths,
                format=self.file_format,
                schema=schema,
                basePath=self.root,
                lineSep="\n",
            )
            return df.select(schema.names) if schema else df.drop("shelf", "write")
        if schema is None:
            raise FileNotFoundError(f"nothing complete is stored in {self.root}")
        return self.spark.range(0).select().to(schema.toNullable()).limit(0)


class VersionedTable(_StoredTable):
    """A table that is fully replaced on each write. Readers see the latest committed version."""

    def live_folders(self) -> list[str]:
        """Return the folder of the current version, if there is one."""
        return [folder for _, folder in islice(self._complete(), 1)]

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.live_folders())

    def publish(self, rows: DataFrame, check: Validator | None = None) -> DataFrame:
        """Commit ``rows``, which may derive from this table, as a new version and read it back.

        ``check`` validates the written rows first. If it raises, the current version is unchanged.
        """
        return self._read([self._write(self._next_version(), rows, check)], rows.schema)

    def publish_note(self, note: str) -> None:
        """Commit a short metadata string as a new version without running a Spark job."""
        folder = self._new_folder(self._next_version())
        self._files.write_text(f"{folder}/{_METADATA_FILE}", note)
        self._files.touch(f"{folder}/{_SUCCESS_MARKER}")

    def note(self) -> str | None:
        """Return the current version's text from its metadata file or its single row.

        Returns None if no version has been committed.
        """
        for folder in self.live_folders():
            if self._marked(folder, _METADATA_FILE):
                return self._files.read_text(f"{folder}/{_METADATA_FILE}")
            return self._read([folder]).first()[0]
        return None

    def _next_version(self) -> str:
        return numbered_part_name(
            next((int(key) for key, _ in self._attempts()), 0) + 1
        )


class GrowingTable(_StoredTable):
    """A table built by appending named parts. Adding a part is idempotent."""

    def live_folders(self, first: str = "", last: str = _MAX_KEY_SENTINEL) -> list[str]:
        """Return the folders of the unexpired parts from ``first`` to ``last``, inclusive."""
        return list(self._live(first, last).values())

    def parts(self, first: str = "", last: str = _MAX_KEY_SENTINEL) -> list[str]:
        """Return the sorted names of the unexpired parts from ``first`` to ``last``, inclusive."""
        return list(self._live(first, last))

    def partition_folders(self, first: str = "") -> list[tuple[str, str, str]]:
        """Return ``(part, partition value, folder)`` for each partition from part ``first`` on."""
        live = self._live(first, _MAX_KEY_SENTINEL).items()
        return [
            (key, _partition_value(path), path)
            for key, write_dir in live
            for path in self._below(write_dir)
        ]

    def last_part(self) -> str | None:
        """Return the committed part name that sorts last, or None if there is none."""
        return next((key for key, _ in self._complete()), None)

    def add(self, part: str, rows: DataFrame, note: str | None = None) -> DataFrame:
        """Write ``rows`` as ``part`` unless it is already committed, then read the part back."""
        folder = dict(self._complete(part, part)).get(part) or self._write(
            part, rows, note=note
        )
        return self._read([folder], rows.schema)

    def note(self, part: str) -> str | None:
        """Return the metadata stored with a part, or None if the part does not exist."""
        folder = dict(self._complete(part, part)).get(part)
        return folder and self._files.read_text(f"{folder}/{_METADATA_FILE}")

    def read_parts(self, first: str = "", last: str = _MAX_KEY_SENTINEL) -> DataFrame:
        """Read the unexpired parts from ``first`` to ``last``, inclusive."""
        return self._read(self.live_folders(first, last))

    def expire_before(self, part: str) -> None:
        """Mark the parts whose names sort before ``part`` as expired."""
        older_folders = (
            folder for key, folder in self._attempts(last=part) if key < part
        )
        to_expire = list(
            takewhile(
                lambda folder: not self._marked(folder, _EXPIRED_MARKER), older_folders
            )
        )
        for folder in reversed(to_expire):
            self._files.touch(f"{folder}/{_EXPIRED_MARKER}")

    def _live(self, first: str, last: str) -> dict[str, str]:
        committed = sorted(dict(self._complete(first, last)).items())
        return {
            part: folder
            for part, folder in committed
            if not self._marked(folder, _EXPIRED_MARKER)
        }


class PartitionedTable(_StoredTable):
    """A table that can overwrite individual partitions without reading or rewriting the others.

    It is partitioned by one column of dates or simple strings. A small manifest next to the data
    lists the live partition folders, so a change applies atomically when its manifest is committed.
    """

    def live_folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """Return the folders of the given partitions, or of all partitions by default."""
        return [
            f"{self.root}/{folder}"
            for folder in self._state["folders"]
            if partitions is None or _partition_value(folder) in partitions
        ]

    def unused_folders(self) -> list[str]:
        """Return partition folders that were replaced, dropped, or orphaned by a failed write."""
        live = set(self.live_folders())
        return [
            path
            for _, write_dir in self._attempts()
            for path in self._below(write_dir)
            if path not in live
        ]

    def written_folders(self) -> list[str]:
        """List partition folders of all completed writes, live or not, without the manifest."""
        return [
            path for _, write_dir in self._complete() for path in self._below(write_dir)
        ]

    def n_writes(self) -> Counter[str]:
        """Count the writes that make up each non-empty partition."""
        return Counter(map(_partition_value, self._state["folders"]))

    def partitions(self) -> set[str]:
        """Return the values of the non-empty partitions as strings."""
        return set(self.n_writes())

    def note(self, name: str) -> str | None:
        """Return the latest metadata value stored under ``name``, or None if it is not set."""
        return self._state["notes"].get(name)

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions."""
        return self._read(self.live_folders(partitions))

    def change(
        self,
        add: DataFrame | None,
        drop: Collection[str] = (),
        rebalance: bool = True,
        check: Validator | None = None,
        **notes: str,
    ) -> None:
        """Atomically drop existing partitions, append rows, and update metadata.

        Rebalancing writes one file for a small partition and splits a large one as needed.
        ``check`` validates the written rows first. If it raises, the table is unchanged.
        """
        folders = [
            path for path in self.live_folders() if _partition_value(path) not in drop
        ]
        if add is not None:
            df = add.hint("rebalance", *self.partition_by) if rebalance else add
            folders += self._below(self._write("data", df, check))
        self.publish_manifest(folders, self._state["notes"] | notes)

    def publish_manifest(
        self, folders: Collection[str], notes: Mapping[str, str]
    ) -> None:
        """Commit a manifest with only these folders and metadata, ignoring the previous one."""
        relative_paths = [folder.removeprefix(f"{self.root}/") for folder in folders]
        state = {"folders": relative_paths, "notes": dict(notes)}
        self._manifest.publish_note(json.dumps(state))
        self._state.update(state)

    @cached_property
    def _manifest(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.root}/manifest", "value string", "text"
        )

    @cached_property
    def _state(self) -> dict:
        manifest_json = self._manifest.note()
        return (
            json.loads(manifest_json) if manifest_json else {"folders": [], "notes": {}}
        )


def _partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def numbered_part_name(number: int) -> str:
    """Return a zero-padded part name that sorts in numeric order."""
    return f"{number:010d}"


def timestamped_part_name(timestamp: datetime) -> str:
    """Format a UTC timestamp as a part name that sorts chronologically."""
    return f"{timestamp.year:04d}{timestamp:%m%dT%H%M%S.%f}"


def load_exactly_once(
    ledger: GrowingTable,
    candidates_df: DataFrame,
    key: str,
    load_part: Callable[[str, DataFrame], object],
    even_if_none: bool = False,
) -> None:
    """Call ``load_part`` on the candidate files whose ``key`` is not yet in the ledger.

    New files are first recorded as a ledger part, numbered from 1. ``load_part`` receives the
    part's name and rows, and must use that name for the parts it adds to its own tables. The
    previous part is replayed first, which completes an interrupted load and is otherwise a no-op.
    With ``even_if_none``, a part is created even when there are no new files.
    """
    if last_part := ledger.last_part():
        load_part(last_part, ledger.read_parts(last_part))
        candidates_df = candidates_df.join(ledger.read(), key, "left_anti")
        if not even_if_none and candidates_df.isEmpty():
            return
    part = numbered_part_name(int(last_part or 0) + 1)
    load_part(part, ledger.add(part, candidates_df))


def publish(out_dir: str | None, **tables: DataFrame) -> list[DataFrame]:
    """Replace the named Parquet tables in a job's output folder, and read them back."""
    spark = next(iter(tables.values())).sparkSession
    out_dir = output_dir(spark, out_dir)
    writes = [
        partial(VersionedTable(spark, f"{out_dir}/{name}").publish, df)
        for name, df in tables.items()
    ]
    return run_concurrently(spark, writes)
