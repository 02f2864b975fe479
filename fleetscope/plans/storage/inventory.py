"""Incremental upserts of the volume inventory and its tags, with a change feed.

Volumes and tags share one keyed table, so a load commits atomically. A load parses only new files
and writes only the records that it revises. Each record carries a version that resolves conflicts
between listings or requests, so the result matches replaying all files in order, regardless of
which load each file arrived in. Loads must not run concurrently.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetscope.functions.logic import first_matching_condition, is_true
from fleetscope.functions.times import instant
from fleetscope.plans.storage.volumes import VOLUME_COLUMNS
from fleetscope.sources.folders import FileSystem
from fleetscope.sources.keyed import KeyedTable
from fleetscope.sources.landed import (
    accepted,
    parse_json_documents,
    read_landed_kinds,
    parse_listing_items,
    load_new_files,
    quarantine_rows,
    flag_problems,
)
from fleetscope.sources.store import GrowingTable, numbered_part_name
from fleetscope.sources.tables import load, table_path
from fleetscope.sources.workspace import output_dir, staged, run_concurrently

TAG_KEY = ["volume_id", "namespace", "tag_key"]
LISTINGS, REQUESTS = "volume_json", "tag_json"

_RECORD_KEY = ["record_kind", *TAG_KEY]
_LISTING_COLUMNS = [
    "array_name",
    "volume_name",
    "listed_at",
    "total_physical",
    "data_reduction",
]
_VERSION_TYPE = (
    "struct<at: timestamp, is_removal: boolean, landing_id: bigint, item_no: int>"
)
_RECORD_SCHEMA = f"""
    record_kind string, volume_id string, namespace string, tag_key string, array_name string,
    volume_name string, listed_at timestamp, total_physical bigint, data_reduction double,
    tag_value string, version {_VERSION_TYPE}, is_deleted boolean
"""
_CHANGE_SCHEMA = """
    load_no int, record_kind string, volume_id string, namespace string, tag_key string,
    change_type string, array_name string, volume_name string, listed_at timestamp,
    total_physical bigint, data_reduction double, old_tag_value string, tag_value string
"""
_VOLUME_ITEM_SCHEMA = """
    id: string, name: string, space: struct<total_physical: bigint, data_reduction: double>
"""
_TAG_REQUEST_SCHEMA = """
    action string, namespace string, key string, value string, resource_ids array<string>
"""


def parse_volume_items(listings: DataFrame) -> DataFrame:
    """Parse volume listings into items, flagging malformed files and items without an id."""
    items = parse_listing_items(listings, _VOLUME_ITEM_SCHEMA)
    return flag_problems(items, {"no id": F.col("item.id").isNull()}, F.to_json("item"))


def volume_records(items: DataFrame) -> DataFrame:
    """Build one record per valid item. A newer record fully replaces an older one.

    On timestamp ties, an item overrides the initial row, and later files and items take precedence.
    """
    volumes = accepted(items).select(
        F.col("item.id").alias("volume_id"),
        F.col("origin").alias("array_name"),
        F.col("item.name").alias("volume_name"),
        F.col("landed_at").alias("listed_at"),
        "item.space.*",
        "landing_id",
        "item_no",
    )
    return _to_records(
        volumes, "volume", at="listed_at", landing_id="landing_id", item_no="item_no"
    )


def parse_tag_requests(files: DataFrame) -> DataFrame:
    """Parse tag requests, flagging those that cannot be applied."""
    problems = {
        "unknown action": ~is_true(F.col("doc.action").isin("set", "remove")),
        "no namespace": F.col("doc.namespace").isNull(),
        "no key": F.col("doc.key").isNull(),
    }
    return flag_problems(
        parse_json_documents(files, _TAG_REQUEST_SCHEMA), problems, F.to_json("doc")
    )


def tag_records(requests: DataFrame, volumes: DataFrame) -> DataFrame:
    """Build one record per valid request and known volume. Removals win timestamp ties."""
    actions = accepted(requests).select(
        F.explode("doc.resource_ids").alias("volume_id"),
        "doc.namespace",
        F.col("doc.key").alias("tag_key"),
        F.col("doc.value").alias("tag_value"),
        (F.col("doc.action") == "remove").alias("removes"),
        "landed_at",
        "landing_id",
    )
    matched_actions = actions.join(volumes, "volume_id", "left_semi")
    return _to_records(
        matched_actions,
        "tag",
        at="landed_at",
        is_removal="removes",
        landing_id="landing_id",
    )


def build_change_feed(revisions: DataFrame, load_no: int) -> DataFrame:
    """Classify revisions as inserts, updates or deletes, dropping version-only changes."""
    before, after = (
        F.when(~F.col(image).is_deleted, F.col(image)) for image in ("before", "after")
    )
    old_values = before.dropFields("version")
    new_values = after.dropFields("version")
    change_conditions = {
        "insert": before.isNull() & after.isNotNull(),
        "delete": before.isNotNull() & after.isNull(),
        "update": old_values != new_values,
    }
    return revisions.select(
        F.lit(load_no).alias("load_no"),
        *[f"after.{name}" for name in _RECORD_KEY],
        first_matching_condition(change_conditions).alias("change_type"),
        *[after[name].alias(name) for name in _LISTING_COLUMNS],
        before.tag_value.alias("old_tag_value"),
        after.tag_value.alias("tag_value"),
    ).filter("change_type IS NOT NULL")


class VolumeStore:
    """The inventory, tags and change feed in an output directory, as of the last committed load."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.records = KeyedTable(
            spark, f"{out_dir}/volume_records", _RECORD_SCHEMA, _RECORD_KEY
        )
        self._spark, self._out_dir = spark, out_dir
        self._feed = GrowingTable(spark, f"{out_dir}/volume_changes", _CHANGE_SCHEMA)

    def inventory(self) -> DataFrame:
        """Return the current inventory, with one row per volume."""
        return (
            self.records.read()
            .filter("record_kind = 'volume'")
            .select("volume_id", *_LISTING_COLUMNS)
        )

    def tags(self) -> DataFrame:
        """Return the current tags, with one row per volume, namespace and key."""
        return (
            self.records.read()
            .filter("record_kind = 'tag'")
            .select(*TAG_KEY, "tag_value")
        )

    def feed(self, first_load: int = 1) -> DataFrame:
        """Return the change feed from ``first_load`` through the last committed load."""
        return self._feed.read_parts(numbered_part_name(first_load), self._last_load())

    def load(
        self, data_dir: str, kinds: Sequence[str], landed_before: datetime | None = None
    ) -> None:
        """Ingest new files from ``data_dir``. A new store is seeded from ``storage_volumes``."""
        files = read_landed_kinds(
            self._spark, data_dir, F.col("kind").isin(LISTINGS, REQUESTS)
        )
        should_load = F.col("kind").isin(*kinds)
        if landed_before:
            should_load &= F.col("landed_at") < instant(landed_before)
        ledger_path = f"{self._out_dir}/loaded_volume_files"
        write_batch = partial(self._apply, data_dir)
        load_new_files(ledger_path, files, self._last_load(), write_batch, should_load)

    def _apply(self, data_dir: str, part: str, files: DataFrame) -> None:
        volumes = load(self._spark, data_dir, "storage_volumes")
        setup_tasks = [
            partial(
                staged, parse_volume_items(files.filter(F.col("kind") == LISTINGS))
            ),
            partial(
                staged, parse_tag_requests(files.filter(F.col("kind") == REQUESTS))
            ),
        ]
        if not self.records.exists():
            path = table_path(data_dir, "storage_volumes")
            n_bytes = FileSystem(self._spark, path).total_bytes(path)
            setup_tasks.append(
                partial(self.records.create, _initial_records(volumes), n_bytes)
            )
        items, requests, *_ = run_concurrently(self._spark, setup_tasks)

        def write_change_feed() -> DataFrame:
            incoming_records = volume_records(items).union(
                tag_records(requests, volumes)
            )
            revisions = staged(self.records.revisions(incoming_records))
            self._feed.add(part, build_change_feed(revisions, int(part)))
            return revisions

        def write_quarantine(table_name: str, parsed: DataFrame) -> None:
            GrowingTable(self._spark, f"{self._out_dir}/{table_name}").add(
                part, quarantine_rows(parsed)
            )

        write_tasks = [
            write_change_feed,
            partial(write_quarantine, "rejected_volume_listings", items),
            partial(write_quarantine, "rejected_tag_requests", requests),
        ]
        revisions, *_ = run_concurrently(self._spark, write_tasks)
        self.records.apply(revisions, load=part)

    def _last_load(self) -> str:
        return self.records.buckets.note("load") or numbered_part_name(0)


def _initial_records(volumes: DataFrame) -> DataFrame:
    inventory = volumes.select(*VOLUME_COLUMNS, "listed_at", "space_info.*")
    tags = volumes.select("volume_id", F.inline("tag_list"))
    return _to_records(inventory, "volume", at="listed_at").union(
        _to_records(tags, "tag")
    )


def _to_records(df: DataFrame, kind: str, **version_columns: str) -> DataFrame:
    """Convert rows to records versioned by the given columns. Omitted version fields sort first."""
    fields = StructType.fromDDL(_VERSION_TYPE).names
    version = F.struct(
        *[F.expr(version_columns.get(field, "NULL")) for field in fields]
    ).cast(_VERSION_TYPE)
    is_deleted = is_true(version.is_removal)
    metadata_columns = {
        "record_kind": F.lit(kind),
        "version": version,
        "is_deleted": is_deleted,
    }
    return df.withColumns(metadata_columns).to(StructType.fromDDL(_RECORD_SCHEMA))


def volume_inventory_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the arrays' new volume listings into ``volume_records`` and return the inventory.

    The first run is seeded from ``storage_volumes``. Appends to ``rejected_volume_listings``.
    """
    store = VolumeStore(spark, output_dir(spark, out_dir))
    store.load(data_dir, [LISTINGS])
    return store.inventory()


def volume_tag_apply(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply new bulk tag requests (set and remove) to ``volume_records`` and return the tags.

    The first run seeds the tags from ``storage_volumes``. Appends to ``rejected_tag_requests``.
    """
    store = VolumeStore(spark, output_dir(spark, out_dir))
    store.load(data_dir, [REQUESTS])
    return store.tags()


def volume_change_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cut_at: Sequence[datetime] = (),
) -> DataFrame:
    """Load new volume listings and tag requests, and return the change feed for all loads.

    ``cut_at`` splits a backlog into several loads by landing time, for a finer-grained feed. Loads
    are numbered sequentially and append their inserts, updates and deletes to ``volume_changes``.
    """
    store = VolumeStore(spark, output_dir(spark, out_dir))
    for landed_before in [*sorted(cut_at), None]:
        store.load(data_dir, [LISTINGS, REQUESTS], landed_before)
    return store.feed()
