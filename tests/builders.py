"""Helpers for building small test tables and collecting results as Python values."""

import io
import json
import re
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetscope.defaults import AS_OF, CPU_METRIC
from fleetscope.sources.store import GrowingTable, VersionedTable
from fleetscope.sources.tables import SCHEMAS

_DEFAULT_DATABASE = {"instance_id": 1, "database_name": "app"}

# Default column values per table, which tests can override; all other columns are null.
_ROW_DEFAULTS = {
    "fleet_servers": {
        "instance_id": 1,
        "full_name": "host",
        "major_version": 15,
        "edition": 3,
    },
    "server_captures": {"capture_id": 1, "instance_id": 1, "captured_at": AS_OF},
    "db_catalog": {
        **_DEFAULT_DATABASE,
        "state_desc": "ONLINE",
        "user_access": "MULTI_USER",
        "recovery_model": "FULL",
        "is_accessible": True,
        **dict.fromkeys(
            ["is_system", "is_snapshot", "in_standby", "is_read_only"], False
        ),
        "log_lsn": 1,
        "differential_base_lsn": 1,
    },
    "db_objects": {
        **_DEFAULT_DATABASE,
        "object_id": 1,
        "schema_name": "dbo",
        "object_name": "orders",
        "object_type": "U",
        "is_shipped": False,
    },
    "replica_states": {
        **_DEFAULT_DATABASE,
        "group_id": "g",
        "replica_id": "r",
        "group_database_id": "d",
        "is_local": True,
        "is_primary_replica": False,
    },
    "perf_counters": {**_DEFAULT_DATABASE, "counter_name": "Redone Bytes/sec"},
    "metric_samples": {
        "instance_id": 1,
        "metric": CPU_METRIC,
        "label_map": {"sql_instance": "a"},
    },
    "command_log": {
        **_DEFAULT_DATABASE,
        "command": "work",
        "command_type": "ALTER_INDEX",
        "start_time": AS_OF,
    },
    "backup_history": {
        **_DEFAULT_DATABASE,
        "start_time": AS_OF,
        "is_damaged": False,
        "file_path": "f.bak",
    },
    "storage_volumes": {
        "array_name": "array",
        "volume_name": "data",
        "listed_at": AS_OF,
    },
    "storage_perf": {
        "resource_id": "v",
        "array_name": "array",
        "kind": "volume",
        "resource_name": "v",
    },
    "landed_files": {"origin": "origin", "landed_at": AS_OF},
    "db_filegroups": {**_DEFAULT_DATABASE, "filegroup_type": "FG"},
    "check_policies": {"instance_id": 1},
}

INDEX_FLAGS = [
    "is_disabled",
    "is_hypothetical",
    "on_read_only_filegroup",
    "has_legacy_lob",
    "has_new_lob",
    "has_filestream",
    "has_columnstore",
    "is_paused",
]


def at(**offset: float) -> datetime:
    """Return the default as-of time, offset by the given ``timedelta`` arguments."""
    return AS_OF + timedelta(**offset)


def sample(
    seconds: float, value: float | None, delay: float = 0, **fields: object
) -> dict:
    """Build a metric sample at ``seconds`` past the as-of time, received ``delay`` seconds later."""
    timestamps = {"ts": at(seconds=seconds), "received_at": at(seconds=seconds + delay)}
    return {**timestamps, "sample_value": value, **fields}


def reading(seconds: float, value: int, delay: float = 0, **fields: object) -> dict:
    """Build a counter reading, with timestamps set as in ``sample``."""
    timestamps = {"ts": at(seconds=seconds), "received_at": at(seconds=seconds + delay)}
    return {**timestamps, "cntr_value": value, **fields}


def index(index_id: int = 1, **fields: object) -> dict:
    """Build a row for a standard nonclustered index."""
    defaults = {
        "index_name": f"ix{index_id}",
        "index_type": 2,
        "allow_page_locks": True,
    }
    return {
        "index_id": index_id,
        **defaults,
        **dict.fromkeys(INDEX_FLAGS, False),
        **fields,
    }


def leaf_stats(
    index_id: int, fragmentation: float | None, pages: int = 1000, partition: int = 1
) -> dict:
    """Build the leaf-level statistics row for an index partition."""
    return {
        "index_id": index_id,
        "partition_number": partition,
        "alloc_unit_type": "IN_ROW_DATA",
        "index_level": 0,
        "page_count": pages,
        "fragmentation": fragmentation,
    }


def files(kind: str, *bodies: object, first_id: int = 1) -> list[dict]:
    """Build rows for files that landed one minute apart. Dict bodies are serialized as JSON."""
    return [
        {
            "landing_id": landing_id,
            "kind": kind,
            "landed_at": at(minutes=landing_id),
            "body": json.dumps(body) if isinstance(body, dict) else body,
        }
        for landing_id, body in enumerate(bodies, first_id)
    ]


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows of one of the fleet's tables as a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    rows_with_defaults = [{**_ROW_DEFAULTS[table], **row} for row in rows]
    parquet.write_table(
        pa.Table.from_pylist(rows_with_defaults, _arrow_schema(table)), path
    )


def write_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write all fleet tables to ``data_dir``. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as sorted tuples, or as scalars for a single column."""
    table = (
        df.select(*columns).toArrow().sort_by([(name, "ascending") for name in columns])
    )
    column_values = [column.to_pylist() for column in table.columns]
    return column_values[0] if len(column_values) == 1 else list(zip(*column_values))


def shuffle_keys(df: DataFrame) -> set[tuple[str, ...]]:
    """Return the key columns of each hash-partitioned shuffle in the physical plan."""
    with redirect_stdout(io.StringIO()) as plan:
        df.explain()
    shuffles = re.findall(r"Exchange hashpartitioning(.*)", plan.getvalue())
    return {tuple(re.findall(r"(\w+)#\d+", shuffle)) for shuffle in shuffles}


def count_nonempty_partitions(df: DataFrame) -> int:
    """Count the partitions that contain at least one row."""
    return len(
        set(df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist())
    )


def read_versioned_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Read a table that a job overwrites on each run."""
    return VersionedTable(spark, f"{out_dir}/{table}").read()


def read_growing_table(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """Read a table that a job appends to on each run."""
    return GrowingTable(spark, f"{out_dir}/{table}").read()


@cache
def _arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
