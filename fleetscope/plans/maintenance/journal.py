"""Persist maintenance plans and log their commands. This module never executes a command."""

import hashlib
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetscope.functions.times import as_utc, instant
from fleetscope.sources.folders import FileSystem, files_version
from fleetscope.sources.store import GrowingTable
from fleetscope.sources.tables import SCHEMAS, table_path
from fleetscope.sources.workspace import output_dir

_PLANNING_TABLES = [
    "fleet_servers",
    "check_policies",
    "db_catalog",
    "db_filegroups",
    "db_objects",
    "backup_history",
    "command_log",
]


@dataclass(frozen=True)
class Journal:
    """The persisted step outputs of one planning run.

    The run ID is derived from the job, as-of time, options and input file version. Each step is
    written once per run ID, so rerunning after an interruption skips the completed steps, while
    changed input produces a new plan.
    """

    spark: SparkSession
    out_dir: str
    job: str
    as_of: datetime
    run_id: str

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        out_dir: str | None,
        job: str,
        as_of: datetime,
        data_dir: str,
        *options: object,
    ) -> "Journal":
        """Open the journal for a new or existing run with these options."""
        input_paths = [table_path(data_dir, table) for table in _PLANNING_TABLES]
        version = files_version(
            spark, [*filter(FileSystem(spark, data_dir).exists, input_paths)]
        )
        digest = hashlib.sha256(
            repr((as_utc(as_of), version, options)).encode()
        ).hexdigest()[:12]
        run_id = f"{as_utc(as_of):%Y%m%dT%H%M%S}-{job}-{digest}"
        return cls(spark, output_dir(spark, out_dir), job, as_of, run_id)

    def keep(self, table: str, df: DataFrame) -> DataFrame:
        """Idempotently append this run's rows to a table and return the stored rows."""
        target = GrowingTable(self.spark, f"{self.out_dir}/{table}")
        return target.add(
            self.run_id, df.withColumn("run_id", F.lit(self.run_id))
        ).drop("run_id")

    def record(self, plan: DataFrame) -> DataFrame:
        """Store the plan in ``<job>_plan`` and log each row's ``command`` in ``command_log``.

        Rows whose command could not be generated stay in the plan, with ``problem`` set.
        """
        is_name_missing = F.col("command_type").isNotNull() & F.col("command").isNull()
        problem = F.when(is_name_missing, "a name is missing from the catalog")
        stored = self.keep(f"{self.job}_plan", plan.withColumn("problem", problem))
        self.keep(
            "command_log", self._log_records(stored.filter("command IS NOT NULL"))
        )
        return stored

    def _log_records(self, plan: DataFrame) -> DataFrame:
        """Build a start and an end record per command. A null error number means "not executed"."""
        now = instant(self.as_of)
        records = (
            plan.withColumn("command_id", F.xxhash64(F.lit(self.run_id), *plan.columns))
            .withColumn("record_type", F.explode(F.lit(["start", "end"])))
            .withColumn("start_time", now)
            .withColumn("end_time", F.when(F.col("record_type") == "end", now))
        )
        return records.to(StructType.fromDDL(SCHEMAS["command_log"]))
