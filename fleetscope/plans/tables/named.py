"""Working tables materialized from a query and registered in the catalog."""

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.sources.catalog import get_or_create_database
from fleetscope.sources.tables import load
from fleetscope.sources.workspace import checkpointed, output_dir


class WorkingTable:
    """A new managed table. Creation fails if it exists, so pre-existing data is never truncated."""

    def __init__(self, name: str, rows: DataFrame):
        rows.write.saveAsTable(name, format="parquet", mode="errorifexists")
        self._name = name
        self._spark = rows.sparkSession

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self._spark.table(self._name)

    def append(self, rows: DataFrame) -> None:
        """Append rows, matching columns by name."""
        rows.select(self.read().columns).write.insertInto(self._name)

    def empty(self) -> None:
        """Truncate the table."""
        self._spark.sql("TRUNCATE TABLE IDENTIFIER(:name)", {"name": self._name})


def measure(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return a single row with ``row_count`` and ``max_<column>`` for each given column."""
    return rows.agg(
        F.count("*").alias("row_count"), *[F.max(c).alias(f"max_{c}") for c in columns]
    )


def table_materialize(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    name: str | None = None,
) -> DataFrame:
    """Create a table of volume samples, append the rest and truncate it, reporting stats per stage."""
    if name is None:
        name = f"{get_or_create_database(spark, output_dir(spark, out_dir))}.samples_{uuid.uuid4().hex[:8]}"
    perf = load(spark, data_dir, "storage_perf")
    table = WorkingTable(name, perf.filter("kind = 'volume'"))

    def capture_stats(stage: str) -> DataFrame:
        stats = measure(table.read(), ["ts", "reads_per_sec"])
        return checkpointed(stats.select(F.lit(stage).alias("stage"), "*"))

    stage_stats = [capture_stats("created")]
    table.append(perf.filter("kind != 'volume'"))
    stage_stats.append(capture_stats("appended"))
    table.empty()
    stage_stats.append(capture_stats("emptied"))
    return reduce(DataFrame.union, stage_stats)
