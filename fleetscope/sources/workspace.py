"""The working folder, shared by all executors, for checkpoints and intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from urllib.parse import urlparse

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from fleetscope.sources.folders import FileSystem

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_MAX_CONCURRENT_STEPS = 16
_PARTITIONS_PER_TASK = 32


def shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else the session's checkpoint folder.

    Only a session without separate executors may have neither; it is given a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="fleetscope-")
    if urlparse(folder).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def output_dir(spark: SparkSession, out_dir: str | None = None) -> str:
    """Return a job's output folder: ``out_dir`` if given, else a new path in the shared folder."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{shared_dir(spark)}/run-{uuid.uuid4().hex}"
    )


def run_concurrently[T](
    spark: SparkSession, steps: Sequence[Callable[[], T]]
) -> list[T]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that they survive executor loss."""
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def per_core(rows: DataFrame) -> DataFrame:
    """Coalesce ``rows`` to one task per core, or more if each would get too many partitions.

    Intended for summaries and other tables far smaller than the data that the session's shuffle
    partition count was tuned for, where task and file overhead would otherwise dominate.
    """
    spark = rows.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_cores = spark.sparkContext.defaultParallelism
    return rows.coalesce(max(n_cores, n_partitions // _PARTITIONS_PER_TASK))


def staged_summary(rows: DataFrame) -> DataFrame:
    """Coalesce a small DataFrame with ``per_core``, then materialize it with ``staged``."""
    return staged(per_core(rows))


def staged(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table in the shared folder and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning, and has size statistics
    that let Spark choose a join strategy. It survives executor loss and is deleted when the driver
    process exits.
    """
    spark = rows.sparkSession
    staging_path = f"{shared_dir(spark)}/staged-{uuid.uuid4().hex}"
    rows.write.parquet(staging_path)
    FileSystem(spark, staging_path).remove_at_exit(staging_path)
    return spark.read.schema(rows.schema).parquet(staging_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse and unpersist on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
