"""Parsing and analysis of plain-text process listings and error logs collected from hosts."""

import operator
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.defaults import AS_OF
from fleetscope.functions.times import instant
from fleetscope.operators.ordered import Groups, row_number
from fleetscope.operators.ranking import top_k
from fleetscope.sources.landed import (
    accepted,
    read_landed_files,
    latest_per_origin,
    quarantine_rows,
    flag_problems,
    text_lines,
)
from fleetscope.sources.store import publish
from fleetscope.sources.workspace import checkpointed
from fleetscope.validation import require, within

# user, pid, cpu and memory, then six more fields, then the command.
_PROCESS_LINE_PATTERN = (
    r"\A[^ \t]+[ \t]+\d{1,18}(?:[ \t]+\d+(?:\.\d+)?){2}(?:[ \t]+[^ \t]+){6}[ \t]+[^ \t]"
)
_N_PROCESS_FIELDS = 11
_RANKING_METRICS = ["cpu", "memory"]

_LOG_ENTRY_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3} "
_ENTRIES_PER_LOG = 1000
_LOG_TIME_LENGTH = len("2024-03-01 09:30:00.000")


def extract_process_lines(listings: DataFrame) -> DataFrame:
    """Split each host's latest non-empty process listing into lines and flag malformed ones."""
    lines = text_lines(latest_per_origin(listings.filter("body != ''")))
    trimmed = lines.withColumn("line", F.btrim("line", F.lit(" \t\r"))).filter(
        "line != ''"
    )
    return flag_problems(
        trimmed,
        {"not a process": ~F.col("line").rlike(_PROCESS_LINE_PATTERN)},
        F.col("line"),
    )


def parse_processes(lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed process records, tagged with their host."""
    fields = F.split("line", r"[ \t]+", _N_PROCESS_FIELDS)
    return accepted(lines).select(
        F.col("origin").alias("host"),
        "line_no",
        fields[1].cast("bigint").alias("pid"),
        fields[0].alias("user_name"),
        fields[2].cast("double").alias("cpu"),
        fields[3].cast("double").alias("memory"),
        fields[_N_PROCESS_FIELDS - 1].alias("command"),
    )


def rank_top_processes(processes: DataFrame, k: int = 10) -> DataFrame:
    """Return each host's top ``k`` processes by CPU and by memory, with fleet-wide ranks."""
    metrics = [
        F.struct(F.lit(m).alias("ranked_by"), F.col(m).alias("usage"))
        for m in _RANKING_METRICS
    ]
    unpivoted = processes.select("*", F.inline(F.array(*metrics)))
    host_rank_order = [F.desc("usage"), "pid", "line_no"]
    top_per_host = top_k(
        unpivoted, ["ranked_by", "host"], host_rank_order, k, "host_rank"
    )
    return (
        Groups.measure(unpivoted, ["ranked_by"])
        .scan(
            top_per_host,
            [F.desc("usage"), "host", "host_rank"],
            fleet_rank=row_number(),
        )
        .select(
            "ranked_by",
            "host",
            "host_rank",
            "fleet_rank",
            "pid",
            "user_name",
            "cpu",
            "memory",
            "command",
        )
    )


def parse_log_entries(logs: DataFrame) -> DataFrame:
    """Parse lines that start with a valid UTC timestamp, dropping others such as continuations."""
    timestamp = F.concat(F.substring("line", 1, _LOG_TIME_LENGTH), F.lit("Z")).try_cast(
        "timestamp"
    )
    return (
        text_lines(logs)
        .filter(F.col("line").rlike(_LOG_ENTRY_PATTERN) & timestamp.isNotNull())
        .select(
            "landing_id",
            "line_no",
            F.col("origin").alias("host"),
            timestamp.alias("ts"),
            F.substr("line", F.lit(_LOG_TIME_LENGTH + 2)).alias("message"),
        )
    )


def search_logs(logs: DataFrame, terms: Sequence[str], after: datetime) -> DataFrame:
    """Return entries later than ``after`` that contain any of ``terms``, ignoring case.

    Matches are ranked per host, newest first.
    """
    require({"terms must be a non-empty list": terms and not isinstance(terms, str)})
    term_filters = [F.lower("message").contains(F.lower(F.lit(term))) for term in terms]
    matches = parse_log_entries(logs).filter(
        (F.col("ts") > instant(after)) & reduce(operator.or_, term_filters)
    )
    # Estimate entries per host from its file count to avoid reading file bodies twice.
    host_groups = Groups.measure(
        logs.withColumnRenamed("origin", "host"), ["host"], _ENTRIES_PER_LOG
    )
    return host_groups.scan(
        matches, [F.desc("ts"), "landing_id", "line_no"], recency_rank=row_number()
    )


def fleet_top_processes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Find the processes that use the most CPU and memory on each host and across the fleet.

    Writes all parsed rows to ``processes`` and malformed lines to ``rejected_process_lines``.
    """
    require(within("k", k, 1))
    lines = checkpointed(
        extract_process_lines(read_landed_files(spark, data_dir, "process_text"))
    )
    processes = parse_processes(lines)
    published_processes, _ = publish(
        out_dir, processes=processes, rejected_process_lines=quarantine_rows(lines)
    )
    return rank_top_processes(published_processes, k)


def log_search(
    spark: SparkSession,
    data_dir: str,
    terms: Sequence[str] = ("master", "tempdb"),
    as_of: datetime = AS_OF,
    lookback: timedelta = timedelta(days=7),
) -> DataFrame:
    """Search the fleet's recent logs for any of ``terms``, ranking matches newest first."""
    return search_logs(
        read_landed_files(spark, data_dir, "log_text"), terms, as_of - lookback
    )
