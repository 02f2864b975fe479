"""Default values for job parameters."""

from datetime import UTC, datetime

# Jobs never read the wall clock, which keeps reruns deterministic. Scheduled runs pass
# their own ``as_of``.
AS_OF = datetime(2024, 4, 1, tzinfo=UTC)

# Collector metric names used for charts and forecasts.
CPU_METRIC = "sqlserver_cpu_sqlserver_process_cpu"
WAIT_METRICS = (
    "sqlserver_waitstats_signal_wait_time_ms",
    "sqlserver_waitstats_resource_wait_time_ms",
)
IO_METRICS = ("sqlserver_database_io_read_bytes", "sqlserver_database_io_write_bytes")
