"""The fleet's source tables and their declared schemas.

Each table is stored in the data folder as ``<name>.parquet``, either a file or a folder of files.
"""

from pyspark.sql import DataFrame, SparkSession

DATABASE_KEY = ["instance_id", "database_name"]
PAGE_KB = 8

SCHEMAS = {
    "fleet_servers": """
        instance_id bigint, full_name string, major_version int, edition int,
        install_date timestamp, cluster_name string,
        replicas array<struct<
            group_id: string, group_name: string, replica_id: string, replica_role: string,
            availability_mode: string, failover_mode: string, endpoint_url: string,
            session_timeout: int>>,
        settings array<struct<
            name: string, configured_value: string, running_value: string,
            recommended_value: string>>,
        declared map<string, string>,
        members array<struct<kind: string, name: string>>,
        trace_flags string,
        agent_jobs array<struct<
            name: string, enabled: boolean, last_run_outcome: string, last_run_date: timestamp>>,
        database_selector string, group_selector string, index_selector string,
        backup_dirs array<string>, mirror_dirs array<string>, backup_files int, cleanup_hours int
    """,
    "server_captures": """
        capture_id bigint, instance_id bigint, captured_at timestamp, ms_ticks bigint,
        cpu_count bigint, total_physical_memory_kb bigint, available_physical_memory_kb bigint,
        high_memory_signal boolean, low_memory_signal boolean, memory_state string,
        memory_clerks array<struct<
            clerk_id: int, clerk_type: string, pages_kb: bigint,
            virtual_memory_committed_kb: bigint, shared_memory_committed_kb: bigint,
            awe_allocated_kb: bigint>>,
        buffer_pages array<struct<database_name: string, file_id: int>>,
        file_stats array<struct<
            database_name: string, file_id: int, num_of_reads: bigint, num_of_writes: bigint,
            num_of_bytes_read: bigint, num_of_bytes_written: bigint, io_stall_read_ms: bigint,
            io_stall_write_ms: bigint, io_stall: bigint>>,
        ring_buffer array<struct<ring_buffer_type: string, ticks: bigint, record: string>>,
        sessions array<struct<session_id: int, host_name: string>>,
        connections array<struct<session_id: int, auth_scheme: string>>
    """,
    "db_catalog": """
        instance_id bigint, database_name string, state_desc string, user_access string,
        recovery_model string, is_system boolean, is_snapshot boolean, is_accessible boolean,
        in_standby boolean, is_read_only boolean, group_name string, replica_role string,
        is_preferred_replica boolean, log_shipping_role string, log_lsn decimal(25, 0),
        differential_base_lsn decimal(25, 0), log_mb_since_backup double,
        last_log_backup timestamp,
        db_files array<struct<
            file_id: int, file_type: int, physical_name: string, size_pages: bigint,
            used_pages: bigint, allocated_pages: bigint, modified_pages: bigint>>
    """,
    "db_objects": """
        instance_id bigint, database_name string, object_id bigint, schema_name string,
        object_name string, object_type string, is_shipped boolean, is_memory_optimized boolean,
        index_list array<struct<
            index_id: int, index_name: string, index_type: int, is_disabled: boolean,
            is_hypothetical: boolean, allow_page_locks: boolean, on_read_only_filegroup: boolean,
            has_legacy_lob: boolean, has_new_lob: boolean, has_filestream: boolean,
            has_columnstore: boolean, is_paused: boolean>>,
        physical_stats array<struct<
            index_id: int, partition_number: int, alloc_unit_type: string, index_level: int,
            page_count: bigint, fragmentation: double>>,
        stats_list array<struct<
            stats_id: int, stats_name: string, is_incremental: boolean, row_count: bigint,
            modification_counter: bigint>>,
        partition_stats array<struct<
            stats_id: int, partition_number: int, row_count: bigint,
            modification_counter: bigint>>
    """,
    "replica_states": """
        instance_id bigint, ts timestamp, group_id string, replica_id string,
        group_database_id string, database_name string, is_local boolean,
        is_primary_replica boolean, is_commit_participant boolean, sync_state string,
        sync_health string, last_sent_time timestamp, last_received_time timestamp,
        last_hardened_time timestamp, last_redone_time timestamp, last_commit_time timestamp,
        last_commit_lsn decimal(25, 0), log_send_queue_size bigint, log_send_rate bigint,
        redo_queue_size bigint, redo_rate bigint, received_at timestamp
    """,
    "perf_counters": """
        instance_id bigint, database_name string, counter_name string, ts timestamp,
        cntr_value bigint, received_at timestamp
    """,
    "metric_samples": """
        instance_id bigint, metric string, label_map map<string, string>, ts timestamp,
        sample_value double, received_at timestamp
    """,
    "command_log": """
        instance_id bigint, command_id bigint, record_type string, database_name string,
        schema_name string, object_name string, object_type string, index_name string,
        index_type int, statistics_name string, partition_number int, extended_info string,
        command string, command_type string, start_time timestamp, end_time timestamp,
        error_number int, error_message string
    """,
    "backup_history": """
        backup_id bigint, instance_id bigint, database_name string, backup_type string,
        start_time timestamp, finish_time timestamp, first_lsn decimal(25, 0),
        last_lsn decimal(25, 0), checkpoint_lsn decimal(25, 0), base_lsn decimal(25, 0),
        is_damaged boolean, is_snapshot boolean, size_bytes bigint, file_path string,
        media_description string
    """,
    "storage_volumes": """
        volume_id string, array_name string, volume_name string, listed_at timestamp,
        space_info struct<total_physical: bigint, data_reduction: double>,
        tag_list array<struct<namespace: string, tag_key: string, tag_value: string>>
    """,
    "storage_perf": """
        resource_id string, array_name string, kind string, resource_name string, ts timestamp,
        reads_per_sec bigint, writes_per_sec bigint, bytes_per_read bigint,
        bytes_per_write bigint, read_bytes_per_sec bigint, write_bytes_per_sec bigint,
        usec_per_read_op bigint, usec_per_write_op bigint
    """,
    "landed_files": """
        landing_id bigint, kind string, origin string, landed_at timestamp, body string
    """,
    "db_filegroups": """
        filegroup_id bigint, instance_id bigint, database_name string, filegroup_name string,
        filegroup_type string, is_read_only boolean
    """,
    "check_policies": "instance_id bigint, filegroup_selector string, object_selector string",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table within the data folder."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the fleet's tables with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))
