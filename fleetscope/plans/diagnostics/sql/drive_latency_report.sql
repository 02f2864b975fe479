WITH totals AS (
    SELECT capture_id, coalesce(left(physical_name, 2), '') AS drive, instance_id,
           sum(num_of_reads) AS r, sum(num_of_writes) AS w, sum(num_of_bytes_read) AS br,
           sum(num_of_bytes_written) AS bw, sum(io_stall_read_ms) AS sr,
           sum(io_stall_write_ms) AS sw, sum(io_stall) AS s
    FROM (SELECT capture_id, instance_id, unnest(file_stats, recursive := true) FROM server_captures)
    JOIN (SELECT instance_id, database_name, unnest(db_files, recursive := true) FROM db_catalog)
        USING (instance_id, database_name, file_id)
    GROUP BY ALL
)
SELECT capture_id, drive, instance_id,
       if(r = 0, 0, sr // nullif(r, 0))::BIGINT AS read_latency_ms,
       if(sw = 0, 0, sw // nullif(w, 0))::BIGINT AS write_latency_ms,
       if(r + w = 0, 0, s // nullif(r + w, 0))::BIGINT AS overall_latency_ms,
       if(r = 0, 0, br // nullif(r, 0))::BIGINT AS bytes_per_read,
       if(sw = 0, 0, bw // nullif(w, 0))::BIGINT AS bytes_per_write,
       if(r + w = 0, 0, (br + bw) // nullif(r + w, 0))::BIGINT AS bytes_per_transfer
FROM totals
