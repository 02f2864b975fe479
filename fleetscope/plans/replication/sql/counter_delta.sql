WITH changes AS (
    SELECT instance_id, database_name, counter_name, ts,
           cntr_value - lag(cntr_value) OVER w AS delta_bytes,
           (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS elapsed_sec
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM perf_counters)
    WINDOW w AS (PARTITION BY instance_id, database_name, counter_name ORDER BY ts)
)
SELECT *, delta_bytes / elapsed_sec AS bytes_per_sec, bytes_per_sec / 1024 AS kb_per_sec,
       bytes_per_sec / 1048576 AS mb_per_sec
FROM changes WHERE delta_bytes IS NOT NULL
