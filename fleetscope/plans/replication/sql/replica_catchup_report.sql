WITH listed AS (SELECT full_name, unnest(replicas) AS r FROM fleet_servers),
rates AS (
    SELECT instance_id, database_name, counter_name, ts,
           (cntr_value - lag(cntr_value) OVER w)
               / ((epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6) / 1024 AS kb
    FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM perf_counters)
    WINDOW w AS (PARTITION BY instance_id, database_name, counter_name ORDER BY ts)
    QUALIFY kb IS NOT NULL
)
SELECT s.instance_id, s.ts, s.replica_id, s.group_database_id, full_name AS replica_server,
       s.database_name, log_send_queue_size, redo_queue_size,
       CASE WHEN is_primary_replica THEN round(flushed.kb, 2) END AS log_kb_per_sec,
       received.kb AS send_kb_per_sec, redone.kb AS redo_kb_per_sec,
       CASE WHEN is_local THEN round(log_send_queue_size / coalesce(nullif(received.kb, 0), 1), 2)
       END AS send_latency_sec,
       CASE WHEN is_local THEN round(redo_queue_size / coalesce(nullif(redone.kb, 0), 1), 2)
       END AS redo_latency_sec,
       (send_latency_sec IS NOT NULL AND received.kb = 0)
           OR (redo_latency_sec IS NOT NULL AND redone.kb = 0) AS stalled
FROM (SELECT DISTINCT * FROM replica_states) s
JOIN rates flushed USING (instance_id, database_name, ts)
JOIN rates received USING (instance_id, database_name, ts)
JOIN rates redone USING (instance_id, database_name, ts)
JOIN listed ON r.group_id = s.group_id AND r.replica_id = s.replica_id
WHERE flushed.counter_name = 'Log Bytes Flushed/sec'
  AND received.counter_name = 'Log Bytes Received/sec'
  AND redone.counter_name = 'Redone Bytes/sec'
