WITH polls AS (
    SELECT *, sync_state IS NOT DISTINCT FROM 'NOT SYNCHRONIZING' AS down,
           row_number() OVER w AS n, lead(ts) OVER w AS next_ts,
           lead(log_send_queue_size) OVER w AS next_queue
    FROM (SELECT DISTINCT * FROM replica_states)
    WINDOW w AS (PARTITION BY instance_id, replica_id, group_database_id ORDER BY ts)
),
runs AS (
    SELECT *, n - row_number() OVER (
        PARTITION BY instance_id, replica_id, group_database_id ORDER BY ts) AS run
    FROM polls WHERE down
)
SELECT instance_id, replica_id, group_database_id, min(ts) AS started_at, max(ts) AS last_down_at,
       count(*) AS n_polls, last(next_ts ORDER BY ts) AS recovered_at,
       last(next_queue ORDER BY ts) AS backlog_kb,
       (epoch_us(last(next_ts ORDER BY ts)) - epoch_us(min(ts))) / 1e6 AS outage_sec
FROM runs
GROUP BY instance_id, replica_id, group_database_id, run
