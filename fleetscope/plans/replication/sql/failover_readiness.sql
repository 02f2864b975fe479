WITH recent AS (
    SELECT DISTINCT * FROM replica_states
    WHERE ts > TIMESTAMPTZ '2024-03-31 23:55:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
),
hosted AS (SELECT instance_id, full_name, unnest(replicas, recursive := true) FROM fleet_servers),
polls AS (
    SELECT group_id, instance_id, ts FROM recent JOIN hosted USING (group_id, instance_id)
    WHERE replica_role = 'PRIMARY'
    QUALIFY row_number() OVER (PARTITION BY group_id ORDER BY ts DESC, instance_id DESC) = 1
),
judged AS (
    SELECT r.*, r.sync_state = 'SYNCHRONIZED' AND NOT EXISTS (
        SELECT 1 FROM recent own
        WHERE own.is_local AND own.ts >= r.ts AND own.sync_state IS DISTINCT FROM 'SYNCHRONIZED'
          AND own.group_id = r.group_id AND own.replica_id = r.replica_id
          AND own.group_database_id = r.group_database_id
    ) AS is_ready
    FROM recent r JOIN polls USING (group_id, instance_id, ts) WHERE NOT r.is_local
),
reports AS (
    SELECT group_id, replica_id, max(ts) AS reported_at, count(*) FILTER (is_ready) AS n_ready,
           sum(log_send_queue_size)::BIGINT AS unsent, count(log_send_queue_size) AS n_unsent,
           sum(redo_queue_size)::BIGINT AS redo, count(redo_queue_size) AS n_redo
    FROM judged GROUP BY ALL
),
sizes AS (SELECT group_id, count(DISTINCT group_database_id) AS n_databases FROM recent GROUP BY ALL)
SELECT full_name AS replica_server, group_name, group_id, replica_id, reported_at, n_databases,
       n_databases - coalesce(n_ready, 0) AS n_behind,
       if(n_unsent = n_databases, unsent, NULL) AS unsent_kb,
       if(n_redo = n_databases, redo, NULL) AS redo_kb,
       CASE WHEN n_ready = n_databases AND availability_mode = 'SYNCHRONOUS_COMMIT'
                THEN if(failover_mode = 'AUTOMATIC', 'automatic', 'manual')
            WHEN reported_at IS NOT NULL THEN 'forced' ELSE 'unknown' END AS failover
FROM hosted LEFT JOIN sizes USING (group_id) LEFT JOIN reports USING (group_id, replica_id)
WHERE replica_role = 'SECONDARY'
