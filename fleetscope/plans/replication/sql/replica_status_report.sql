WITH listed AS (SELECT full_name, unnest(replicas) AS r FROM fleet_servers)
SELECT s.instance_id, s.ts, s.replica_id, s.group_database_id, full_name AS replica_server,
       s.database_name, r.availability_mode, r.failover_mode, r.endpoint_url, r.session_timeout,
       is_local, is_primary_replica, is_commit_participant, sync_state, sync_health,
       last_sent_time, last_received_time, last_hardened_time, last_redone_time, last_commit_time,
       last_commit_lsn, log_send_queue_size, log_send_rate, redo_queue_size, redo_rate
FROM (SELECT DISTINCT * FROM replica_states) s
JOIN listed ON r.group_id = s.group_id AND r.replica_id = s.replica_id
