WITH listed AS (SELECT full_name, unnest(replicas) AS r FROM fleet_servers),
states AS (SELECT DISTINCT * FROM replica_states)
SELECT s.instance_id, s.ts, s.replica_id, s.group_database_id, p.replica_id AS primary_replica_id,
       full_name AS replica_server, s.database_name, p.last_commit_time AS primary_commit_time,
       s.last_commit_time AS secondary_commit_time,
       coalesce(epoch_us(p.last_commit_time) // 1000000 - epoch_us(s.last_commit_time) // 1000000, 0)
           AS secs_behind
FROM states s
JOIN states p USING (instance_id, ts, group_id, group_database_id)
JOIN listed ON r.group_id = s.group_id AND r.replica_id = s.replica_id
WHERE NOT s.is_local AND p.is_primary_replica
