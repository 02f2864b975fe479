WITH listed AS (SELECT instance_id, unnest(replicas, recursive := true) FROM fleet_servers),
pairs AS (
    SELECT DISTINCT p.instance_id AS primary_instance_id, s.instance_id AS secondary_instance_id
    FROM listed p JOIN listed s USING (group_id)
    WHERE p.replica_role = 'PRIMARY' AND s.replica_role = 'SECONDARY'
      AND p.instance_id <> s.instance_id
),
objects AS (
    SELECT instance_id, 'login' AS object_kind, lower(m.name) AS object_name
    FROM (SELECT instance_id, unnest(members) AS m FROM fleet_servers) WHERE m.kind = 'login'
    UNION
    SELECT instance_id, 'job', lower(j.name)
    FROM (SELECT instance_id, unnest(agent_jobs) AS j FROM fleet_servers)
),
sides AS (
    SELECT *, 'missing' AS side FROM pairs JOIN objects ON instance_id = primary_instance_id
    UNION ALL
    SELECT *, 'extra' FROM pairs JOIN objects ON instance_id = secondary_instance_id
)
SELECT primary_instance_id, secondary_instance_id, object_kind, object_name,
       CASE WHEN count(*) = 2 THEN 'both' ELSE min(side) END AS presence
FROM sides GROUP BY ALL
