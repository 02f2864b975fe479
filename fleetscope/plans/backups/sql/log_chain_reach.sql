WITH RECURSIVE sound AS (
    SELECT DISTINCT * FROM backup_history
    WHERE NOT is_damaged AND finish_time IS NOT NULL AND first_lsn IS NOT NULL AND last_lsn IS NOT NULL
),
logs AS (SELECT * FROM sound WHERE backup_type = 'L'),
walk AS (
    SELECT backup_id, instance_id, database_name, last_lsn AS lsn FROM sound WHERE backup_type = 'D'
    UNION
    SELECT w.backup_id, w.instance_id, w.database_name, l.last_lsn
    FROM walk w JOIN logs l USING (instance_id, database_name)
    WHERE l.first_lsn <= w.lsn AND l.last_lsn > w.lsn
),
reach AS (SELECT backup_id, max(lsn) AS reach_lsn FROM walk GROUP BY ALL)
SELECT f.backup_id, f.instance_id, f.database_name, reach_lsn,
       count(*) FILTER (l.last_lsn > f.last_lsn AND l.last_lsn <= reach_lsn) AS n_logs,
       greatest(max(f.finish_time),
                max(l.finish_time) FILTER (l.last_lsn > f.last_lsn AND l.last_lsn <= reach_lsn))
           AS recoverable_until,
       coalesce(bool_or(l.last_lsn > reach_lsn), false) AS is_broken
FROM sound f JOIN reach USING (backup_id) LEFT JOIN logs l USING (instance_id, database_name)
GROUP BY ALL
