WITH limits AS (
    SELECT b.*, TIMESTAMPTZ '2024-04-01 00:00:00+00' - to_hours(cleanup_hours) AS retention, (
        SELECT max(h.start_time) FROM backup_history h
        WHERE h.instance_id = b.instance_id AND h.database_name = b.database_name AND NOT h.is_damaged
          AND (h.backup_type IN ('D', 'I') OR h.base_lsn < c.differential_base_lsn)) AS anchor
    FROM (SELECT DISTINCT * FROM backup_history) b
    JOIN db_catalog c USING (instance_id, database_name) JOIN fleet_servers USING (instance_id)
    WHERE backup_type IN ('D', 'I', 'L')
)
SELECT backup_id, instance_id, database_name, backup_type,
       CASE WHEN backup_type <> 'L' THEN retention
            WHEN retention IS NOT NULL AND anchor IS NOT NULL THEN least(retention, anchor)
       END AS cutoff,
       coalesce(finish_time < cutoff, false) AS is_expired
FROM limits
