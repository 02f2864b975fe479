SELECT instance_id, database_name, max(finish_time) FILTER (backup_type = 'D') AS last_full,
       max(finish_time) FILTER (backup_type = 'I') AS last_diff,
       max(finish_time) FILTER (backup_type = 'L') AS last_log, count(DISTINCT backup_id) AS n_backups
FROM backup_history GROUP BY ALL
