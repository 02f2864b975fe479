WITH backups AS (
    SELECT instance_id, database_name, max(finish_time) FILTER (backup_type = 'D') AS last_full,
           max(finish_time) FILTER (backup_type IN ('D', 'I', 'L')) AS last_backup
    FROM backup_history WHERE NOT is_damaged AND finish_time <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
    GROUP BY ALL
),
commands AS (
    SELECT instance_id, database_name,
           max(start_time) FILTER (command_type = 'DBCC_CHECKDB' AND error_number = 0) AS checked,
           count(DISTINCT command_id) FILTER (error_number <> 0) AS n_failed
    FROM command_log GROUP BY ALL
)
SELECT instance_id, database_name, last_full, last_backup,
       CASE WHEN last_full IS NOT NULL
            THEN (epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(last_backup)) // 1000000
       END AS exposure_sec,
       checked AS last_good_check, coalesce(n_failed, 0) AS n_failed_commands
FROM db_catalog
LEFT JOIN backups USING (instance_id, database_name)
LEFT JOIN commands USING (instance_id, database_name)
WHERE database_name <> 'tempdb' AND NOT is_snapshot
