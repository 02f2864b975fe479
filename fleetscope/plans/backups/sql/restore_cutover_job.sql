WITH RECURSIVE usable AS (
    SELECT DISTINCT * FROM backup_history
    WHERE NOT is_damaged AND file_path IS NOT NULL AND finish_time IS NOT NULL
      AND first_lsn IS NOT NULL AND last_lsn IS NOT NULL
),
fulls AS (
    SELECT instance_id, database_name, checkpoint_lsn AS base_lsn, last_lsn AS full_lsn FROM usable
    WHERE backup_type = 'D' AND finish_time <= TIMESTAMPTZ '2024-03-29 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY instance_id, database_name
                               ORDER BY finish_time DESC, backup_id DESC) = 1
),
starts AS (
    SELECT instance_id, database_name,
           coalesce(last(last_lsn ORDER BY finish_time, backup_id)
                        FILTER (finish_time <= TIMESTAMPTZ '2024-03-29 00:00:00+00'),
                    any_value(full_lsn)) AS restored,
           last({'id': backup_id, 'path': file_path, 'lsn': last_lsn}
                ORDER BY finish_time, backup_id) AS newest
    FROM fulls LEFT JOIN (FROM usable WHERE backup_type = 'I')
        USING (instance_id, database_name, base_lsn)
    GROUP BY instance_id, database_name
),
logs AS (
    SELECT *, row_number() OVER (PARTITION BY instance_id, database_name
                                 ORDER BY first_lsn, last_lsn, backup_id) AS log_no
    FROM usable WHERE backup_type = 'L'
),
walk AS (
    SELECT instance_id, database_name, 0::BIGINT AS seen,
           if(newest.lsn > restored, 'restore', 'skip') AS action,
           if(newest.lsn > restored, 1, 0) AS n_steps, newest.id AS id, 'I' AS kind,
           newest.path AS path, greatest(restored, newest.lsn) AS lsn
    FROM starts
    UNION ALL
    SELECT instance_id, database_name, log_no,
           CASE WHEN last_lsn <= lsn THEN 'skip' WHEN first_lsn > lsn THEN 'stop' ELSE 'restore' END,
           n_steps + if(last_lsn > lsn AND first_lsn <= lsn, 1, 0), backup_id, backup_type, file_path,
           if(last_lsn > lsn AND first_lsn <= lsn, last_lsn, lsn)
    FROM walk JOIN logs USING (instance_id, database_name)
    WHERE log_no = seen + 1 AND action <> 'stop'
)
SELECT instance_id, database_name, n_steps AS step_no, action AS restore_action, id AS backup_id,
       kind AS backup_type, path AS file_path, lsn AS position_lsn
FROM walk WHERE action = 'restore'
UNION ALL
SELECT instance_id, database_name, max(n_steps) + 1,
       if(bool_or(action = 'stop'), 'blocked', 'recover'), NULL, NULL, NULL, max(lsn)
FROM walk GROUP BY instance_id, database_name
