WITH sound AS (
    SELECT DISTINCT *, TIMESTAMPTZ '2024-03-31 12:00:00+00' AS target FROM backup_history
    WHERE NOT is_damaged AND file_path IS NOT NULL AND finish_time IS NOT NULL
      AND first_lsn IS NOT NULL AND last_lsn IS NOT NULL
),
fulls AS (
    SELECT * FROM sound WHERE backup_type = 'D' AND finish_time <= target
    QUALIFY row_number() OVER (
        PARTITION BY instance_id, database_name ORDER BY finish_time DESC, backup_id DESC) = 1
),
diffs AS (
    SELECT d.* FROM sound d JOIN fulls f USING (instance_id, database_name)
    WHERE d.backup_type = 'I' AND d.finish_time <= d.target AND d.base_lsn = f.checkpoint_lsn
    QUALIFY row_number() OVER (
        PARTITION BY instance_id, database_name ORDER BY d.finish_time DESC, d.backup_id DESC) = 1
),
logs AS (
    SELECT l.* FROM sound l
    JOIN fulls f USING (instance_id, database_name) LEFT JOIN diffs d USING (instance_id, database_name)
    WHERE l.backup_type = 'L' AND l.last_lsn > coalesce(d.last_lsn, f.last_lsn)
),
taken AS (
    SELECT *, 1 AS phase FROM fulls
    UNION ALL
    SELECT *, 2 FROM diffs
    UNION ALL
    SELECT *, 3 FROM logs l WHERE NOT EXISTS (
        SELECT 1 FROM logs e
        WHERE e.instance_id = l.instance_id AND e.database_name = l.database_name
          AND e.finish_time >= e.target
          AND (e.first_lsn, e.last_lsn, e.backup_id) < (l.first_lsn, l.last_lsn, l.backup_id))
),
steps AS (
    SELECT *, row_number() OVER w::INT AS step_no,
           phase = 3 AND first_lsn > lag(last_lsn) OVER w AS gap_before
    FROM taken
    WINDOW w AS (PARTITION BY instance_id, database_name ORDER BY phase, first_lsn, last_lsn, backup_id)
)
SELECT instance_id, database_name, step_no, backup_id, backup_type, file_path, gap_before,
       CASE WHEN bool_or(gap_before) OVER w THEN 'gap'
            WHEN arg_max(finish_time, step_no) OVER w >= target THEN 'complete' ELSE 'short'
       END AS status
FROM steps WINDOW w AS (PARTITION BY instance_id, database_name)
UNION ALL
SELECT DISTINCT instance_id, database_name, 0, NULL, NULL, NULL, NULL, 'no_full'
FROM backup_history ANTI JOIN fulls USING (instance_id, database_name)
