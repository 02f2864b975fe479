WITH dated AS (
    SELECT 'command_log' AS table_name, start_time AS t, 30 AS n_days FROM command_log
    UNION ALL
    SELECT 'backup_history', start_time, 30 FROM backup_history
    UNION ALL
    SELECT 'metric_samples', ts, 60 FROM metric_samples
)
SELECT table_name, timezone('UTC', t)::DATE AS row_date, count(*) AS rows_before,
       count(*) FILTER (stays) AS rows_after, min(t) FILTER (stays) AS oldest_kept
FROM (SELECT *, t >= TIMESTAMPTZ '2024-04-01 00:00:00+00' - to_hours(24 * n_days) AS stays FROM dated)
GROUP BY ALL
