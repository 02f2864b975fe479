SELECT file_path, string_split(file_path, '/')[-1] AS file_name, max(finish_time) AS modified_at,
       count(*) AS n_backups, sum(size_bytes)::BIGINT AS size_bytes
FROM (SELECT DISTINCT * FROM backup_history) WHERE lower(file_path) LIKE '%.bak'
GROUP BY file_path HAVING modified_at > TIMESTAMPTZ '2024-04-01 00:00:00+00' - to_hours(3650 * 24)
