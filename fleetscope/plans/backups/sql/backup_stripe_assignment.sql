WITH servers AS (
    SELECT *, len(backup_dirs) AS d, coalesce(backup_files, d)::INT AS n FROM fleet_servers
    WHERE d >= 1 AND n BETWEEN 1 AND 64 AND n % nullif(d, 0) = 0
      AND coalesce(len(mirror_dirs), 0) IN (0, d)
),
files AS (SELECT *, unnest(range(1, n + 1))::INT AS file_number FROM servers)
SELECT instance_id, database_name, is_mirror, file_number, n AS n_files,
       if(is_mirror, mirror_dirs, backup_dirs)[(file_number - 1) // (n // d) + 1] AS directory_path
FROM (SELECT *, unnest([false, true]) AS is_mirror FROM files) JOIN db_catalog USING (instance_id)
WHERE database_name <> 'tempdb' AND NOT is_snapshot AND (NOT is_mirror OR len(mirror_dirs) > 0)
