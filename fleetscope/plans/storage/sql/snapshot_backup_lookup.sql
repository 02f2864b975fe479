WITH listings AS (
    SELECT origin,
           json_extract_string(last(body ORDER BY landed_at, landing_id), '$.items[*].name') AS names
    FROM landed_files WHERE kind = 'snapshot_json' AND json_valid(body) GROUP BY origin
),
backups AS (
    SELECT DISTINCT backup_id, database_name, nullif(split_part(full_name, '\', 1), '') AS host_name,
           CASE WHEN full_name IS NOT NULL
                THEN coalesce(nullif(split_part(full_name, '\', 2), ''), 'MSSQLSERVER')
           END AS instance_name,
           nullif(split_part(media_description, '|', 1), '') AS snapshot_name,
           nullif(split_part(media_description, '|', 2), '') AS array_name
    FROM backup_history LEFT JOIN fleet_servers USING (instance_id) WHERE is_snapshot
)
SELECT backups.*, coalesce(list_contains(names, snapshot_name), false) AS snapshot_exists
FROM backups LEFT JOIN listings ON origin = array_name
