WITH named AS (
    SELECT DISTINCT backup_id, instance_id, database_name, backup_dirs[1] AS dir,
           rtrim(regexp_replace(database_name, '[\\/:*?"<>|]', '', 'g'), ' ') AS name,
           CASE backup_type WHEN 'D' THEN 'FULL' WHEN 'I' THEN 'DIFF' WHEN 'L' THEN 'LOG' END AS kind,
           CASE WHEN group_name IS NULL THEN replace(full_name, '\', '$')
                WHEN cluster_name IS NULL THEN group_name
                ELSE cluster_name || '$' || group_name END AS owner_name,
           strftime(timezone('UTC', start_time), '%Y%m%d_%H%M%S') AS stamp
    FROM backup_history
    JOIN db_catalog USING (instance_id, database_name) JOIN fleet_servers USING (instance_id)
),
pieces AS (
    SELECT *, concat_ws(if(dir LIKE '/%', '/', '\'), dir, owner_name, name, kind, owner_name || '_')
                  AS head,
           '_' || kind || '_' || stamp || if(kind = 'LOG', '.trn', '.bak') AS tail,
           length(head || name || tail) - 259 AS excess
    FROM named WHERE name <> '' AND dir IS NOT NULL AND kind IS NOT NULL
)
SELECT backup_id, instance_id, database_name,
       head || if(excess > 0, left(name, greatest(length(name) - excess - 3, 20)) || '...', name)
           || tail AS backup_path,
       excess > 0 AS is_shortened
FROM pieces
