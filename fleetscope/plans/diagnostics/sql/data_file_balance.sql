WITH files AS (
    SELECT *, used_pages * 8 / 1024 AS used_mb
    FROM (SELECT instance_id, database_name, unnest(db_files, recursive := true) FROM db_catalog)
    WHERE file_type = 0 AND used_pages IS NOT NULL
)
SELECT instance_id, database_name, file_id, physical_name, used_mb,
       100 * used_mb / nullif(sum(used_mb) OVER w, 0) AS share_pct,
       used_mb - avg(used_mb) OVER w AS excess_mb
FROM files WINDOW w AS (PARTITION BY instance_id, database_name) QUALIFY count(*) OVER w > 1
