SELECT capture_id, database_name, instance_id, count(file_id) AS n_pages,
       count(file_id) * 8 // 1024 AS cached_mb
FROM (SELECT capture_id, instance_id, unnest(buffer_pages, recursive := true) FROM server_captures)
GROUP BY ALL
