WITH files AS (SELECT *, [f FOR f IN db_files IF f.file_type = 0] AS data_files FROM db_catalog)
SELECT instance_id, database_name, coalesce(len(data_files), 0)::INT AS n_data_files,
       list_sum([f.size_pages FOR f IN data_files]) * 8 / 1024 AS size_mb,
       list_sum([f.used_pages FOR f IN data_files]) * 8 / 1024 AS used_mb,
       100 * list_sum([f.modified_pages FOR f IN db_files])
           / nullif(list_sum([f.allocated_pages FOR f IN db_files]), 0) AS modified_pct,
       coalesce(list_unique([f.size_pages FOR f IN data_files]) = 1, false) AS is_uniform
FROM files
