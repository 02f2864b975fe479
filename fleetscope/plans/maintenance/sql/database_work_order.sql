WITH sized AS (
    SELECT *, list_sum([f.size_pages FOR f IN db_files IF f.file_type = 0])::BIGINT AS data_pages
    FROM db_catalog WHERE database_name <> 'tempdb' AND NOT is_snapshot
)
SELECT instance_id, database_name, data_pages,
       row_number() OVER (w ORDER BY database_name)::INT AS by_name,
       row_number() OVER (w ORDER BY data_pages NULLS FIRST, database_name)::INT AS by_size_asc,
       row_number() OVER (w ORDER BY data_pages DESC NULLS LAST, database_name)::INT AS by_size_desc,
       row_number() OVER (w ORDER BY log_mb_since_backup DESC NULLS LAST, database_name)::INT
           AS by_log_desc
FROM sized WINDOW w AS (PARTITION BY instance_id)
