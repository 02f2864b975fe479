WITH checks (check_name, database_name, wanted) AS (
    VALUES ('tempdb_off_system_drive', 'tempdb', '0'), ('tempdb_equal_data_files', 'tempdb', '1'),
           ('model_simple_recovery', 'model', 'SIMPLE')
)
SELECT instance_id, check_name, database_name, is_system IS NOT NULL AS database_found,
       CASE WHEN database_name = 'model' THEN recovery_model
            WHEN len(db_files) = 0 THEN NULL
            WHEN check_name = 'tempdb_off_system_drive' THEN len(
                [f FOR f IN db_files IF coalesce(f.physical_name ILIKE 'c:%', true)])::VARCHAR
            ELSE len(list_distinct([f.size_pages FOR f IN db_files IF f.file_type = 0]))::VARCHAR
       END AS observed,
       coalesce(upper(observed) = wanted, false) AS passed
FROM fleet_servers CROSS JOIN checks LEFT JOIN db_catalog USING (instance_id, database_name)
