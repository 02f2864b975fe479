WITH eligible AS (
    SELECT instance_id, database_name, (
        SELECT max(start_time) FROM command_log l
        WHERE l.instance_id = c.instance_id AND l.database_name = c.database_name
          AND command_type = 'DBCC_CHECKDB' AND error_number = 0) AS last_good_check
    FROM db_catalog c JOIN fleet_servers USING (instance_id)
    WHERE database_name <> 'tempdb' AND NOT is_snapshot AND state_desc = 'ONLINE'
      AND (is_accessible OR user_access <> 'SINGLE_USER')
      AND (replica_role = 'PRIMARY' OR replica_role IS NULL OR edition = 3)
)
SELECT *, row_number() OVER (
    PARTITION BY instance_id ORDER BY last_good_check NULLS FIRST, database_name)::INT AS run_order
FROM eligible
