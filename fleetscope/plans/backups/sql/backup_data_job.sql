WITH decided AS (
    SELECT instance_id, database_name, backup_kind,
           CASE WHEN (state_desc <> 'ONLINE') IS NOT FALSE THEN 'state'
                WHEN (user_access = 'SINGLE_USER' AND NOT is_accessible) IS NOT FALSE THEN 'access'
                WHEN in_standby IS NOT FALSE THEN 'standby'
                WHEN backup_kind = 'DIFF' AND (database_name = 'master' OR differential_base_lsn IS NULL)
                    THEN 'type'
                WHEN group_name IS NOT NULL
                     AND if(backup_kind = 'COPY_ONLY', is_preferred_replica IS NOT TRUE,
                            replica_role IS DISTINCT FROM 'PRIMARY') THEN 'replica'
           END AS skip_reason
    FROM (SELECT *, unnest(['FULL', 'DIFF', 'COPY_ONLY']) AS backup_kind FROM db_catalog)
    WHERE database_name <> 'tempdb' AND NOT is_snapshot
)
SELECT instance_id, database_name, backup_kind, skip_reason IS NULL AS is_due, skip_reason,
       CASE WHEN skip_reason IS NULL THEN row_number() OVER (
           PARTITION BY instance_id, backup_kind, skip_reason ORDER BY database_name)::INT
       END AS run_order
FROM decided
