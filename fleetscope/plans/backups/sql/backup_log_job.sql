WITH decided AS (
    SELECT *, CASE WHEN (state_desc <> 'ONLINE') IS NOT FALSE THEN 'state'
                   WHEN (user_access = 'SINGLE_USER' AND NOT is_accessible) IS NOT FALSE THEN 'access'
                   WHEN in_standby IS NOT FALSE THEN 'standby'
                   WHEN recovery_model = 'SIMPLE' OR recovery_model IS NULL OR log_lsn IS NULL
                       THEN 'type'
                   WHEN group_name IS NOT NULL AND is_preferred_replica IS NOT TRUE THEN 'replica'
                   WHEN log_shipping_role = 'PRIMARY' THEN 'log_shipping'
                   WHEN log_mb_since_backup < 1024
                        AND date_trunc('second', last_log_backup) > TIMESTAMPTZ '2024-03-31 23:00:00+00'
                       THEN 'threshold'
              END AS skip_reason
    FROM db_catalog WHERE database_name <> 'tempdb' AND NOT is_snapshot AND NOT is_system
)
SELECT instance_id, database_name, skip_reason IS NULL AS is_due, skip_reason,
       CASE WHEN skip_reason IS NULL THEN row_number() OVER (
           PARTITION BY instance_id, skip_reason
           ORDER BY log_mb_since_backup DESC NULLS LAST, database_name)::INT
       END AS run_order
FROM decided
