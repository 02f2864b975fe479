WITH steps AS (
    SELECT *,
           if(requested_type = 'LOG' AND recovery_model IN ('FULL', 'BULK_LOGGED')
              AND log_lsn IS NULL AND database_name <> 'master', 'DIFF', requested_type) AS one,
           list_sum([f.allocated_pages FOR f IN db_files]) AS allocated,
           list_sum([f.modified_pages FOR f IN db_files]) AS modified,
           if(one = 'DIFF' AND (database_name = 'master' OR differential_base_lsn IS NULL
                                OR (allocated > 0 AND 2 * modified >= allocated)), 'FULL', one) AS two
    FROM (SELECT *, unnest(['LOG', 'DIFF']) AS requested_type FROM db_catalog)
    WHERE database_name <> 'tempdb' AND NOT is_snapshot
),
decided AS (
    SELECT *, if(two = 'DIFF' AND EXISTS (
        SELECT 1 FROM backup_history h
        WHERE h.instance_id = s.instance_id AND h.database_name = s.database_name
          AND backup_type = 'D' AND h.is_snapshot AND checkpoint_lsn = s.differential_base_lsn
    ), 'FULL', two) AS chosen_type
    FROM steps s
)
SELECT instance_id, database_name, requested_type, chosen_type,
       CASE WHEN chosen_type <> two THEN 3 WHEN two <> one THEN 2 WHEN one <> requested_type THEN 1
            ELSE 0 END AS last_step
FROM decided
