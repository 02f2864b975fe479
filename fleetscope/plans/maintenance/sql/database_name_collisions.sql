WITH names AS (
    SELECT *, upper(rtrim(regexp_replace(database_name, '[\\/:*?"<>|]', '', 'g'), ' ')) AS safe_name
    FROM db_catalog WHERE database_name <> 'tempdb' AND NOT is_snapshot
)
SELECT instance_id, safe_name, if(safe_name = '', 'empty', 'clash') AS problem,
       count(*) AS n_databases,
       string_agg('[' || replace(database_name, ']', ']]') || ']', ', ' ORDER BY database_name)
           AS name_list
FROM names WHERE safe_name <> '' OR NOT is_system
GROUP BY instance_id, safe_name HAVING bool_or(NOT is_system) AND (safe_name = '' OR count(*) > 1)
