WITH objects AS (
    SELECT o.*, major_version, edition
    FROM db_objects o
    JOIN db_catalog USING (instance_id, database_name) JOIN fleet_servers USING (instance_id)
    WHERE object_type IN ('U', 'V') AND NOT is_shipped AND state_desc = 'ONLINE'
      AND NOT is_system AND NOT is_snapshot AND NOT is_read_only
),
parts AS (
    SELECT instance_id, database_name, object_id, e.index_id, e.partition_number,
           max(e.fragmentation) FILTER (e.alloc_unit_type = 'IN_ROW_DATA' AND e.index_level = 0)
               AS fragmentation,
           sum(e.page_count) FILTER (e.alloc_unit_type = 'IN_ROW_DATA' AND e.index_level = 0)::BIGINT
               AS page_count
    FROM (SELECT *, unnest(physical_stats) AS e FROM objects) GROUP BY ALL
),
measured AS (
    SELECT *, count(*) OVER (PARTITION BY instance_id, database_name, object_id, index_id) AS n_parts
    FROM (SELECT *, unnest(index_list, recursive := true) FROM objects)
    JOIN parts USING (instance_id, database_name, object_id, index_id)
)
SELECT instance_id, database_name, object_id, index_id, partition_number, fragmentation, page_count,
       CASE WHEN is_paused THEN 'INDEX_REBUILD_ONLINE'
            WHEN fragmentation < 30 AND (allow_page_locks OR index_type = 5) THEN 'INDEX_REORGANIZE'
            WHEN edition IN (3, 5, 8) AND (index_type = 2 OR (index_type = 1 AND NOT has_legacy_lob))
                 AND (n_parts = 1 OR major_version >= 12)
                 AND if(major_version < 11, NOT has_new_lob,
                        NOT has_columnstore AND NOT (index_type = 1 AND has_new_lob AND has_filestream))
                THEN 'INDEX_REBUILD_ONLINE'
            ELSE 'INDEX_REBUILD_OFFLINE' END AS index_action,
       CASE WHEN index_action = 'INDEX_REBUILD_ONLINE' AND NOT allow_page_locks THEN 1 END AS max_dop
FROM measured
WHERE index_type BETWEEN 1 AND 5 AND NOT is_disabled AND NOT is_hypothetical
  AND (is_paused OR (page_count >= 1000 AND fragmentation >= 5 AND NOT on_read_only_filegroup
                     AND is_memory_optimized IS NOT TRUE))
