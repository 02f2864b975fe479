WITH stats AS (
    SELECT o.*, major_version, edition, unnest(stats_list) AS s
    FROM db_objects o
    JOIN db_catalog USING (instance_id, database_name) JOIN fleet_servers USING (instance_id)
    WHERE object_type IN ('U', 'V') AND NOT is_shipped AND state_desc = 'ONLINE'
      AND NOT is_system AND NOT is_snapshot AND NOT is_read_only
),
related AS (
    SELECT *, [e FOR e IN index_list IF e.index_id = s.stats_id][1] AS i,
           [e FOR e IN partition_stats IF s.is_incremental AND e.stats_id = s.stats_id] AS parts
    FROM stats
),
judged AS (
    SELECT *, unnest(if(len(parts) > 0, parts, [{
        'stats_id': s.stats_id, 'partition_number': NULL::INT, 'row_count': s.row_count,
        'modification_counter': s.modification_counter}]), recursive := true)
    FROM related
    WHERE i IS NULL OR (i.index_type IN (1, 2, 3, 4, 7) AND NOT i.is_disabled AND NOT i.is_hypothetical)
)
SELECT instance_id, database_name, object_id, stats_id, partition_number, s.stats_name, row_count,
       modification_counter,
       CASE WHEN row_count > 0 AND modification_counter::HUGEINT * 10 >= row_count THEN 'percent'
            WHEN modification_counter > 0
                 AND modification_counter::HUGEINT * modification_counter >= row_count::HUGEINT * 1000
                THEN 'square_root'
            WHEN is_memory_optimized AND major_version < 13 AND edition NOT IN (5, 8)
                THEN 'memory_optimized' END AS reason
FROM judged WHERE reason IS NOT NULL
