WITH objects AS (
    SELECT *, {'instance_id': instance_id, 'database_name': database_name, 'object_id': object_id} AS o
    FROM db_objects WHERE object_type IN ('U', 'V') AND NOT is_shipped
),
indexes AS (SELECT o, unnest(index_list, recursive := true) FROM objects),
stats AS (SELECT o, unnest(stats_list, recursive := true) FROM objects),
index_parts AS (
    SELECT DISTINCT o, e.index_id, e.partition_number
    FROM (SELECT o, unnest(physical_stats) AS e FROM objects)
),
stats_parts AS (SELECT o, unnest(partition_stats, recursive := true) FROM objects)
SELECT i.o.instance_id, i.o.database_name, i.o.object_id, index_id AS target_id, partition_number,
       'index' AS target_kind, index_name AS target_name, stats_name,
       nullif(count(partition_number) OVER (PARTITION BY i.o, index_id), 0)::INT AS partition_count
FROM indexes i
LEFT JOIN index_parts USING (o, index_id)
LEFT JOIN stats s ON s.o = i.o AND stats_id = index_id
WHERE index_type BETWEEN 1 AND 7 AND NOT is_disabled AND NOT is_hypothetical
UNION ALL
SELECT s.o.instance_id, s.o.database_name, s.o.object_id, stats_id, partition_number, 'statistic',
       stats_name, stats_name, NULL
FROM stats s LEFT JOIN stats_parts USING (o, stats_id)
WHERE NOT EXISTS (SELECT 1 FROM indexes i WHERE i.o = s.o AND index_id = s.stats_id)
