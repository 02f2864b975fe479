WITH measured AS (
    SELECT instance_id, database_name, object_id, e.index_id, e.partition_number,
           max(e.fragmentation) AS fragmentation, sum(e.page_count)::BIGINT AS page_count
    FROM (SELECT *, unnest(physical_stats) AS e FROM db_objects)
    WHERE e.alloc_unit_type = 'IN_ROW_DATA' AND e.index_level = 0 GROUP BY ALL
)
SELECT *, CASE WHEN fragmentation >= 30 THEN 'High' WHEN fragmentation >= 5 THEN 'Medium'
               WHEN fragmentation < 5 THEN 'Low' END AS fragmentation_class,
       '<ExtendedInfo>' || nullif(concat(
           '<PageCount>' || page_count || '</PageCount>',
           '<Fragmentation>' || printf('%.2f', fragmentation) || '</Fragmentation>'), '')
           || '</ExtendedInfo>' AS extended_info
FROM measured
