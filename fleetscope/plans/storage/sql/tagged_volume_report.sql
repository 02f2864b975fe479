WITH newest AS (
    SELECT * FROM storage_perf WHERE kind = 'volume'
    QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY ts DESC) = 1
)
SELECT volume_id, volume_name, tag.tag_value, space_info.total_physical, space_info.data_reduction,
       ts, reads_per_sec, writes_per_sec, usec_per_read_op, usec_per_write_op
FROM (SELECT *, unnest(tag_list) AS tag FROM storage_volumes)
LEFT JOIN newest ON resource_id = volume_id
WHERE tag.namespace = 'fleet' AND tag.tag_key = 'SqlInstance'
