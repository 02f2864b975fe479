WITH newest AS (
    SELECT *, coalesce(reads_per_sec, 0) + coalesce(writes_per_sec, 0) AS ios_per_sec
    FROM storage_perf WHERE kind = 'volume'
    QUALIFY row_number() OVER (PARTITION BY resource_id ORDER BY ts DESC) = 1
)
SELECT array_name,
       row_number() OVER (PARTITION BY array_name ORDER BY ios_per_sec DESC, resource_id)::INT
           AS iops_rank,
       resource_id, resource_name, ts, reads_per_sec, writes_per_sec, ios_per_sec
FROM newest QUALIFY iops_rank <= 10
