WITH clerks AS (
    SELECT *, (pages_kb + virtual_memory_committed_kb + shared_memory_committed_kb
               + awe_allocated_kb) // 1024 AS size_mb
    FROM (SELECT capture_id, instance_id, unnest(memory_clerks, recursive := true)
          FROM server_captures)
)
SELECT capture_id,
       row_number() OVER (PARTITION BY capture_id ORDER BY size_mb DESC NULLS LAST, clerk_id)::INT
           AS size_rank,
       instance_id, clerk_id, clerk_type, size_mb
FROM clerks QUALIFY size_rank <= 5
