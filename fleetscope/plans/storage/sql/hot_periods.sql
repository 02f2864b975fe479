WITH periods AS (
    SELECT kind, resource_id, time_bucket(INTERVAL 30 MINUTE, ts) AS bucket_start,
           min(resource_name) AS resource_name, [avg(reads_per_sec), avg(writes_per_sec)] AS means
    FROM (SELECT DISTINCT * FROM storage_perf)
    WHERE ts >= TIMESTAMPTZ '2024-03-29 00:00:00+00' AND ts < TIMESTAMPTZ '2024-03-30 00:00:00+00'
    GROUP BY ALL
)
SELECT kind, measure,
       row_number() OVER (PARTITION BY kind, measure
                          ORDER BY mean_value DESC, resource_id, bucket_start)::INT AS hot_rank,
       resource_id, resource_name, bucket_start, mean_value
FROM (SELECT *, unnest(['reads_per_sec', 'writes_per_sec']) AS measure, unnest(means) AS mean_value
      FROM periods)
WHERE mean_value IS NOT NULL QUALIFY hot_rank <= 10
