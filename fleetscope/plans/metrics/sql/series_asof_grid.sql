WITH points AS (
    SELECT instance_id, metric, coalesce(array_to_string(
               [e.key || '=' || e.value FOR e IN list_sort(map_entries(label_map))], ','), '') AS labels,
           ts, max(sample_value) AS v
    FROM metric_samples WHERE isfinite(sample_value) GROUP BY ALL
),
nearby AS (
    SELECT *, make_timestamptz((epoch_us(ts) // 120000000 + unnest(range(4))) * 120000000) AS step_ts
    FROM points
)
SELECT instance_id, metric, labels, step_ts, max(ts) AS sample_ts, arg_max(v, ts) AS sample_value
FROM nearby WHERE ts <= step_ts AND ts >= step_ts - INTERVAL 5 MINUTE GROUP BY ALL
