WITH points AS (
    SELECT instance_id, metric, coalesce(array_to_string(
               [e.key || '=' || e.value FOR e IN list_sort(map_entries(label_map))], ','), '') AS labels,
           ts, max(sample_value) AS v
    FROM metric_samples
    WHERE isfinite(sample_value)
      AND ts > TIMESTAMPTZ '2024-03-31 12:00:00+00' AND ts <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
    GROUP BY ALL
)
SELECT instance_id, metric, labels, count(*) AS n_points, avg(v) AS mean_value, max(v) AS max_value,
       max(ts) AS last_ts, arg_max(v, ts) AS last_value
FROM points GROUP BY ALL
