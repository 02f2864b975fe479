WITH points AS (
    SELECT instance_id, list_sort(map_entries(label_map)) AS entries,
           label_map['sql_instance'] AS sql_instance, ts, max(sample_value) AS v
    FROM metric_samples
    WHERE metric = 'sqlserver_cpu_sqlserver_process_cpu' AND isfinite(sample_value)
      AND label_map['sql_instance'] <> ''
    GROUP BY ALL
),
steps AS (
    SELECT TIMESTAMPTZ '2024-03-31 12:00:00+00' + to_minutes(n) AS step_ts FROM range(1, 721) r(n)
),
aligned AS (
    SELECT sql_instance, step_ts, arg_max(v, ts) AS v
    FROM points JOIN steps ON ts <= step_ts AND ts >= step_ts - INTERVAL 5 MINUTE
    GROUP BY instance_id, entries, sql_instance, step_ts
)
SELECT sql_instance, step_ts, avg(v) AS cpu_pct, count(*) AS n_series FROM aligned GROUP BY ALL
