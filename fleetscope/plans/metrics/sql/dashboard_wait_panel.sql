WITH points AS (
    SELECT instance_id, metric, list_sort(map_entries(label_map)) AS entries,
           label_map['sql_instance'] AS sql_instance,
           coalesce(label_map['wait_type'], '') AS wait_type, ts, max(sample_value) AS v
    FROM metric_samples
    WHERE metric IN ('sqlserver_waitstats_signal_wait_time_ms',
                     'sqlserver_waitstats_resource_wait_time_ms')
      AND isfinite(sample_value) AND label_map['sql_instance'] <> ''
    GROUP BY ALL
),
steps AS (
    SELECT TIMESTAMPTZ '2024-03-31 12:00:00+00' + to_minutes(n) AS step_ts FROM range(1, 721) r(n)
),
ranges AS (
    SELECT instance_id, entries, sql_instance, wait_type, metric, step_ts,
           list(v ORDER BY ts) AS v, list(epoch_us(ts) ORDER BY ts) AS t
    FROM points JOIN steps ON ts <= step_ts AND ts > step_ts - INTERVAL 15 MINUTE
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT sql_instance, wait_type, metric, step_ts,
       avg(if(v[-1] < v[-2], v[-1], v[-1] - v[-2]) / ((t[-1] - t[-2]) / 1e6)) AS wait_ms_per_sec,
       count(*) AS n_series
FROM ranges GROUP BY ALL
