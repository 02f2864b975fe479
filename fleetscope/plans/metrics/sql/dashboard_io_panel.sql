WITH points AS (
    SELECT instance_id, metric, list_sort(map_entries(label_map)) AS entries,
           label_map['sql_instance'] AS sql_instance,
           coalesce(label_map['database_name'], '') AS database_name, ts, max(sample_value) AS v
    FROM metric_samples
    WHERE metric IN ('sqlserver_database_io_read_bytes', 'sqlserver_database_io_write_bytes')
      AND isfinite(sample_value) AND label_map['sql_instance'] <> ''
    GROUP BY ALL
),
steps AS (
    SELECT TIMESTAMPTZ '2024-03-31 12:00:00+00' + to_minutes(n) AS step_ts FROM range(1, 721) r(n)
),
ranges AS (
    SELECT instance_id, entries, sql_instance, database_name, metric, step_ts,
           list(v ORDER BY ts) AS v, (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS elapsed
    FROM points JOIN steps ON ts <= step_ts AND ts > step_ts - INTERVAL 2 MINUTE
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT sql_instance, database_name, metric, step_ts,
       sum(list_sum([if(v[i + 1] < v[i], v[i + 1], v[i + 1] - v[i]) FOR i IN range(1, len(v))])
           / elapsed) AS bytes_per_sec,
       count(*) AS n_series
FROM ranges GROUP BY ALL
