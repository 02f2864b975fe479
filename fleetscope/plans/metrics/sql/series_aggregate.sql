WITH points AS (
    SELECT instance_id, metric, coalesce(list_sort(map_entries(label_map)), []) AS entries,
           coalesce(label_map['sql_instance'], '') AS sql_instance,
           coalesce(label_map['host'], '') AS host,
           coalesce(label_map['wait_type'], '') AS wait_type,
           coalesce(label_map['database_name'], '') AS database_name,
           coalesce(label_map['logical_filename'], '') AS logical_filename,
           ts, max(sample_value) AS v
    FROM metric_samples WHERE isfinite(sample_value) GROUP BY ALL
),
chosen AS (
    SELECT 'fleet_cpu' AS panel, '' AS group_labels, *
    FROM points WHERE metric = 'sqlserver_cpu_sqlserver_process_cpu'
    UNION ALL
    SELECT 'site_peak', 'host=' || host, * FROM points
    WHERE regexp_full_match(metric, '(?s).*_process_cpu')
      AND NOT regexp_full_match(sql_instance, '(?s).*:(RPT|Edge2)')
    UNION ALL
    SELECT 'waits', '__name__=' || metric || ',wait_type=' || wait_type, * FROM points
    WHERE regexp_full_match(metric, '(?s)sqlserver_waitstats_.*') AND wait_type <> 'CPU_YIELD'
    UNION ALL
    SELECT 'data_io', 'database_name=' || database_name, * FROM points
    WHERE regexp_full_match(metric, '(?s).*_io_(read|write)_bytes')
      AND regexp_full_match(logical_filename, '(?s)(rows_.*)?') AND host <> ''
),
steps AS (
    SELECT TIMESTAMPTZ '2024-03-31 12:00:00+00' + to_minutes(n) AS step_ts FROM range(1, 721) r(n)
),
ranges AS (
    SELECT panel, group_labels, instance_id, metric, entries, step_ts,
           list(v ORDER BY ts) AS v, list(epoch_us(ts) ORDER BY ts) AS t
    FROM chosen JOIN steps ON ts <= step_ts AND ts > step_ts - INTERVAL 15 MINUTE
    WHERE CASE panel WHEN 'waits' THEN true
                     WHEN 'data_io' THEN epoch_us(step_ts) - epoch_us(ts) < 120e6
                     ELSE epoch_us(step_ts) - epoch_us(ts) <= 300e6 END
    GROUP BY ALL
),
readings AS (
    SELECT panel, group_labels, step_ts,
           [if(v[i + 1] < v[i], v[i + 1], v[i + 1] - v[i]) FOR i IN range(1, len(v))] AS increases,
           CASE panel WHEN 'waits' THEN increases[-1] / ((t[-1] - t[-2]) / 1e6)
                      WHEN 'data_io' THEN list_sum(increases) / ((t[-1] - t[1]) / 1e6)
                      ELSE v[-1] END AS reading
    FROM ranges WHERE len(v) >= 2 OR panel IN ('fleet_cpu', 'site_peak')
)
SELECT panel, group_labels, step_ts,
       CASE panel WHEN 'fleet_cpu' THEN avg(reading) WHEN 'site_peak' THEN max(reading)
                  ELSE sum(reading) END AS panel_value,
       count(*) AS n_series
FROM readings GROUP BY panel, group_labels, step_ts
