SELECT metric || '{instance_id="' || instance_id || '"' || coalesce(array_to_string([
           ',' || e.key || '="'
               || replace(replace(replace(e.value, '\', '\\'), '"', '\"'), chr(10), '\n') || '"'
           FOR e IN list_sort(map_entries(label_map))], ''), '') || '}' AS series_text,
       last(sample_value ORDER BY ts, sample_value) AS gauge_value
FROM metric_samples WHERE isfinite(sample_value) GROUP BY ALL
