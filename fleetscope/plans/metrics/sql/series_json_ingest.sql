WITH replies AS (
    SELECT landing_id, json_extract(if(json_valid(body), body, NULL), '$.data.result[*]') AS results
    FROM landed_files WHERE kind = 'series_json'
),
series AS (
    SELECT landing_id, result_no, (result -> 'metric')::MAP(VARCHAR, VARCHAR) AS label_map,
           json_extract(result, '$.values[*]') AS pairs
    FROM (SELECT landing_id, generate_subscripts(results, 1)::INT AS result_no,
                 unnest(results) AS result FROM replies)
),
points AS (
    SELECT *, generate_subscripts(pairs, 1)::INT AS point_no, unnest(pairs) AS pair FROM series
)
SELECT landing_id, result_no, point_no, label_map['__name__'] AS metric,
       coalesce(array_to_string([e.key || '=' || e.value FOR e IN list_sort(map_entries(label_map))
                                 IF e.key <> '__name__' AND e.value IS NOT NULL], ','), '') AS labels,
       make_timestamptz(round((pair ->> 0)::DECIMAL(24, 9) * 1000)::BIGINT * 1000) AS ts,
       CASE WHEN regexp_full_match(pair ->> 1, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]Inf')
            THEN (pair ->> 1)::DOUBLE END AS sample_value
FROM points
