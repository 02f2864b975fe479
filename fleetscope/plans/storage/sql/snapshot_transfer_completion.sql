WITH polls AS (
    SELECT *, json_extract(if(json_valid(body), body, NULL), '$.items[*]') AS items
    FROM landed_files WHERE kind = 'transfer_json'
),
observations AS (
    SELECT origin AS array_name, item ->> 'name' AS snapshot_name, landed_at,
           (landed_at, landing_id, item_no) AS place, (item ->> 'progress')::DOUBLE AS progress,
           CASE WHEN progress = 1
                 AND regexp_full_match(item ->> 'completed', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                THEN timezone('UTC', try_strptime(item ->> 'completed', '%Y-%m-%dT%H:%M:%SZ'))
           END AS done
    FROM (SELECT *, generate_subscripts(items, 1) AS item_no, unnest(items) AS item FROM polls)
)
SELECT array_name, snapshot_name, count(DISTINCT landed_at) AS n_polls,
       last(progress ORDER BY place) AS last_progress,
       min(landed_at) FILTER (done IS NOT NULL) AS first_complete_poll,
       first(done ORDER BY place) FILTER (done IS NOT NULL) AS completed_at
FROM observations WHERE snapshot_name IS NOT NULL GROUP BY ALL
