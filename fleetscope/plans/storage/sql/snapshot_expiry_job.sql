WITH listings AS (
    SELECT origin, json_extract(last(body ORDER BY landed_at, landing_id), '$.items[*]') AS items
    FROM landed_files WHERE kind = 'snapshot_json' AND json_valid(body) GROUP BY origin
),
snapshots AS (
    SELECT origin AS array_name, item ->> 'id' AS snapshot_id, item ->> 'name' AS snapshot_name,
           item ->> '$.source.name' AS source_name, item ->> 'suffix' AS suffix,
           CASE WHEN regexp_full_match(item ->> 'created', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ')
                THEN timezone('UTC', try_strptime(item ->> 'created', '%Y-%m-%dT%H:%M:%SZ'))
           END AS created
    FROM (SELECT *, generate_subscripts(items, 1) AS item_no, unnest(items) AS item FROM listings)
    QUALIFY row_number() OVER (PARTITION BY origin, snapshot_id ORDER BY item_no) = 1
)
SELECT *, ((epoch_us(TIMESTAMPTZ '2024-04-01 00:00:00+00') - epoch_us(created)) // 86400000000)::INT
              AS age_days,
       row_number() OVER (PARTITION BY array_name ORDER BY created, snapshot_id)::INT AS expiry_order
FROM snapshots WHERE snapshot_id IS NOT NULL AND created < TIMESTAMPTZ '2024-03-02 00:00:00+00'
