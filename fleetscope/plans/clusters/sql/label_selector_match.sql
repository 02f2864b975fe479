WITH items AS (
    SELECT kind, origin,
           unnest(json_extract(last(body ORDER BY landed_at, landing_id), '$.items[*]')) AS item
    FROM landed_files WHERE kind IN ('service_json', 'pod_json') AND json_valid(body)
    GROUP BY kind, origin
),
services AS (
    SELECT origin, item ->> '$.metadata.name' AS service_name,
           map_entries((item -> '$.spec.selector')::MAP(VARCHAR, VARCHAR)) AS terms
    FROM items WHERE kind = 'service_json'
),
pods AS (
    SELECT origin, item ->> '$.metadata.name' AS pod_name,
           (item -> '$.metadata.labels')::MAP(VARCHAR, VARCHAR) AS pod_labels
    FROM items WHERE kind = 'pod_json'
)
SELECT origin AS cluster_name, service_name, pod_name, len(terms)::INT AS n_terms
FROM services JOIN pods USING (origin)
WHERE len(terms) > 0 AND len([t FOR t IN terms IF pod_labels[t.key] = t.value]) = len(terms)
