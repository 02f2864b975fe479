WITH items AS (
    SELECT kind, origin,
           unnest(json_extract(last(body ORDER BY landed_at, landing_id), '$.items[*]')) AS item
    FROM landed_files WHERE kind IN ('deployment_json', 'node_json') AND json_valid(body)
    GROUP BY kind, origin
),
texts AS (
    SELECT kind, origin, item ->> '$.metadata.name' AS name,
           (item ->> '$.metadata.revision')::INT AS revision,
           if(kind = 'node_json',
              [item ->> '$.status.allocatable.cpu', item ->> '$.status.allocatable.memory'],
              [coalesce(item ->> '$.spec.requests.cpu', '0'),
               coalesce(item ->> '$.spec.requests.memory', '0')]) AS quantities
    FROM items
    QUALIFY row_number() OVER (PARTITION BY kind, origin, name ORDER BY revision DESC) = 1
),
sized AS (
    SELECT *, [try_cast(regexp_extract(q, '^[0-9.]+') AS DOUBLE)
               * MAP {'m': 1, '': 1e3, 'k': 1e6, 'M': 1e9, 'G': 1e12, 'T': 1e15, 'Ki': 1e3 * 2 ** 10,
                      'Mi': 1e3 * 2 ** 20, 'Gi': 1e3 * 2 ** 30, 'Ti': 1e3 * 2 ** 40}
                     [regexp_replace(q, '^[0-9.]+', '')] / 1e3
               FOR q IN quantities] AS size
    FROM texts
),
readable AS (SELECT * FROM sized WHERE size[1] IS NOT NULL AND size[2] IS NOT NULL)
SELECT origin AS cluster_name, name AS deployment_name, revision, size[1] AS cpu_cores,
       size[2] AS memory_bytes
FROM readable d
WHERE kind = 'deployment_json' AND NOT EXISTS (
    SELECT 1 FROM readable n
    WHERE n.kind = 'node_json' AND n.origin = d.origin
      AND n.size[1] >= d.size[1] AND n.size[2] >= d.size[2])
