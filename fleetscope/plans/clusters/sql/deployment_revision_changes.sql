WITH items AS (
    SELECT origin,
           unnest(json_extract(last(body ORDER BY landed_at, landing_id), '$.items[*]')) AS item
    FROM landed_files WHERE kind = 'deployment_json' AND json_valid(body) GROUP BY origin
),
revisions AS (
    SELECT origin AS cluster_name, item ->> '$.metadata.name' AS deployment_name,
           (item ->> '$.metadata.revision')::INT AS revision,
           map_from_entries(list_concat(
               [{'key': 'image', 'value': item ->> '$.spec.image'}],
               [{'key': 'env.' || e.key, 'value': e.value}
                FOR e IN map_entries((item -> '$.spec.env')::MAP(VARCHAR, VARCHAR))])) AS settings
    FROM items
),
pairs AS (
    SELECT *, lag(revision) OVER w AS previous_revision, lag(settings) OVER w AS earlier
    FROM revisions WINDOW w AS (PARTITION BY cluster_name, deployment_name ORDER BY revision)
),
compared AS (
    SELECT *, earlier[setting_name] AS old_value, settings[setting_name] AS new_value
    FROM (SELECT *, unnest(list_distinct(map_keys(settings) || map_keys(earlier))) AS setting_name
          FROM pairs WHERE previous_revision IS NOT NULL)
)
SELECT cluster_name, deployment_name, revision, setting_name, previous_revision,
       CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed'
       END AS change_kind, old_value, new_value
FROM compared WHERE old_value IS DISTINCT FROM new_value
