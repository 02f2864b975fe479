WITH requests AS (
    SELECT landing_id, landed_at, doc ->> 'action' AS action, doc ->> 'namespace' AS namespace,
           doc ->> 'key' AS tag_key, doc ->> 'value' AS tag_value,
           unnest(json_extract_string(doc, '$.resource_ids[*]')) AS volume_id
    FROM (SELECT *, if(json_valid(body), body, NULL) AS doc FROM landed_files WHERE kind = 'tag_json')
),
last_actions AS (
    SELECT * FROM requests SEMI JOIN storage_volumes USING (volume_id)
    WHERE action IN ('set', 'remove') AND namespace IS NOT NULL AND tag_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY volume_id, namespace, tag_key
                               ORDER BY landed_at DESC, action = 'set', landing_id DESC) = 1
)
SELECT volume_id, namespace, tag_key, tag_value FROM last_actions WHERE action = 'set'
UNION ALL
SELECT * FROM (SELECT volume_id, unnest(tag_list, recursive := true) FROM storage_volumes)
ANTI JOIN last_actions USING (volume_id, namespace, tag_key)
