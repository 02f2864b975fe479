WITH listings AS (
    SELECT *, json_extract(if(json_valid(body), body, NULL), '$.items[*]') AS items
    FROM landed_files WHERE kind = 'volume_json'
),
versions AS (
    SELECT item ->> 'id' AS volume_id, origin AS array_name, item ->> 'name' AS volume_name,
           landed_at AS listed_at, (item ->> '$.space.total_physical')::BIGINT AS total_physical,
           (item ->> '$.space.data_reduction')::DOUBLE AS data_reduction, landing_id, item_no
    FROM (SELECT *, generate_subscripts(items, 1) AS item_no, unnest(items) AS item FROM listings)
    UNION ALL
    SELECT volume_id, array_name, volume_name, listed_at, space_info.total_physical,
           space_info.data_reduction, NULL, NULL
    FROM storage_volumes
)
SELECT * EXCLUDE (landing_id, item_no) FROM versions WHERE volume_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY volume_id ORDER BY listed_at DESC, landing_id DESC NULLS LAST, item_no DESC) = 1
