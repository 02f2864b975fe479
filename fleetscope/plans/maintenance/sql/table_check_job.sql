WITH items AS (
    SELECT instance_id, generate_subscripts(parts, 1)::INT AS place, trim(unnest(parts), ' ') AS item
    FROM (SELECT instance_id, string_split(regexp_replace(
              lower(coalesce(object_selector, 'ALL_OBJECTS')), '[\r\n]', '', 'g'), ',') AS parts
          FROM fleet_servers LEFT JOIN check_policies USING (instance_id))
),
rules AS (
    SELECT *, [replace(regexp_escape(if(part LIKE '[%]', replace(part[2:-2], ']]', ']'), part)),
                       '\%', '(?s:.*)')
               FOR part IN regexp_extract_all(if(rest = 'all_objects', '%.%.%', rest) || '.',
                                              '((?:\[(?:[^\]]|\]\])*\]|[^.])*)\.', 1)] AS p
    FROM (SELECT *, regexp_replace(item, '^-', '') AS rest FROM items)
    QUALIFY bool_and(len(p) = 3 AND NOT list_contains(p, '')) OVER (PARTITION BY instance_id)
),
eligible AS (
    SELECT instance_id, database_name FROM db_catalog JOIN fleet_servers USING (instance_id)
    WHERE database_name <> 'tempdb' AND NOT is_snapshot AND state_desc = 'ONLINE'
      AND (is_accessible OR user_access <> 'SINGLE_USER')
      AND (replica_role = 'PRIMARY' OR replica_role IS NULL OR edition = 3)
),
chosen AS (
    SELECT instance_id, database_name, object_id, schema_name, object_name, min(place) AS first_rule
    FROM db_objects JOIN eligible USING (instance_id, database_name) JOIN rules USING (instance_id)
    WHERE (object_type = 'U' OR (object_type = 'V' AND len(index_list) > 0))
      AND is_memory_optimized IS NOT TRUE AND regexp_full_match(lower(database_name), p[1])
      AND regexp_full_match(lower(schema_name), p[2]) AND regexp_full_match(lower(object_name), p[3])
    GROUP BY ALL HAVING bool_and(item NOT LIKE '-%')
)
SELECT * EXCLUDE first_rule, row_number() OVER (
    PARTITION BY instance_id, database_name ORDER BY first_rule, schema_name, object_name, object_id
)::INT AS run_order
FROM chosen
