WITH items AS (
    SELECT instance_id, generate_subscripts(parts, 1)::INT AS place, trim(unnest(parts), ' ') AS item
    FROM (SELECT *, string_split(regexp_replace(
              lower(coalesce(index_selector, 'ALL_INDEXES')), '[\r\n]', '', 'g'), ',') AS parts
          FROM fleet_servers)
),
rules AS (
    SELECT *, [replace(regexp_escape(if(part LIKE '[%]', replace(part[2:-2], ']]', ']'), part)),
                       '\%', '(?s:.*)')
               FOR part IN regexp_extract_all(if(rest = 'all_indexes', '%.%.%.%', rest) || '.',
                                              '((?:\[(?:[^\]]|\]\])*\]|[^.])*)\.', 1)] AS p
    FROM (SELECT *, regexp_replace(item, '^-', '') AS rest FROM items)
    QUALIFY bool_and(len(p) IN (3, 4) AND NOT list_contains(p, '')) OVER (PARTITION BY instance_id)
),
chosen AS (
    SELECT instance_id, database_name, object_id, schema_name, object_name, i.index_id, i.index_name,
           i.index_type, i.is_paused, min(place) AS rule_position
    FROM (SELECT *, unnest(index_list) AS i FROM db_objects) JOIN rules USING (instance_id)
    WHERE object_type IN ('U', 'V') AND NOT is_shipped
      AND i.index_type BETWEEN 1 AND 7 AND NOT i.is_disabled AND NOT i.is_hypothetical
      AND regexp_full_match(lower(database_name), p[1]) AND regexp_full_match(lower(schema_name), p[2])
      AND regexp_full_match(lower(object_name), p[3])
      AND regexp_full_match(lower(i.index_name), coalesce(p[4], '(?s:.*)'))
    GROUP BY ALL HAVING bool_and(item NOT LIKE '-%')
)
SELECT instance_id, database_name, object_id, index_id, index_name, rule_position,
       row_number() OVER (PARTITION BY instance_id, database_name
                          ORDER BY is_paused DESC, rule_position, schema_name, object_name,
                                   index_type, index_name, object_id, index_id)::INT AS run_order
FROM chosen
