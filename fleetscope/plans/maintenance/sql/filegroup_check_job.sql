WITH items AS (
    SELECT instance_id, generate_subscripts(parts, 1)::INT AS place, trim(unnest(parts), ' ') AS item
    FROM (SELECT instance_id, string_split(regexp_replace(
              lower(coalesce(filegroup_selector, 'ALL_FILEGROUPS')), '[\r\n]', '', 'g'), ',') AS parts
          FROM fleet_servers LEFT JOIN check_policies USING (instance_id))
),
rules AS (
    SELECT *, [replace(regexp_escape(if(part LIKE '[%]', replace(part[2:-2], ']]', ']'), part)),
                       '\%', '(?s:.*)')
               FOR part IN regexp_extract_all(if(rest = 'all_filegroups', '%.%', rest) || '.',
                                              '((?:\[(?:[^\]]|\]\])*\]|[^.])*)\.', 1)] AS p
    FROM (SELECT *, regexp_replace(item, '^-', '') AS rest FROM items)
    QUALIFY bool_and(len(p) = 2 AND NOT list_contains(p, '')) OVER (PARTITION BY instance_id)
),
eligible AS (
    SELECT instance_id, database_name FROM db_catalog JOIN fleet_servers USING (instance_id)
    WHERE database_name <> 'tempdb' AND NOT is_snapshot AND state_desc = 'ONLINE'
      AND (is_accessible OR user_access <> 'SINGLE_USER')
      AND (replica_role = 'PRIMARY' OR replica_role IS NULL OR edition = 3)
),
chosen AS (
    SELECT filegroup_id, instance_id, database_name, filegroup_name, min(place) AS rule_position
    FROM db_filegroups JOIN eligible USING (instance_id, database_name) JOIN rules USING (instance_id)
    WHERE filegroup_type <> 'FX' AND regexp_full_match(lower(database_name), p[1])
      AND regexp_full_match(lower(filegroup_name), p[2])
    GROUP BY ALL HAVING bool_and(item NOT LIKE '-%')
)
SELECT *, row_number() OVER (
    PARTITION BY instance_id ORDER BY database_name, rule_position, filegroup_name, filegroup_id
)::INT AS run_order
FROM chosen
