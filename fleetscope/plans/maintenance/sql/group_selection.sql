WITH items AS (
    SELECT instance_id, generate_subscripts(parts, 1)::INT AS place, trim(unnest(parts), ' ') AS item,
           [r.group_name FOR r IN replicas] AS hosted
    FROM (SELECT *, string_split(regexp_replace(group_selector, '[\r\n]', '', 'g'), ',') AS parts
          FROM fleet_servers)
),
rules AS (
    SELECT *, CASE WHEN rest = 'all_availability_groups' THEN '%'
                   WHEN rest LIKE '[%]' THEN replace(rest[2:-2], ']]', ']') ELSE rest END AS pattern
    FROM (SELECT *, lower(regexp_replace(item, '^-', '')) AS rest FROM items)
    QUALIFY bool_and(pattern <> '') OVER (PARTITION BY instance_id)
)
SELECT instance_id, database_name, group_name, min(place) AS rule_position
FROM db_catalog JOIN rules USING (instance_id)
WHERE database_name <> 'tempdb' AND NOT is_snapshot AND list_contains(hosted, group_name)
  AND regexp_full_match(lower(group_name), '(?s)' || replace(regexp_escape(pattern), '\%', '.*'))
GROUP BY ALL HAVING bool_and(item NOT LIKE '-%')
