WITH items AS (
    SELECT instance_id, generate_subscripts(parts, 1)::INT AS rule_position,
           trim(unnest(parts), ' ') AS item
    FROM (SELECT *, string_split(regexp_replace(database_selector, '[\r\n]', '', 'g'), ',') AS parts
          FROM fleet_servers)
),
rules AS (
    SELECT instance_id, rule_position, item NOT LIKE '-%' AS is_include,
           CASE lower(rest) WHEN 'all_databases' THEN 'all' WHEN 'system_databases' THEN 'system'
                WHEN 'user_databases' THEN 'user'
                WHEN 'availability_group_databases' THEN 'replicated' ELSE 'name' END AS rule_scope,
           CASE WHEN rule_scope <> 'name' THEN '%'
                WHEN rest LIKE '[%]' THEN replace(rest[2:-2], ']]', ']') ELSE rest END AS pattern
    FROM (SELECT *, regexp_replace(item, '^-', '') AS rest FROM items)
)
SELECT *, bool_and(pattern <> '') OVER (PARTITION BY instance_id) AS selector_valid FROM rules
