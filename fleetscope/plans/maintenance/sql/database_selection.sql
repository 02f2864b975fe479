WITH items AS (
    SELECT instance_id, generate_subscripts(parts, 1)::INT AS place, trim(unnest(parts), ' ') AS item
    FROM (SELECT *, string_split(regexp_replace(database_selector, '[\r\n]', '', 'g'), ',') AS parts
          FROM fleet_servers)
),
rules AS (
    SELECT *, if(rest LIKE '[%]', replace(rest[2:-2], ']]', ']'), rest) AS pattern
    FROM (SELECT *, lower(regexp_replace(item, '^-', '')) AS rest FROM items)
    QUALIFY bool_and(pattern <> '') OVER (PARTITION BY instance_id)
),
chosen AS (
    SELECT instance_id, database_name, min(place) AS rule_position
    FROM db_catalog JOIN rules USING (instance_id)
    WHERE database_name <> 'tempdb' AND NOT is_snapshot AND CASE rest
        WHEN 'all_databases' THEN true
        WHEN 'system_databases' THEN is_system
        WHEN 'user_databases' THEN NOT is_system
        WHEN 'availability_group_databases' THEN group_name IS NOT NULL
        ELSE regexp_full_match(lower(database_name),
                               '(?s)' || replace(regexp_escape(pattern), '\%', '.*')) END
    GROUP BY ALL HAVING bool_and(item NOT LIKE '-%')
)
SELECT *, row_number() OVER (PARTITION BY instance_id ORDER BY rule_position, database_name)::INT
              AS run_order
FROM chosen
