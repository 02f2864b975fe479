WITH items AS (
    SELECT instance_id, regexp_replace(trim(unnest(
        string_split(regexp_replace(database_selector, '[\r\n]', '', 'g'), ',')), ' '), '^-', '') AS item
    FROM fleet_servers
),
names AS (
    SELECT DISTINCT instance_id, if(item LIKE '[%]', replace(item[2:-2], ']]', ']'), item) AS name
    FROM items
    WHERE lower(item) NOT IN ('all_databases', 'system_databases', 'user_databases',
                              'availability_group_databases')
)
SELECT instance_id, count(*) AS n_names,
       string_agg('[' || replace(name, ']', ']]') || ']', ', ' ORDER BY name) AS name_list
FROM names
WHERE name <> '' AND NOT contains(name, '%') AND NOT EXISTS (
    SELECT 1 FROM db_catalog c
    WHERE c.instance_id = names.instance_id AND lower(database_name) = lower(name)
      AND database_name <> 'tempdb' AND NOT is_snapshot)
GROUP BY ALL
