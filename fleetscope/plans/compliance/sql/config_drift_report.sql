WITH own AS (
    SELECT instance_id, e.key AS setting_name, e.value AS desired_value
    FROM (SELECT instance_id, unnest(map_entries(declared)) AS e FROM fleet_servers)
    WHERE e.value IS NOT NULL
),
fleet AS (
    SELECT instance_id,
           unnest(['RemoteDacConnectionsEnabled', 'OptimizeAdhocWorkloads', 'DatabaseMailEnabled',
                   'CostThresholdForParallelism']) AS setting_name,
           unnest(['1', '1', '1', '50']) AS desired_value
    FROM fleet_servers
),
desired AS (
    SELECT * FROM own UNION ALL SELECT * FROM fleet ANTI JOIN own USING (instance_id, setting_name)
),
actual AS (
    SELECT instance_id, s.name AS setting_name, s.configured_value AS actual_value
    FROM (SELECT instance_id, unnest(settings) AS s FROM fleet_servers)
)
SELECT *, if(actual_value IS NULL, 'missing', 'different') AS drift
FROM desired LEFT JOIN actual USING (instance_id, setting_name)
WHERE lower(trim(actual_value, ' ')) IS DISTINCT FROM lower(trim(desired_value, ' '))
