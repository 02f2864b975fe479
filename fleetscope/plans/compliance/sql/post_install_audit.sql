WITH checks AS (
    SELECT instance_id, settings, 'configured' AS field, unnest([
        'RemoteDacConnectionsEnabled', 'OptimizeAdhocWorkloads', 'AgentXPsEnabled',
        'DatabaseMailEnabled', 'MaxServerMemory', 'MaxDegreeOfParallelism', 'TempdbFileCount',
        'MaximumJobHistoryRows', 'MaximumHistoryRows', 'ModelGrowthKb', 'AgentServiceState',
        'SaDisabled', 'PowerPlan', 'OperatorEmail']) AS setting_name
    FROM fleet_servers
    UNION ALL
    SELECT instance_id, settings, 'running', unnest([
        'RemoteDacConnectionsEnabled', 'OptimizeAdhocWorkloads', 'AgentXPsEnabled',
        'DatabaseMailEnabled'])
    FROM fleet_servers
),
observations AS (
    SELECT *, trim(if(field = 'running', s.running_value, s.configured_value), ' ') AS observed,
           trim(s.recommended_value, ' ') AS advised,
           try_cast(regexp_extract(observed, '^-?\d+$') AS HUGEINT) AS n
    FROM (SELECT *, [e FOR e IN settings IF e.name = setting_name][1] AS s FROM checks)
)
SELECT instance_id, setting_name, field, observed, coalesce(CASE setting_name
    WHEN 'MaxServerMemory' THEN lower(observed) = lower(advised)
    WHEN 'MaxDegreeOfParallelism' THEN n <= try_cast(regexp_extract(advised, '^-?\d+$') AS HUGEINT)
    WHEN 'TempdbFileCount' THEN observed = '8' OR lower(observed) = lower(advised)
    WHEN 'MaximumJobHistoryRows' THEN n >= 1000
    WHEN 'MaximumHistoryRows' THEN n >= 10000
    WHEN 'ModelGrowthKb' THEN n >= 524288
    WHEN 'AgentServiceState' THEN lower(observed) = 'running'
    WHEN 'SaDisabled' THEN lower(observed) = 'true'
    WHEN 'PowerPlan' THEN lower(observed) = 'high performance'
    WHEN 'OperatorEmail'
        THEN regexp_full_match(observed, '[A-Za-z0-9_.-]+@([A-Za-z0-9_-]+[.])+[A-Za-z]{2,4}')
    ELSE observed = '1' END, false) AS passed
FROM observations
