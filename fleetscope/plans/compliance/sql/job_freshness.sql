WITH required AS (
    SELECT *, unnest(['CommandLog Cleanup', 'DatabaseIntegrityCheck - SYSTEM_DATABASES',
        'DatabaseIntegrityCheck - USER_DATABASES', 'IndexOptimize - USER_DATABASES']) AS required_job
    FROM fleet_servers
)
SELECT instance_id, required_job,
       list_max([j.last_run_date FOR j IN agent_jobs
                 IF j.enabled AND lower(j.last_run_outcome) = 'succeeded'
                    AND ends_with(lower(j.name), lower(required_job))]) AS last_success,
       CASE WHEN install_date >= TIMESTAMPTZ '2024-03-25 00:00:00+00' THEN 'skip'
            WHEN last_success >= TIMESTAMPTZ '2024-03-25 00:00:00+00' THEN 'pass'
            ELSE 'fail' END AS result
FROM required
