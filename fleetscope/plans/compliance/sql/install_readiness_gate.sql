WITH counted AS (
    SELECT instance_id,
           coalesce(install_date >= TIMESTAMPTZ '2024-03-25 00:00:00+00', false) AS is_new,
           coalesce(len(list_intersect(
               [lower(m.kind || ' ' || m.name) FOR m IN members],
               ['drive c', 'drive d', 'drive f', 'drive l', 'drive s', 'drive t',
                'procedure databasebackup', 'procedure databaseintegritycheck',
                'procedure indexoptimize', 'procedure commandexecute',
                'procedure sp_whoisactive'])), 0) AS n_members,
           len([job FOR job IN ['commandlog cleanup', 'databaseintegritycheck - system_databases',
                                'databaseintegritycheck - user_databases',
                                'indexoptimize - user_databases']
                IF len([j FOR j IN agent_jobs
                        IF j.enabled AND lower(j.last_run_outcome) = 'succeeded'
                           AND j.last_run_date >= TIMESTAMPTZ '2024-03-25 00:00:00+00'
                           AND ends_with(lower(j.name), job)]) > 0]) AS n_jobs
    FROM fleet_servers
)
SELECT instance_id, (n_members + if(is_new, 0, n_jobs))::INT AS n_passed,
       (11 - n_members + if(is_new, 0, 4 - n_jobs))::INT AS n_failed,
       if(is_new, 4, 0) AS n_skipped, n_failed = 0 AS is_ready
FROM counted
