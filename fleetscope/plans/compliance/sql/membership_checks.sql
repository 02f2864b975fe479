WITH servers AS (
    SELECT *, [trim(f, ' ') FOR f IN string_split(coalesce(trace_flags, ''), ',')] AS flags
    FROM fleet_servers
),
required AS (
    SELECT *, 'procedure' AS item_kind, unnest(['DatabaseBackup', 'DatabaseIntegrityCheck',
        'IndexOptimize', 'CommandExecute', 'sp_WhoIsActive']) AS item_name FROM servers
    UNION ALL
    SELECT *, 'drive', unnest(['C', 'D', 'F', 'L', 'S', 'T']) FROM servers
    UNION ALL
    SELECT *, 'job', unnest(['CommandLog Cleanup', 'DatabaseIntegrityCheck - SYSTEM_DATABASES',
        'DatabaseIntegrityCheck - USER_DATABASES', 'IndexOptimize - USER_DATABASES']) FROM servers
    UNION ALL
    SELECT *, 'flag', unnest(if(major_version < 13, ['1117', '1118', '3226'], ['3226'])) FROM servers
)
SELECT instance_id, item_kind, item_name, 'missing' AS finding
FROM required
WHERE coalesce(CASE item_kind
    WHEN 'flag' THEN len([f FOR f IN flags IF f = item_name])
    WHEN 'job'
        THEN len([j FOR j IN agent_jobs IF j.enabled AND ends_with(lower(j.name), lower(item_name))])
    ELSE len([m FOR m IN members IF lower(m.kind) = item_kind AND lower(m.name) = lower(item_name)])
    END, 0) = 0
UNION ALL
SELECT DISTINCT instance_id, 'flag', flag, 'unapproved'
FROM (SELECT instance_id, unnest(flags) AS flag FROM servers)
WHERE flag NOT IN ('', '1117', '1118', '3226')
