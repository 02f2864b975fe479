WITH series AS (
    SELECT DISTINCT instance_id, metric, coalesce(list_sort(map_entries(label_map)), []) AS entries
    FROM metric_samples
),
postings AS (
    SELECT '__name__' AS label, metric AS value FROM series
    UNION ALL
    SELECT key, value FROM (SELECT unnest(entries, recursive := true) FROM series)
    WHERE key <> '__name__' AND value <> ''
)
SELECT label, count(*) AS n_values, sum(n)::BIGINT AS n_series,
       first(value ORDER BY n DESC, value) AS commonest_value, max(n) AS commonest_n_series
FROM (SELECT label, value, count(*) AS n FROM postings GROUP BY ALL) GROUP BY ALL
