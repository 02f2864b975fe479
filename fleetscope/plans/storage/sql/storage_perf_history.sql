WITH ranges(range_name, starts, ends) AS (
    VALUES ('day', TIMESTAMPTZ '2024-03-29 00:00:00+00', TIMESTAMPTZ '2024-03-30 00:00:00+00'),
           ('incident', TIMESTAMPTZ '2024-03-28 23:30:00+00', TIMESTAMPTZ '2024-03-30 13:30:00+00'),
           ('month', TIMESTAMPTZ '2024-03-01 00:00:00+00', TIMESTAMPTZ '2024-04-01 00:00:00+00')
),
figures AS (
    SELECT range_name, array_name, kind, resource_id, count(*) AS n_samples,
           avg(reads_per_sec) AS mean_reads_per_sec, avg(writes_per_sec) AS mean_writes_per_sec,
           max(reads_per_sec) AS max_reads_per_sec, max(writes_per_sec) AS max_writes_per_sec,
           list_sort(list(rounded) FILTER (reads_per_sec > 0 AND rounded IS NOT NULL)) AS latencies
    FROM (
        -- A latency counts as the middle of its bin; each bin is 2% wider than the last.
        SELECT DISTINCT *, sign(usec_per_read_op) * 2 / 2.02
               * pow(1.02, ceil(ln(greatest(abs(usec_per_read_op), 1)) / ln(1.02))) AS rounded
        FROM storage_perf
    )
    JOIN ranges ON ts >= starts AND ts < ends
    GROUP BY range_name, array_name, kind, ROLLUP (resource_id)
)
SELECT * EXCLUDE (latencies), latencies[(len(latencies) * 50 + 99) // 100] AS p50_read_usec,
       latencies[(len(latencies) * 95 + 99) // 100] AS p95_read_usec
FROM figures
