SELECT 'created' AS stage, count(*) AS row_count, max(ts) AS max_ts,
       max(reads_per_sec) AS max_reads_per_sec
FROM storage_perf WHERE kind = 'volume'
UNION ALL
SELECT 'appended', count(*), max(ts), max(reads_per_sec) FROM storage_perf
UNION ALL
SELECT 'emptied', 0, NULL, NULL
