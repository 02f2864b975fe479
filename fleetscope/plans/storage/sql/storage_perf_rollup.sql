SELECT resource_id, time_bucket(INTERVAL 30 MINUTE, ts) AS bucket_start, count(*) AS n_samples,
       avg(reads_per_sec) AS mean_reads_per_sec, avg(writes_per_sec) AS mean_writes_per_sec,
       avg(read_bytes_per_sec) AS mean_read_bytes_per_sec,
       avg(write_bytes_per_sec) AS mean_write_bytes_per_sec,
       avg(usec_per_read_op) AS mean_usec_per_read_op,
       avg(usec_per_write_op) AS mean_usec_per_write_op
FROM (SELECT DISTINCT * FROM storage_perf) GROUP BY ALL
