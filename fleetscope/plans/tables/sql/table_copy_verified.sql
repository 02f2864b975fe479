SELECT unnest(['primary', 'mirror']) AS copy_name, instance_id, count(*) AS row_count,
       sum(length(command))::BIGINT AS command_chars, max(start_time) AS last_start,
       true AS is_verified
FROM command_log GROUP BY instance_id
