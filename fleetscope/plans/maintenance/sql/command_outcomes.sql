SELECT DISTINCT instance_id, command_id, database_name, command_type,
       CASE WHEN error_number IS NULL THEN 'Not Executed' WHEN error_number = 0 THEN 'Succeeded'
            ELSE 'Failed' END AS outcome,
       epoch_us(end_time) // 1000000 - epoch_us(start_time) // 1000000 AS duration_sec,
       CASE WHEN duration_sec >= 0
            THEN if(duration_sec >= 86400, (duration_sec // 86400) || '.', '')
                 || strftime(make_timestamp(duration_sec * 1000000), '%H:%M:%S')
       END AS duration_text
FROM command_log WHERE record_type = 'end'
