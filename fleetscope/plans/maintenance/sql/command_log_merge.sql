SELECT instance_id, command_id, s.database_name, s.command_type, s.command, s.start_time,
       e.end_time, e.error_number, e.error_message, e.record_type IS NOT NULL AS is_finished
FROM (SELECT DISTINCT * FROM command_log WHERE record_type = 'start') s
LEFT JOIN (SELECT DISTINCT * FROM command_log WHERE record_type = 'end') e
    USING (instance_id, command_id)
