WITH opened AS (
    SELECT capture_id, instance_id, generate_subscripts(connections, 1)::INT AS connection_no,
           unnest(connections, recursive := true)
    FROM server_captures
),
known AS (SELECT capture_id, unnest(sessions, recursive := true) FROM server_captures)
SELECT capture_id, connection_no, instance_id, session_id, host_name, auth_scheme
FROM opened JOIN known USING (capture_id, session_id)
