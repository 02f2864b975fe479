WITH lines AS (
    SELECT landing_id, origin AS host, generate_subscripts(parts, 1)::INT AS line_no,
           regexp_replace(unnest(parts), '\r$', '') AS line
    FROM (SELECT *, string_split(body, chr(10)) AS parts FROM landed_files WHERE kind = 'log_text')
),
entries AS (
    SELECT landing_id, line_no, host, try_strptime(line[1:23] || '+00', '%Y-%m-%d %H:%M:%S.%g%z') AS ts,
           line[25:] AS message
    FROM lines WHERE regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3} ')
)
SELECT * FROM entries WHERE ts IS NOT NULL AND contains(lower(message), 'tempdb')
