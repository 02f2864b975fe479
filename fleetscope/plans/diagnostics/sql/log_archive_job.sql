WITH lines AS (
    SELECT landing_id, origin AS host, generate_subscripts(parts, 1)::INT AS line_no,
           regexp_replace(unnest(parts), '\r$', '') AS line
    FROM (SELECT *, string_split(body, chr(10)) AS parts FROM landed_files WHERE kind = 'log_text')
),
entries AS (
    SELECT landing_id, line_no, host, try_strptime(line[1:23] || '+00', '%Y-%m-%d %H:%M:%S.%g%z') AS ts,
           line[25:] AS message
    FROM lines WHERE regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{3} ')
),
searches(search_no, terms, days) AS (
    VALUES (1, ['master'], 15), (2, ['tempdb'], 15), (3, [], 7),
           (4, ['sign-in refused', 'NIÑO'], NULL), (5, ['風車'], NULL), (6, ['100%'], NULL)
)
SELECT search_no, host, (ts AT TIME ZONE 'UTC')::DATE AS log_date, count(*) AS n_hits,
       min(ts) AS first_ts, max(ts) AS last_ts,
       first(message ORDER BY ts DESC, landing_id, line_no) AS last_message
FROM entries, searches
WHERE ts IS NOT NULL
  AND (days IS NULL OR ts > TIMESTAMPTZ '2024-04-01 00:00:00+00' - to_hours(24 * days))
  AND len([term FOR term IN terms IF NOT contains(lower(message), lower(term))]) = 0
GROUP BY ALL
