WITH newest AS (
    SELECT origin AS host, string_split(body, chr(10)) AS lines
    FROM landed_files WHERE kind = 'process_text' AND body <> ''
    QUALIFY row_number() OVER (PARTITION BY origin ORDER BY landed_at DESC, landing_id DESC) = 1
),
parsed AS (
    SELECT host, line_no, regexp_extract(
        trim(line, ' ' || chr(9) || chr(13)),
        '^([^ \t]+)[ \t]+(\d{1,18})[ \t]+(\d+(?:\.\d+)?)[ \t]+(\d+(?:\.\d+)?)'
            || '(?:[ \t]+[^ \t]+){6}[ \t]+(.+)$',
        ['user_name', 'pid', 'cpu', 'memory', 'command']) AS p
    FROM (SELECT host, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line FROM newest)
),
measured AS (
    SELECT host, line_no, p.pid::BIGINT AS pid, p.user_name, p.cpu::DOUBLE AS cpu,
           p.memory::DOUBLE AS memory, p.command, unnest(['cpu', 'memory']) AS ranked_by,
           unnest([p.cpu, p.memory])::DOUBLE AS amount
    FROM parsed WHERE p.pid <> ''
),
kept AS (
    SELECT *, row_number() OVER (
        PARTITION BY ranked_by, host ORDER BY amount DESC, pid, line_no)::INT AS host_rank
    FROM measured QUALIFY host_rank <= 10
)
SELECT ranked_by, host, host_rank,
       row_number() OVER (PARTITION BY ranked_by ORDER BY amount DESC, host, host_rank) AS fleet_rank,
       pid, user_name, cpu, memory, command
FROM kept
