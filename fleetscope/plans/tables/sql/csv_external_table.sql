WITH lines AS (
    SELECT regexp_replace(unnest(string_split(body, chr(10))), '\r$', '') AS line
    FROM landed_files WHERE kind = 'csv_text'
),
records AS (
    SELECT [nullif(if(f LIKE '"%', replace(f[2:-2], '""', '"'), f), '')
            FOR f IN [split_part(line, ',', 1), line[strpos(line, ',') + 1:]]] AS fields
    FROM lines
    WHERE regexp_full_match(line, '(([+-]?\d+)?|"([+-]?\d+)?"),("([^"]|"")*"|([^",][^,]*)?)')
)
SELECT try_cast(fields[1] AS INT) AS c1, fields[2] AS c2, count(*) AS n_rows
FROM records WHERE fields[1] IS NULL OR c1 IS NOT NULL GROUP BY ALL
