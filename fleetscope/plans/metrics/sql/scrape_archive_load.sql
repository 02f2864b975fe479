WITH lines AS (
    SELECT landing_id, landed_at, generate_subscripts(parts, 1)::INT AS line_no,
           regexp_replace(unnest(parts), '\r$', '') AS line
    FROM (SELECT *, string_split(body, chr(10)) AS parts FROM landed_files WHERE kind = 'scrape_text')
),
parsed AS (
    SELECT *, regexp_extract(
        line,
        '^([a-zA-Z_:][a-zA-Z0-9_:]*)(?:\{(.*)\})? '
            || '([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?|NaN|[+-]Inf)(?: (\d{1,13}))?$',
        ['metric', 'pairs', 'number', 'millis']) AS p,
        regexp_extract_all(p['pairs'], '(\w+)="((?:[^"\\]|\\.)*)"', 1) AS label_keys,
        regexp_extract_all(p['pairs'], '(\w+)="((?:[^"\\]|\\.)*)"', 2) AS label_values
    FROM lines
)
SELECT landing_id, line_no, p.metric,
       coalesce(array_to_string([
           e[1] || '=' || array_to_string([replace(replace(piece, '\"', '"'), '\n', chr(10))
                                           FOR piece IN string_split(e[2], '\\')], '\')
           FOR e IN list_sort(list_zip(label_keys, label_values))], ','), '') AS labels,
       coalesce(make_timestamptz(try_cast(p.millis AS BIGINT) * 1000), landed_at) AS ts,
       p.number::DOUBLE AS sample_value
FROM parsed
WHERE p.metric <> '' AND list_unique(label_keys) = len(label_keys)
  AND (p.pairs = '' OR regexp_full_match(p.pairs || ',', '([a-zA-Z_]\w*="([^"\\]|\\[\\"n])*",)+'))
