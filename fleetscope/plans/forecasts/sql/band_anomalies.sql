WITH points AS (
    SELECT instance_id, coalesce(array_to_string(
               [e.key || '=' || e.value FOR e IN list_sort(map_entries(label_map))], ','), '') AS labels,
           ts, max(sample_value) AS y
    FROM metric_samples
    WHERE metric = 'sqlserver_cpu_sqlserver_process_cpu' AND isfinite(sample_value) GROUP BY ALL
),
histories AS (
    SELECT instance_id, labels, p.ts, (epoch_us(h.ts) - epoch_us(p.ts)) / 1e6 AS x, h.y
    FROM points p JOIN points h USING (instance_id, labels) WHERE x <= 0 AND x > -86400
),
fits AS (
    SELECT instance_id, labels, ts, count(*) AS n,
           regr_intercept(y, x) + 30 * regr_slope(y, x) AS centre,
           regr_syy(y, x) - regr_slope(y, x) * regr_sxy(y, x) AS sse
    FROM histories GROUP BY ALL HAVING n >= 3
),
bands AS (
    SELECT instance_id, labels, ts AS issued_at,
           if(centre - spread < 1e-6, 0, centre - spread) AS yhat_lower,
           if(centre + spread < 1e-6, 0, centre + spread) AS yhat_upper
    FROM (SELECT *, 1.2816 * sqrt(greatest(sse, 0) / (n - 2)) AS spread FROM fits)
),
paired AS MATERIALIZED (
    SELECT p.instance_id, p.labels, ts, issued_at, y AS actual, yhat_lower, yhat_upper,
           CASE WHEN yhat_lower - y > 1e-6 THEN 'below' WHEN y - yhat_upper > 1e-6 THEN 'above'
           END AS side
    FROM points p
    ASOF JOIN bands b ON p.instance_id = b.instance_id AND p.labels = b.labels AND ts > issued_at
)
SELECT * FROM paired WHERE side IS NOT NULL AND issued_at >= ts - INTERVAL 15 MINUTE
