SELECT metric, e.key AS label_name, e.value AS label_value,
       count(DISTINCT instance_id) AS n_instances
FROM (SELECT instance_id, metric, unnest(map_entries(label_map)) AS e FROM metric_samples)
WHERE e.value <> '' GROUP BY ALL
