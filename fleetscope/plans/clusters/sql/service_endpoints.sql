WITH services AS (
    SELECT origin,
           unnest(json_extract(last(body ORDER BY landed_at, landing_id), '$.items[*]')) AS item
    FROM landed_files WHERE kind = 'service_json' AND json_valid(body) GROUP BY origin
),
numbered AS (
    SELECT *, unnest(if(len(ports) > 0, range(1, len(ports) + 1), [0]))::INT AS port_no
    FROM (SELECT *, json_extract(item, '$.spec.ports[*]') AS ports FROM services)
)
SELECT origin AS cluster_name, item ->> '$.metadata.name' AS service_name, port_no,
       (ports[port_no] ->> 'port')::INT AS port, ports[port_no] ->> 'protocol' AS protocol,
       item ->> '$.spec.clusterIP' AS cluster_ip,
       item ->> '$.status.loadBalancer.ingress[#-1].ip' AS external_ip
FROM numbered
