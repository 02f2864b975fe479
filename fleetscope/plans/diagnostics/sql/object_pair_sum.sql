WITH ids AS (SELECT instance_id, database_name, object_id::HUGEINT AS v FROM db_objects),
plain AS (
    SELECT instance_id, database_name, sum(a.v + b.v) AS total
    FROM ids a JOIN ids b USING (instance_id, database_name) WHERE a.v < b.v GROUP BY ALL
),
sums AS (
    SELECT instance_id, database_name, a.v + b.v + c.v AS v, count(*) AS n
    FROM ids a
    JOIN ids b USING (instance_id, database_name)
    JOIN ids c USING (instance_id, database_name)
    WHERE a.v < b.v AND a.v < c.v GROUP BY ALL
),
expanded AS (
    SELECT instance_id, database_name, sum((a.v + b.v) * a.n * b.n) AS total
    FROM sums a JOIN sums b USING (instance_id, database_name) WHERE a.v < b.v GROUP BY ALL
)
SELECT instance_id, database_name, n_objects, plain.total::DECIMAL(38, 0) AS pair_total,
       expanded.total::DECIMAL(38, 0) AS expanded_total
FROM (SELECT instance_id, database_name, count(*) AS n_objects FROM ids GROUP BY ALL)
LEFT JOIN plain USING (instance_id, database_name)
LEFT JOIN expanded USING (instance_id, database_name)
