WITH programmes AS (
    SELECT *, count(*) OVER (PARTITION BY source) AS size
    FROM (SELECT DISTINCT source, date, start_minute, act FROM good_records WHERE act IS NOT NULL)
)
SELECT a.source AS source_a, b.source AS source_b, count(*) AS n_shared,
    n_shared / (a.size + b.size - n_shared) AS similarity
FROM programmes AS a JOIN programmes AS b USING (date, start_minute, act)
WHERE a.source < b.source
GROUP BY a.source, b.source, a.size, b.size
HAVING similarity >= 0.5
