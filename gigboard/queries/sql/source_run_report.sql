SELECT source, as_of, city,
    CASE WHEN count(good) = 0 THEN 'empty' WHEN bool_and(good) THEN 'ok' ELSE 'failed' END AS status,
    count(*) FILTER (good) AS n_rows, count(*) FILTER (NOT good) AS n_errors,
    first(error ORDER BY snapshot_id, pos) FILTER (error IS NOT NULL) AS first_error
FROM active CROSS JOIN (SELECT DISTINCT as_of FROM listings) LEFT JOIN records USING (source, as_of)
GROUP BY source, as_of, city
