SELECT source, min(as_of) AS first_run, max(as_of) AS last_run, count(*)::INT AS n_runs,
    (count(*) FILTER (listed))::INT AS n_failed, recovered_at
FROM (
    SELECT a.source, r.as_of,
        EXISTS (FROM listings AS l WHERE l.source = a.source AND l.as_of = r.as_of) AS listed,
        (SELECT min(o.as_of) FROM ok_runs AS o WHERE o.source = a.source AND o.as_of >= r.as_of) AS recovered_at
    FROM active AS a, (SELECT DISTINCT as_of FROM listings) AS r
)
WHERE recovered_at IS DISTINCT FROM as_of
GROUP BY source, recovered_at
