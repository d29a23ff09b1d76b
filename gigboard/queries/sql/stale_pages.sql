SELECT feed, url, count(*)::INT AS n_runs, (count(*) FILTER (differs) - 1)::INT AS n_changes, max(as_of) AS last_run,
    max(as_of) FILTER (differs) AS unchanged_since, last_run >= unchanged_since + INTERVAL 48 HOUR AS stale
FROM (
    SELECT *, body IS DISTINCT FROM lag(body) OVER (PARTITION BY feed, url ORDER BY as_of) AS differs
    FROM current_pages WHERE role = 'listing' AND body IS NOT NULL
)
GROUP BY feed, url
