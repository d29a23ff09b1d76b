SELECT source, count(*)::INT AS n_runs, (count(*) FILTER (NOT ok))::INT AS n_failed, max(as_of) AS last_run, last_ok,
    (count(*) FILTER (last_ok IS NULL OR as_of > last_ok))::INT AS failed_streak
FROM (SELECT source, as_of, bool_and(good) AS ok FROM records GROUP BY ALL)
LEFT JOIN (SELECT source, max(as_of) AS last_ok FROM ok_runs GROUP BY source) USING (source)
GROUP BY source, last_ok
