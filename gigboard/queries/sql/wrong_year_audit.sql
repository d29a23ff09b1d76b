SELECT source, date, start_minute, title, (date + INTERVAL 1 YEAR)::DATE AS likely_date,
    count(DISTINCT as_of)::INT AS n_runs, min(as_of) AS first_run, max(as_of) AS last_run
FROM good_records
WHERE year(date) = year(as_of) AND as_of::DATE - date > 180
GROUP BY ALL
