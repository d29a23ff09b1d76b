SELECT s.source, date, start_minute, title, valid_from, following.as_of AS valid_to, n_runs
FROM (
    SELECT source, date, start_minute, title, stretch, min(as_of) AS valid_from, max(run_no) AS last_no,
        count(*)::INT AS n_runs
    FROM (
        SELECT *, run_no - row_number() OVER (PARTITION BY source, date, start_minute, title ORDER BY run_no) AS stretch
        FROM (SELECT DISTINCT source, date, start_minute, title, as_of, run_no FROM ok_records)
    )
    GROUP BY ALL
) AS s
LEFT JOIN ok_runs AS following ON following.source = s.source AND following.run_no = last_no + 1
