SELECT record_id, month, day,
    try(make_date(year(as_of) + on_page::INT, month, day)) AS page_date,
    try(make_date(year(as_of) + in_run::INT, month, day)) AS run_date
FROM (
    SELECT *, month = 1 AND month(as_of) > 1 AS rolls,
        bool_or(rolls) OVER (PARTITION BY source, as_of, snapshot_id ORDER BY pos, record_id) AS on_page,
        bool_or(rolls) OVER (PARTITION BY source, as_of ORDER BY snapshot_id, pos, record_id) AS in_run
    FROM raw JOIN raw_dates USING (record_id)
    WHERE year IS NULL
)
