SELECT *, (date - first_seen::DATE)::INT AS notice_days
FROM (
    SELECT DISTINCT source, date, start_minute, title, as_of,
        min(as_of) OVER (PARTITION BY source, date, start_minute, title) AS first_seen
    FROM ok_records
) AS s
WHERE as_of = (SELECT max(r.as_of) FROM ok_runs AS r WHERE r.source = s.source AND r.as_of::DATE <= s.date)
