SELECT city, as_of,
    (row_number() OVER (PARTITION BY city, as_of ORDER BY opens, ordinal, source, trimmed))::INT AS line_no,
    source, venue, trimmed AS title, set_minutes
FROM (
    SELECT source, as_of, trimmed, min(night_time) AS opens, list(start_minute ORDER BY night_time) AS set_minutes
    FROM (
        SELECT DISTINCT source, as_of, start_minute, night_time,
            regexp_replace(title, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS trimmed
        FROM ok_records WHERE date = as_of::DATE
    )
    GROUP BY ALL
) JOIN active USING (source)
