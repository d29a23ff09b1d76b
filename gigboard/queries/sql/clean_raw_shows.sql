WITH sets AS (
    SELECT record_id, (number - 1)::INT AS time_no, start_minute, start_time
    FROM raw
    CROSS JOIN unnest(CASE WHEN coalesce(len(loose_tokens), 0) = 0 THEN [time_text]
        WHEN contains(time_text, '-') THEN loose_tokens[:1] ELSE loose_tokens END) WITH ORDINALITY AS t(token, number)
    LEFT JOIN clock_times ON spelling = trim(regexp_replace(lower(token), '[\s\v\x85\p{Z}]+', ' ', 'g'), ' ')
), checked AS (
    SELECT record_id, source, as_of, try(make_date(coalesce(year, year(as_of)), month, day)) AS date,
        regexp_replace(raw.title, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS title,
        CASE WHEN date IS NULL THEN 'date'
            WHEN record_id IN (SELECT record_id FROM sets WHERE start_minute IS NULL) THEN 'time'
            WHEN raw.title IS NULL THEN 'title' END AS error
    FROM raw LEFT JOIN raw_dates USING (record_id)
)
SELECT record_id, time_no, source, as_of, date, start_minute, start_time, title, error
FROM checked JOIN sets USING (record_id) WHERE error IS NULL
UNION ALL
SELECT record_id, 0, source, as_of, NULL, NULL, NULL, NULL, error FROM checked WHERE error IS NOT NULL
