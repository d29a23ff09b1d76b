SELECT record_id, nullif(regexp_extract(line, '[A-Za-z]{3} \d\d?'), '') AS month_day,
    nullif(regexp_extract(line, '\d+(:\d\d)?[\s\v\x85\p{Z}]*[AP]M'), '') AS time
FROM (SELECT record_id, concat_ws(' ', date_text, time_text) AS line FROM raw)
