SELECT record_id,
    regexp_replace(COLUMNS('^(date_text|time_text|title)$'), '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g')
FROM raw
