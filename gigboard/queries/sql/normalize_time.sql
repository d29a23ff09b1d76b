SELECT record_id, whole.start_minute, whole.start_time, tail.start_time AS trailing_time
FROM raw
LEFT JOIN clock_times AS whole ON whole.spelling
    = trim(regexp_replace(lower(time_text), '[\s\v\x85\p{Z}]+', ' ', 'g'), ' ')
LEFT JOIN clock_times AS tail ON tail.spelling
    = trim(regexp_replace(lower(regexp_extract(time_text, '([^ ]* )?[^ ]*$')), '[\s\v\x85\p{Z}]+', ' ', 'g'), ' ')
