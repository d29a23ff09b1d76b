SELECT record_id, regexp_replace(title, '^[\s\v\x85\p{Z}]+|[\s\v\x85\p{Z}]+$', '', 'g') AS trimmed,
    trim(title, chr(10)) AS newline_trimmed,
    CASE WHEN contains(title, '-') THEN trim(regexp_replace(title, '^[^-]*-', ''), chr(10)) END AS after_hyphen
FROM raw
