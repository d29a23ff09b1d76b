SELECT record_id, dialect, (number - 1)::INT AS pos, token
FROM raw,
    (VALUES ('upper', '\d+(:\d\d)?[\s\v\x85\p{Z}]*[AP]M', false), ('tight', '\d+(:\d\d)?[ap]m', false),
        ('short', '\d{1,2}(:\d\d)?[ap]', false), ('loose', '\d+(:\d\d)?[\s\v\x85\p{Z}]*[ap]m', true),
        ('colon', '\d+:\d\d[\s\v\x85\p{Z}][ap]m', true)) AS d(dialect, pattern, lowered),
    unnest(regexp_extract_all(CASE WHEN lowered THEN lower(time_text) ELSE time_text END, pattern))
        WITH ORDINALITY AS t(token, number)
