SELECT record_id,
    regexp_replace(regexp_replace(date_text, '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) ', ''), '(\d)\.(\d)', '\1/\2', 'g')
        AS date_text
FROM raw
