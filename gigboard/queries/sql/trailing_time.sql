SELECT record_id, regexp_extract(time_text, '([^ ]* )?[^ ]*$') AS last_words FROM raw
