SELECT record_id, date_text, title, (number - 1)::INT AS time_no, token
FROM raw, unnest(loose_tokens) WITH ORDINALITY AS t(token, number)
