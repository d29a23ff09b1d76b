SELECT record_id, (row_number() OVER (PARTITION BY record_id ORDER BY pos, number) - 1)::INT AS time_no, token
FROM raw_paragraphs, unnest(loose_tokens) WITH ORDINALITY AS t(token, number)
