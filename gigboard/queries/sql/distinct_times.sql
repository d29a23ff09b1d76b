SELECT DISTINCT record_id, unnest(loose_tokens) AS token FROM raw_paragraphs
