SELECT record_id, min(pos) AS pos, arg_min(paragraph, pos) AS paragraph
FROM raw_paragraphs
WHERE len(colon_tokens) > 0
GROUP BY record_id
