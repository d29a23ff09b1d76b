SELECT record_id, CASE WHEN contains(time_text, '-') THEN loose_tokens[:1] ELSE loose_tokens END AS starts FROM raw
