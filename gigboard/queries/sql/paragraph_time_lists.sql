SELECT record_id, first_pos, first_times, coalesce(all_times, []) AS all_times
FROM raw LEFT JOIN (
    SELECT record_id, min(pos) FILTER (len(colon_tokens) > 0) AS first_pos,
        list_sort(list_distinct(arg_min(colon_tokens, pos) FILTER (len(colon_tokens) > 0))) AS first_times,
        list_sort(list_distinct(flatten(list(loose_tokens)))) AS all_times
    FROM raw_paragraphs GROUP BY record_id
) USING (record_id)
