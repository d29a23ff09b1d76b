SELECT card_id, month, day, start_minute
FROM (SELECT * FROM card_groups, unnest(days) AS d(day), unnest(times) AS t(token))
LEFT JOIN clock_times ON spelling = token
