SELECT card_id, line_no, group_no, day, (number - 1)::INT AS time_no, month, token
FROM card_groups, unnest(days) AS d(day), unnest(times) WITH ORDINALITY AS t(token, number)
