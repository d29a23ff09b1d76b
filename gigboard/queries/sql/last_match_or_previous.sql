SELECT card_id, last_value(own_line IGNORE NULLS) OVER page AS date_line,
    last_value(own_title IGNORE NULLS) OVER page AS title,
    own_line IS DISTINCT FROM date_line OR own_title IS DISTINCT FROM title AS inherited
FROM (
    SELECT *, list_filter(date_lines, lambda text: text IS NOT NULL)[-1] AS own_line,
        list_filter(headings, lambda text: text IS NOT NULL)[-1] AS own_title
    FROM cards
)
WINDOW page AS (PARTITION BY snapshot_id ORDER BY pos, card_id)
