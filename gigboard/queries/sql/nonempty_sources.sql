SELECT city, as_of, (row_number() OVER (PARTITION BY city, as_of ORDER BY ordinal, source))::INT AS column_no,
    source, venue, all_blank
FROM (SELECT source, as_of, NOT bool_or(upcoming) AS all_blank FROM ok_records GROUP BY ALL) JOIN active USING (source)
