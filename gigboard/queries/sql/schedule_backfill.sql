-- Joins the columns on one by one, then sorts and cuts the whole product.
WITH RECURSIVE members AS (
    SELECT city, as_of, source, venue,
        row_number() OVER (PARTITION BY city, as_of ORDER BY ordinal, source) AS column_no
    FROM ok_runs JOIN active USING (source)
), joined(city, as_of, date, start_time, cells) AS (
    SELECT DISTINCT city, as_of, date, start_time, []::TEXT[] FROM ok_records JOIN active USING (source) WHERE upcoming
    UNION ALL
    SELECT j.city, j.as_of, j.date, j.start_time, list_append(cells, coalesce(r.title, ' '))
    FROM joined AS j
    JOIN members AS m ON m.city = j.city AND m.as_of = j.as_of AND m.column_no = len(cells) + 1
    LEFT JOIN records AS r
        ON r.source = m.source AND r.as_of = j.as_of AND r.date = j.date AND r.start_time = j.start_time
)
SELECT city, as_of, (row_number() OVER (PARTITION BY city, as_of ORDER BY date, start_time, cells))::INT AS row_no,
    date, start_time, venues, cells
FROM joined
JOIN (SELECT city, as_of, list(venue ORDER BY column_no) AS venues FROM members GROUP BY ALL) USING (city, as_of)
WHERE len(cells) = len(venues)
QUALIFY row_no <= 350
