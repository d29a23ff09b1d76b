-- Joins the columns on one by one.
WITH RECURSIVE members AS (
    SELECT city, source, row_number() OVER (PARTITION BY city ORDER BY ordinal, source) AS column_no FROM active
), joined(city, as_of, date, start_time, cells) AS (
    SELECT DISTINCT city, as_of, date, start_time, []::TEXT[] FROM good_records JOIN active USING (source)
    UNION ALL
    SELECT j.city, j.as_of, j.date, j.start_time, list_append(cells, r.title)
    FROM joined AS j
    JOIN members AS m ON m.city = j.city AND m.column_no = len(cells) + 1
    LEFT JOIN good_records AS r
        ON r.source = m.source AND r.as_of = j.as_of AND r.date = j.date AND r.start_time = j.start_time
)
SELECT * FROM joined WHERE len(cells) = (SELECT count(*) FROM active WHERE active.city = joined.city)
