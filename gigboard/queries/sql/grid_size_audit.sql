SELECT city, as_of, count(*) AS n_slots, count(*) FILTER (size > 1) AS n_clashes, sum(size)::BIGINT AS n_rows,
    greatest(n_rows - 350, 0) AS n_hidden, max(date) AS last_date,
    coalesce(min(date) FILTER (so_far >= 350), last_date) AS last_shown
FROM (
    SELECT city, as_of, date, product(n)::BIGINT AS size,
        sum(size) OVER (PARTITION BY city, as_of ORDER BY date) AS so_far
    FROM (
        SELECT city, as_of, date, start_time, source, count(*) AS n
        FROM ok_records JOIN active USING (source) WHERE upcoming GROUP BY ALL
    )
    GROUP BY city, as_of, date, start_time
)
GROUP BY city, as_of
