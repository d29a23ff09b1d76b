SELECT *, (row_number() OVER (PARTITION BY city, as_of, date ORDER BY slot_no))::INT AS row_in_day,
    (count(*) OVER (PARTITION BY city, as_of, date))::INT AS rowspan
FROM (
    SELECT city, as_of, (row_number() OVER (PARTITION BY city, as_of ORDER BY date, night_time))::INT AS slot_no,
        date, start_minute, count(DISTINCT source)::INT AS n_venues
    FROM ok_records JOIN active USING (source)
    WHERE upcoming
    GROUP BY city, as_of, date, start_minute, night_time
    QUALIFY slot_no <= 350
)
