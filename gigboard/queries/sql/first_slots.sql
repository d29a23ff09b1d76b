SELECT city, as_of, date, start_time, cells,
    (row_number() OVER (PARTITION BY city, as_of ORDER BY date, start_time))::INT AS slot_no
FROM pivoted
QUALIFY slot_no <= 350
