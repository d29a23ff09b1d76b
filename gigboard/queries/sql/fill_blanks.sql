SELECT city, as_of, date, start_time, list_transform(cells, lambda cell: coalesce(cell, ' ')) AS cells FROM pivoted
